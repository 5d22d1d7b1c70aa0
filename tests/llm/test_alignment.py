"""Token alignment against whole-text encodings that are compared pair by pair."""

import hashlib
import os
from collections import Counter, defaultdict

from tally.llm import alignment
from tally.llm.bpe import byte_letters
from tally.sources.tables import read_table

SCHEMA = "doc_id long, text string, id int, pair string, batch int"


def by_definition(rows: list[tuple]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    documents = []
    for _, text, *_ in rows:
        given = " " + (text or "")
        ids_a, ids_b = a.encode(given, add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(byte_of[letter] for letter in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([i - 3]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_a) != given.encode() or b"".join(bytes_b) != given.encode():
            documents.append(([], [], [], ""))
            continue
        spans = []
        for ids, data in ((ids_a, bytes_a), (ids_b, bytes_b)):
            end, own = 0, []
            for token, value in zip(ids, data):
                own.append((token, end, end := end + len(value)))
            spans.append(own)
        links = [(x, y) for x, low, high in spans[0] for y, start, end in spans[1] if low < end and start < high]
        cuts = sorted({end for *_, end in spans[0]} & {end for *_, end in spans[1]})
        groups = [[",".join(str(token) for token, _, end in own if before < end <= cut) for own in spans] for before, cut in zip([0, *cuts], cuts)]
        documents.append((ids_a, ids_b, links, ";".join("|".join(group) for group in groups)))
    counts = Counter(pair for *_, links, _ in documents for pair in set(links))
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    return [(row[0], len(ids_a), len(ids_b), groups.count(";") + bool(groups), len(links), sum(counts[pair] == highest[pair[0]] for pair in links),
             sum(counts[pair] for pair in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for row, (ids_a, ids_b, links, groups) in zip(rows, documents)]


def made_up_texts(spark, data_dir: str) -> list[tuple]:
    # Made up for the test: control strings, odd spaces, pieces' own space mark, and runs without spaces.
    odd = [None, "", " ", "  ", "\n", "a", "a  b \n c\t　 ", "<|endoftext|> <s></s><unk> <0x0A>", "▁a b", "é é ﬁ \U0001f600\U0001f600",
           "\x00 \x1c a\x1cb", "x" * 700, "你好世界", "the the the", "the the the", " leading", "trailing ", "line\r\nline"]
    texts = [row.text for row in read_table(spark, f"{data_dir}/sf0.001", "documents").select("text").collect() if len(row.text or "") < 3000][:60]
    return [(i if i % 9 else None, text, 1, "clash", 2) for i, text in enumerate(odd + texts)]


def test_alignment_follows_its_definition(spark, data_dir, scratch):
    rows = made_up_texts(spark, data_dir)
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = alignment.aligned_documents(spark, scratch).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, by_definition(rows)))


def test_small_limits_change_nothing(spark, data_dir):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [text for _, text, *_ in made_up_texts(spark, data_dir)]
    tokens = alignment.WordTokens(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    whole, pairs, holders = alignment.align(tokens, texts)
    before = alignment.STRETCH_WORDS, alignment.CACHED_WORDS
    alignment.STRETCH_WORDS, alignment.CACHED_WORDS = 2, 20
    try:
        tokens = alignment.WordTokens(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
        alignment.align(tokens, texts[:30])
        again, *others = alignment.align(tokens, texts)
    finally:
        alignment.STRETCH_WORDS, alignment.CACHED_WORDS = before
    assert again == whole and all((x == y).all() for x, y in zip((pairs, holders), others))


def test_an_empty_table_has_no_alignments(spark):
    folder = os.environ["TOKENIZER_DIR"]
    found, table = alignment.aligned_tokens(spark.createDataFrame([], SCHEMA), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    assert found.collect() == [] and table.collect() == []
