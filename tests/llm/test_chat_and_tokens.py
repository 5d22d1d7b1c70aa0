"""Chat formatting and token archives; conversations and texts are made up for the tests."""

import os

from tally.llm import chat, token_archive


def test_conversations_round_trip(spark):
    turns = [(1, 0, "system", "be kind"), *((1, i, ("assistant", "user")[i % 2], f"turn {i} " + "x" * (i * 7)) for i in range(1, 40)),
             (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nno \\ <\\|"), (2, 1, "assistant", None), (2, 1, "assistant", None),
             (3, None, None, "lost"), (None, 5, "assistant", "y" * 5000)]
    table = spark.createDataFrame([(*turn, 0) for turn in turns], "conv_id long, turn long, role string, text string, span int")
    windows = chat.format_conversations(table, span_tokens=200, history_tokens=40).collect()
    for conv in (1, 2, 3, None):
        own = sorted((window for window in windows if window["conv"] == conv), key=lambda window: window["span"])
        expected = [(role or "", text or "") for c, turn, role, text in turns if c == conv]
        read = [turn for window in own for turn in chat.read_turns(window["formatted"])[window["repeated"]:]]
        assert read == expected
        targets = [text for window in own for text in chat.target_texts(window["formatted"], window["loss"])]
        assert targets == [text for role, text in expected if role == "assistant"]
        if conv == 1:
            assert len(own) > 3
            assert all(chat.read_turns(window["formatted"])[0] == ("system", "be kind") for window in own)
            assert max(window["repeated"] for window in own) > 1


def test_stored_tokens(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {5: "Hello there,  world", 1: None, 9: "", 3: "a b\nc d ", 7: "x <|endoftext|> y", 2: "word " * 20_000}
    docs = spark.createDataFrame([(number, text, 1) for number, text in texts.items()], "doc_id long, text string, ids int")
    token_archive.write_tokens(docs, f"{scratch}/tokens", path)
    library = Tokenizer.from_file(path)
    expected = {number: library.encode(text or "", add_special_tokens=False).ids + [0] for number, text in texts.items()}
    assert {row["doc_id"]: row["ids"] for row in token_archive.read_tokens(spark, f"{scratch}/tokens").collect()} == expected
    start = 0
    for row in token_archive.token_positions(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert (row["start"], row["n_tokens"]) == (start, len(expected[row["doc_id"]]))
        start += row["n_tokens"]
    assert token_archive.read_tokens(spark, f"{scratch}/tokens").where("doc_id = 7").count() == 1


def test_positions_of_rows_with_repeated_and_missing_ids(spark, scratch):
    from pyspark.sql import functions as F
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = [(number, f"text {i} " + "word " * (i % 7)) for i in range(60) for number in (None, i // 6)] + [(None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_archive.write_tokens(docs, f"{scratch}/tokens", path)
    archive = token_archive.read_tokens(spark, f"{scratch}/tokens").withColumn("file", F.col("_metadata.file_name"))
    # Files are small, so that each is read in one piece and in order.
    stream = [token for row in sorted(archive.collect(), key=lambda row: row["file"]) for token in row["ids"]]
    found = [(row["doc_id"], tuple(stream[row["start"]:row["start"] + row["n_tokens"]]))
             for row in token_archive.token_positions(spark, f"{scratch}/tokens").collect()]
    library = Tokenizer.from_file(path)
    expected = [(number, (*library.encode(text or "", add_special_tokens=False).ids, 0)) for number, text in rows]
    order = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_pieces_have_the_ids_that_whole_texts_have():
    import random

    path, rng = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(5)
    encoder, calls = token_archive.PieceEncoder(path), []
    whole = encoder.whole
    encoder.whole = lambda text: calls.append(text) or whole(text)
    for _ in range(3000):
        text = "".join(rng.choices(["word", "Süß", "12", "_", "²", "'s", "é", "日", ".", ",", "?!", "\n", "\t", "\r", "\xa0", " ", " ", " "], k=12))
        assert encoder.encode(text) == whole(text), repr(text)
    calls.clear()
    # New words are encoded in one call, and known ones not again for the punctuation after them.
    encoder.encode("word unseen words, enter here")
    assert len(calls) == 1
    encoder.encode("word unseen, words here")
    assert len(calls) == 1


def test_new_pieces_of_many_texts_are_encoded_in_one_call():
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, calls = token_archive.PieceEncoder(path), []
    whole = encoder.whole
    encoder.encode("a,")
    encoder.whole = lambda text: calls.append(text) or whole(text)
    texts = ["a new word", None, "a, word\nbeside a newer one", "", "a\0b c", "a  b", "a third new word"]
    assert encoder.encode_all(pa.array(texts)[1:]) == [whole(text or "") for text in texts[1:]]
    # One call for the new pieces, one each for the texts with a control character and with double spaces.
    assert len([text for text in calls if text.startswith(" ")]) == 1 and {"a\0b c", "a  b"} < set(calls)


def test_empty_archive(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_archive.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/tokens", path)
    assert token_archive.token_positions(spark, f"{scratch}/tokens").count() == 0
