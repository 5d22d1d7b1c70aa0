"""Set phrases of a corpus, mined from a weighted de Bruijn graph.

Nodes are runs of words, edges the longest runs, one word longer, that lead from their first words
to their last. Every word occurrence adds one to a single edge, the one that begins with it; near the
end of a piece of text that edge is cut short. All shorter counts follow from there: a run of words
occurs as often as the edges that leave it, plus the times that a piece ended with it.

Most runs of a corpus occur once, so only hashes of them are moved. Documents are handled in batches.
Each batch builds its own graph and sends the counts, packed, to one task per range of hashes. There
they are added up, and each frequent run is sent back to one of the batches that hold it, which
spells it out.

A node that a single edge runs through is no phrase of its own. The ranking drops it for the longer
phrase, and ``passages`` joins such edges into long passages that the corpus repeats.

Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and tabs,
with A-Z lower-cased. Null and empty texts have no words. A very long text is handled whole, in a batch
of its own size. Repeated rows count as often as they occur. A null language is ``und``; an empty table
has no phrases.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.frames import byte_values, narrow, pack, stored, unpack
from tally.operators.keyed import top_k_per_group
from tally.sources.tables import read_table

TEXT_BYTES = 5_000_000
SCORE_UNIT = 1_000_000
# Every byte that ends a piece becomes a full stop, which no word can hold.
TO_STOPS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
STOP = np.uint64(xxhash.xxh3_64_intdigest(b"."))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def words_with_stops(texts: list[bytes]) -> list[bytes]:
    """The words of all texts in order, with a full stop after each piece."""
    return (b".".join(texts).lower().translate(TO_STOPS).replace(b".", b" . ") + b" .").split()


def runs_by_language(texts: pa.Table, longest: int):
    """For each language of a batch: its name, its words, and the hashes of the runs that begin at each word.

    ``runs[k]`` and ``whole[k]`` belong to runs of ``k`` words: their hashes, and whether the piece has
    that many words left. Where it has not, the hash stays that of the words up to its end.
    """
    groups = defaultdict(list)
    for lang, text in zip(texts["lang"].to_pylist(), byte_values(texts["text"].combine_chunks())):
        groups[lang].append(text)
    for lang, own in groups.items():
        words = words_with_stops(own)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        begins = np.flatnonzero(hashes != STOP)
        following = np.append(hashes, np.full(longest, STOP))
        # Words are added to this. With a seed of its own, word "en" of language "de" is not word "de" of "en".
        run = np.full(len(begins), xxhash.xxh3_64_intdigest(lang.encode(), 1), np.uint64)
        runs, whole = [run], [np.ones(len(begins), bool)]
        for place in range(longest):
            word = following[begins + place]
            whole.append(whole[-1] & (word != STOP))
            runs.append(np.where(whole[-1], _mixed(runs[-1] + word), runs[-1]))
        yield lang, words, begins, runs, whole


def _graph(longest: int, runs_per_part: np.uint64):
    """Counts of all runs of a batch, a row per range of hashes."""
    def build(texts: pa.Table) -> pa.Table:
        keys, times = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, _, _, runs, whole in runs_by_language(texts, longest):
            edges, example, weight = np.unique(runs[-1], return_index=True, return_counts=True)
            for run, complete in zip(runs, whole):
                # What leaves a node or ends there; for the longest runs, the edges themselves.
                leaving = complete[example]
                nodes, place = np.unique(run[example[leaving]], return_inverse=True)
                keys.append(nodes)
                times.append(np.bincount(place, weight[leaving], len(nodes)).astype(np.int64))
        keys, times = np.concatenate(keys), np.concatenate(times)
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        parts, first = np.unique(keys // runs_per_part, return_index=True)
        ends = np.append(first, len(keys))
        return pa.table({
            "batch": pa.array(np.full(len(parts), texts["batch"][0].as_py()), pa.int64()), "part": pa.array(parts.astype(np.int64)),
            "keys": pa.array([pack(keys[low:high]) for low, high in zip(ends, ends[1:])], pa.binary()),
            "times": pa.array([times[low:high].astype(np.int32).tobytes() for low, high in zip(ends, ends[1:])], pa.binary())})

    return build


def _frequent(least: int):
    """Add up a range of hashes; each frequent run goes back to one batch that holds it."""
    def add(part: pa.Table) -> pa.Table:
        # Batches take turns in coming first, so that no batch has to spell out most runs.
        turn = np.argsort(_mixed(part["batch"].to_numpy().astype(np.uint64) + np.uint64(part["part"][0].as_py())), kind="stable")
        part = part.take(turn)
        sent = [unpack(packed) for packed in part["keys"].to_pylist()]
        keys, example, place = np.unique(np.concatenate(sent), return_index=True, return_inverse=True)
        totals = np.bincount(place, np.frombuffer(b"".join(part["times"].to_pylist()), np.int32), len(keys)).astype(np.int64)
        often = totals >= least
        keys, totals = keys[often], totals[often]
        home = np.repeat(np.arange(len(sent)), [len(own) for own in sent])[example[often]]
        order = np.argsort(home, kind="stable")
        homes, first = np.unique(home[order], return_index=True)
        groups = np.split(order, first[1:]) if len(homes) else []
        return pa.table({"batch": part["batch"].take(pa.array(homes)).combine_chunks().cast(pa.int64()),
                         "keys": pa.array([pack(keys[own]) for own in groups], pa.binary()),
                         "times": pa.array([totals[own].tobytes() for own in groups], pa.binary())})

    return add


def _spell(longest: int):
    """The words of the runs that a batch was asked for."""
    def write(texts: pa.Table, asked: pa.Table) -> pa.Table:
        langs, phrases, sizes, times = [], [], [], []
        if asked.num_rows and texts.num_rows:
            keys = np.concatenate([unpack(packed) for packed in asked["keys"].to_pylist()])
            totals = np.frombuffer(b"".join(asked["times"].to_pylist()), np.int64)[np.argsort(keys)]
            keys = np.sort(keys)
            for lang, words, begins, runs, whole in runs_by_language(texts, longest):
                for size, (run, complete) in enumerate(zip(runs, whole)):
                    place = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
                    found, example = np.unique(np.where(complete & (keys[place] == run), place, -1), return_index=True)
                    for at, start in zip(found.tolist(), begins[example].tolist()):
                        if at >= 0:
                            langs.append(lang)
                            phrases.append(b" ".join(words[start:start + size]))
                            sizes.append(size)
                            times.append(totals[at])
        return pa.table({"lang": pa.array(langs, pa.string()), "phrase": pa.array(phrases, pa.binary()).cast(pa.string()),
                         "size": pa.array(sizes, pa.int32()), "times": pa.array(times, pa.int64())})

    return write


def frequent_runs(docs: DataFrame, longest: int, least: int, id_col: str = "doc_id", lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """``lang, phrase, size, times`` of all runs of up to ``longest`` words found at least ``least`` times.

    The empty run, of size 0, counts all words of a language.
    """
    texts = narrow(docs, id=id_col, lang=lang_col, text=text_col).withColumn("lang", F.coalesce("lang", F.lit("und")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    batches = 1 + size // TEXT_BYTES
    dealt = texts.select("lang", "text", F.pmod(F.xxhash64("id", "text"), F.lit(batches)).alias("batch"))
    counts = dealt.groupBy("batch").applyInArrow(_graph(longest, np.uint64(min(2 ** 64 // batches + 1, 2 ** 64 - 1))),
                                                 "batch bigint, part bigint, keys binary, times binary")
    asked = counts.groupBy("part").applyInArrow(_frequent(least), "batch bigint, keys binary, times binary")
    return dealt.groupBy("batch").cogroup(asked.groupBy("batch")).applyInArrow(
        _spell(longest), "lang string, phrase string, size int, times bigint")


def phrase_scores(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, best: int | None = None,
                  id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase of 2 to ``longest`` words that stands for itself.

    Phrases occur at least ``least`` times (``a``). The score is a millionth part of a*a / (l*r) for the
    cut into two parts, found ``l`` and ``r`` times, that scores lowest; of equal cuts the first. A phrase is
    dropped when a longer one that holds it occurs at least ``covered_percent`` in a hundred times as often.
    All numbers are exact up to 10^14 words a language; beyond, the job fails. With ``best``, only the first
    phrases of each language are returned, with their ``rank``: by score, then count, then UTF-8 bytes.
    """
    # Each part of a frequent phrase is at least as frequent, so nothing rarer is looked up below.
    known = stored(frequent_runs(docs, longest, least, id_col, lang_col, text_col), "phrases")
    totals = known.where("size = 0").select("lang", F.col("times").alias("n"))
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.split("phrase", " ").alias("words"), F.col("times").alias("a"))

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    covers = phrases.where("size > 2").select("lang", "a", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("cover"))
    own = phrases.join(covers, ["lang", "phrase"], "left").where(
        F.col("cover").isNull() | (F.col("cover") * 100 < F.col("a") * covered_percent))

    cuts = own.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda cut: F.struct(
        cut.alias("cut"), part(F.lit(1), cut).alias("head"), part(cut + 1, F.col("size")).alias("tail")))).alias("c")).select("lang", "phrase", "a", "c.*")
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("times").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("times").alias("r"))
    wide = lambda name: F.col(name).cast("decimal(15,0)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).select(
        "lang", "phrase", "a", "l", "r", "cut", (wide("a") * wide("a") * F.lit(SCORE_UNIT).cast("decimal(7,0)")).alias("up"), (wide("l") * wide("r")).alias("down"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("up div down").alias("score"), "cut", "l", "r")).alias("best"))
    found = lowest.select("lang", "phrase", "a", "best.l", "best.r", "best.score")
    if best is not None:
        found = top_k_per_group(found, ["lang"], best, [F.desc("score"), F.desc("a"), F.asc("phrase")])
    return found.join(totals, "lang")


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2000 set phrases of each language of the documents."""
    found = phrase_scores(read_table(spark, tables_dir, "documents"), best=2000)
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def passages(docs: DataFrame, longest: int = 3, least: int = 10, id_col: str = "doc_id", lang_col: str = "lang",
             text_col: str = "text") -> DataFrame:
    """``lang, passage, times``: frequent edges joined wherever nothing else enters or leaves a node.

    Each round doubles the length of all joined passages, so their number follows the logarithm of the
    longest one. No passage is a circle, as every piece of text enters one somewhere.
    """
    known = stored(frequent_runs(docs, longest, least, id_col, lang_col, text_col), "phrases")
    head, tail = F.substring_index("phrase", " ", longest - 1), F.substring_index("phrase", " ", 1 - longest)
    edges = known.where(F.col("size") == longest).select("lang", "phrase", head.alias("from"), tail.alias("to"), "times")
    nodes = known.where(F.col("size") == longest - 1).select("lang", F.col("phrase").alias("node"), F.col("times").alias("flow"))
    # An edge is the only way into and out of a node when it carries all that passes there.
    into = edges.select("lang", F.col("to").alias("node"), F.col("phrase").alias("before"), F.col("times").alias("in"))
    out = edges.select("lang", F.col("from").alias("node"), F.col("phrase").alias("after"), F.col("times").alias("out"))
    joints = stored(into.join(out, ["lang", "node"]).join(nodes, ["lang", "node"]).where("in = flow and out = flow")
                    .select("lang", "before", "after"), "joints")
    # ``next`` is the edge that a passage goes on with.
    steps = stored(edges.join(joints.withColumnRenamed("before", "phrase"), ["lang", "phrase"], "left").select(
        "lang", "phrase", "times", F.col("after").alias("next"), F.array("phrase").alias("edges")), "passages")
    while not steps.where("next is not null").isEmpty():
        ahead = steps.select("lang", F.col("phrase").alias("next"), F.col("next").alias("beyond"), F.col("edges").alias("more"))
        longer = F.when(F.col("more").isNull(), F.col("edges")).otherwise(F.concat("edges", "more"))
        steps = stored(steps.join(ahead, ["lang", "next"], "left").select(
            "lang", "phrase", "times", F.col("beyond").alias("next"), longer.alias("edges")), "passages")
    starts = steps.join(joints.select("lang", F.col("after").alias("phrase")), ["lang", "phrase"], "left_anti")
    last_words = F.transform(F.slice("edges", 2, F.size("edges")), lambda edge: F.substring_index(edge, " ", -1))
    return starts.select("lang", F.concat_ws(" ", F.col("edges")[0], last_words).alias("passage"), "times")
