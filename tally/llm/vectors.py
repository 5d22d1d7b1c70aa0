"""Groups of nearly equal embedding vectors, found by a forest of random-projection trees.

A tree divides all vectors again and again at the median of their projections on a random direction.
Vectors near a cut go to both sides, so that close ones seldom part, and many trees make up for the
pairs that one tree misses. The cuts are learned from a bounded sample; all vectors then run through
all trees. Vectors of a leaf are compared with each other in double precision. A leaf too large for
a task is compared in pairs of parts, so no vector is left out of it.

A pair that shares several leaves is counted in the first of them only. Equal vectors are compared once,
for all their rows. The linked vectors are then joined into groups.

Vectors that are null, empty, zero or hold null or non-finite components are linked with nothing, and
neither are vectors of different lengths. Ids may be null or repeated: rows are judged by their vectors,
and a null id is a group's id only if no member has another. An empty table has no groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.components import components
from tally.llm.frames import narrow, stored
from tally.sources.tables import read_table

SAMPLE_VECTORS, LEAST_SAMPLE = 20_000, 40
TREES, LEAF_VECTORS, PART_VECTORS = 8, 1000, 1000


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and unit vectors, in double precision, of the vectors of each length."""
    values = [np.asarray(vector, np.float64) for vector in vectors.to_pylist()]
    lengths = np.array([len(value) for value in values])
    groups = []
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        block = np.stack([values[i] for i in at])
        # Scaled by the largest component first, so that squares neither overflow nor vanish.
        block /= np.abs(block).max(axis=1, keepdims=True)
        groups.append((at, block / np.linalg.norm(block, axis=1, keepdims=True)))
    return groups


class Forest:
    """Random cuts, and the leaves that vectors reach by them."""

    def __init__(self, sample: list[tuple[np.ndarray, np.ndarray]], total: int, least_cosine: float, seed: int = 1) -> None:
        """Learn cuts from the unit vectors of ``sample``, for leaves of about ``LEAF_VECTORS`` of ``total`` vectors."""
        self.random, self.leaves = np.random.default_rng(seed), 0
        self.trees: dict[int, list] = {}
        drawn = sum(len(at) for at, _ in sample)
        for _, units in sample:
            length = units.shape[1]
            # A pair at the least similarity differs by about this much on a random direction.
            overlap = np.sqrt(2 - 2 * least_cosine) / np.sqrt(length) / 2
            self.trees[length] = [self._grow(units, max(LEAST_SAMPLE, LEAF_VECTORS * drawn / total), overlap) for _ in range(TREES)]
        del self.random

    def _leaf(self) -> int:
        self.leaves += 1
        return self.leaves - 1

    def _grow(self, units: np.ndarray, enough: float, overlap: float):
        if len(units) <= enough:
            return self._leaf()
        direction = self.random.standard_normal(units.shape[1])
        direction /= np.linalg.norm(direction)
        places = units @ direction
        cut = np.median(places)
        low, high = places <= cut + overlap, places > cut - overlap
        if max(low.sum(), high.sum()) > 0.9 * len(units):
            return self._leaf()  # too dense to be divided without parting close vectors
        return (direction, cut - overlap, cut + overlap,
                self._grow(units[places <= cut], enough, overlap), self._grow(units[places > cut], enough, overlap))

    def reached(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's position and a leaf that it reaches, over all trees."""
        found = []
        # Lengths that the sample did not show are rare; they share a leaf of their own.
        todo = [(tree, np.arange(len(units))) for tree in self.trees.get(units.shape[1], [self.leaves])]
        while todo:
            node, at = todo.pop()
            if isinstance(node, int):
                found.append((at, np.full(len(at), node)))
            elif len(at):
                direction, low, high, left, right = node
                places = units[at] @ direction
                todo += [(left, at[places <= high]), (right, at[places > low])]
        return np.concatenate([at for at, _ in found]), np.concatenate([leaf for _, leaf in found])


def _route(forest: Forest):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [None] * batch.num_rows
            for at, units in unit_rows(batch["vector"]) if batch.num_rows else []:
                places, reached = forest.reached(units)
                order = np.lexsort((reached, places))
                for place, own in zip(at, np.split(reached[order], np.flatnonzero(np.diff(places[order])) + 1)):
                    leaves[place] = own
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], [*batch.schema.names, "leaves"])

    return run


def compare_leaf(units: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int, parts: np.ndarray,
                 least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector first found in this leaf, counting copies, and the smallest vector that it leads to."""
    close = units @ units.T >= least_cosine
    np.fill_diagonal(close, False)
    if parts.min() != parts.max():
        close &= parts[:, None] != parts  # a part's own pairs are compared elsewhere
    # Pairs that already shared an earlier leaf were counted there.
    linked = np.flatnonzero(close.any(axis=1))
    earlier = [leaves[i][leaves[i] < leaf] for i in linked]
    names, place = np.unique(np.concatenate([np.empty(0, np.int32), *earlier]), return_inverse=True)
    member = np.zeros((len(linked), len(names)), np.float32)
    member[np.repeat(np.arange(len(linked)), [len(own) for own in earlier]), place] = 1
    new = close[np.ix_(linked, linked)] & (member @ member.T == 0)
    links = np.zeros(len(units), np.int64)
    links[linked] = new @ copies[linked]
    # Spread the smallest position along the links until nothing changes.
    group, before = np.arange(len(units)), None
    near = close[np.ix_(linked, linked)]
    while before is None or (group != before).any():
        before = group.copy()
        if len(linked):
            group[linked] = np.minimum(group[linked], np.where(near, group[linked], len(units)).min(axis=1))
            group = group[group]
    return links, group


def _compare(least_cosine: float):
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        nodes, copies, parts = (block[name].to_numpy() for name in ("node", "copies", "part"))
        leaves = [np.asarray(own, np.int32) for own in block["leaves"].to_pylist()]
        found = []
        for at, units in unit_rows(block["vector"]):
            links, group = compare_leaf(units, copies[at], [leaves[i] for i in at], block["leaf"][0].as_py(), parts[at], least_cosine)
            own = np.flatnonzero((links > 0) | (group != np.arange(len(at))))
            found.append((nodes[at[own]], nodes[at[group[own]]], links[own]))
        return pa.table({name: pa.array(np.concatenate(column), pa.int64()) for name, column in zip(("a", "b", "links"), zip(*found))})

    return run


def similar_vectors(rows: DataFrame, least_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, links, component, kept`` for every row.

    ``links`` is how many other rows have a vector at least ``least_cosine`` similar, ``component`` the
    smallest id that links lead to, and ``kept`` marks the rows that have that id.
    """
    vectors = narrow(rows, id=id_col, vector=vector_col)
    number = lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    usable = F.coalesce(F.forall("vector", number) & F.exists("vector", lambda value: value != 0), F.lit(False))
    # Each distinct vector is a node. Nodes are numbered in the order of their smallest ids, null last.
    classes = (vectors.where(usable).groupBy("vector").agg(F.min("id").alias("keep"), F.count(F.lit(1)).alias("copies"))
               .orderBy(F.asc_nulls_last("keep")).withColumn("node", F.monotonically_increasing_id()))
    classes = stored(classes, "vectors")
    sample = classes.orderBy(F.xxhash64("vector")).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"]
    forest = Forest(unit_rows(sample) if len(sample) else [], max(classes.count(), 1), least_cosine)
    schema = f"vector {dict(classes.dtypes)['vector']}, copies bigint, node bigint, leaves array<int>"
    routed = stored(classes.drop("keep").mapInArrow(_route(forest), schema), "leaves")
    # There are no more leaves than the sample allows, so their sizes can be sent to every task.
    members = routed.withColumn("leaf", F.explode("leaves"))
    sizes = members.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # A vector of part p meets every other part once, and the vectors of its own part.
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    blocks = members.join(F.broadcast(sizes), "leaf").withColumn("part", part).withColumn("pair", F.explode(pairs))
    found = stored(blocks.groupBy("leaf", "pair").applyInArrow(_compare(least_cosine), "a bigint, b bigint, links bigint"), "vector-links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(found.where("a != b").select("a", "b"))
    leaders = groups.join(classes.select(F.col("node").alias("component"), F.col("keep").alias("leader")), "component").select("node", "leader")
    # Only vectors with links or copies are looked up again.
    known = (classes.join(links, "node", "left").join(leaders, "node", "left").where("links > 0 or copies > 1")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("leader", "keep").alias("leader")))
    component = F.coalesce("leader", "id")
    return vectors.join(known, "vector", "left").select(
        "id", F.coalesce("links", F.lit(0)).alias("links"), component.alias("component"), F.col("id").eqNullSafe(component).alias("kept"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95, for every vector."""
    found = similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), "kept")
