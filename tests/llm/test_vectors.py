"""Groups of near vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tally.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, links int"


def all_pairs(rows: list[tuple], least: float) -> dict[int, tuple]:
    """Links and smallest reachable id of each row, by comparing everything with everything."""
    def unit(vector):
        if not vector or any(value is None or not np.isfinite(value) for value in vector) or not any(vector):
            return None
        own = np.asarray(vector, np.float32).astype(np.float64)
        return own / np.linalg.norm(own)

    units = [unit(row[1]) for row in rows]
    near = [[j for j, b in enumerate(units) if i != j and a is not None and b is not None and len(a) == len(b) and a @ b >= least]
            for i, a in enumerate(units)]
    result = {}
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        smallest = min(rows[j][0] for j in seen)
        result[row[0]] = (len(near[i]), smallest, smallest == row[0])
    return result


def made_up_vectors(size: int) -> list[tuple]:
    # Made up for the test: groups of near and equal vectors, chains, and rows that cannot be compared.
    rng = np.random.default_rng(size)
    found = [rng.standard_normal(24) for _ in range(size)]
    for centre, spread, members in ((0, 0.05, 90), (1, 0.15, 40), (2, 0.2, 30)):
        found += [found[centre] + spread * rng.standard_normal(24) for _ in range(members)]
    found += [found[3]] * 25 + [found[3] * 2, -found[3]] + [rng.standard_normal(7)] * 2
    found = [vector.astype(np.float32).tolist() for vector in found]
    found += [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [0.0] * 23, [1e-30] * 24, [1e30] * 24]
    ids = rng.permutation(len(found)).tolist()
    return [(id_, vector, 1, "clash", 7) for id_, vector in zip(ids, found)]


@pytest.mark.parametrize("leaf,part", [(1000, 1000), (60, 50)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, leaf, part):
    monkeypatch.setattr(vectors, "LEAF_VECTORS", leaf)
    monkeypatch.setattr(vectors, "PART_VECTORS", part)
    rows = made_up_vectors(700)
    found = vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {row.id: (row.links, row.component, row.kept) for row in found}
    want = all_pairs(rows, 0.95)
    assert len(found) == len(rows) and set(got) == set(want)
    missed = sum(want[i][0] for i in want) - sum(got[i][0] for i in got)
    assert all(got[i][0] <= want[i][0] for i in want) and 0 <= missed <= 0.002 * sum(want[i][0] for i in want)
    assert {i: own[1:] for i, own in got.items()} == {i: own[1:] for i, own in want.items()}


def test_null_and_repeated_ids(spark):
    near, far = [1.0, 0.0], [0.0, 1.0]
    rows = [(None, near, 0, "", 0), (5, near, 0, "", 0), (5, far, 0, "", 0), (None, [1.0, 0.1], 0, "", 0), (None, [-1.0, 0.0], 0, "", 0)]
    found = vectors.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, 2, 5, False), (5, 2, 5, True), (5, 0, 5, True), (None, 2, 5, False), (None, 0, None, True)]))


def test_an_empty_table_has_no_groups(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    only_null = spark.createDataFrame([(1, None, 0, "", 0)], SCHEMA)
    assert [tuple(row) for row in vectors.similar_vectors(only_null).collect()] == [(1, 0, 1, True)]
