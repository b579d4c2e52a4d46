import math

import numpy as np
import pytest

from cauce.llm import nearest as near


def brute(rows, queries, top=5):
    out = set()
    for q in queries:
        scores = sorted((-sum(a * b for a, b in zip(rows[q], v)), i) for i, v in rows.items() if i != q)
        out |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:top])}
    return out


@pytest.mark.parametrize("shard_rows", [10_000, 150])
def test_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(near, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(near, "BLOCK_QUERIES", 8)
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(0, 1, 6).round(2).tolist() for i in range(700)}
    vectors |= {i: vectors[0] for i in range(1_000, 1_400)}  # ties
    rows = [(i, v, "x") for i, v in vectors.items()]
    rows += [(5_000, None, "x"), (5_050, [1.0, None] * 3, "x"), (5_100, [math.nan] * 6, "x"), (5_150, [math.inf] * 6, "x")]
    df = near.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string"))
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    got = {tuple(r) for r in near.nearest(df, df.filter("vec_id % 50 = 0")).collect()}
    assert got == brute(whole, [i for i in whole if i % 50 == 0])


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [2**40, 1]), (50, [2**20, -3]), (7, [1, 1, 1])], "vec_id long, v array<long>")
    got = {tuple(r) for r in near.nearest(df, df).collect()}
    assert got == {(0, 1, 50, 2**60 - 3), (50, 1, 0, 2**60 - 3)}
    assert near.nearest(df.limit(0), df.limit(0)).count() == 0


def test_repeated_rows_count_once(spark):
    rows = [(1, [1, 0]), (1, [1, 0]), (2, [3, 0]), (2, [3, 0]), (3, [2, 0]), (None, [9, 9])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = near.nearest(vectors, vectors.filter("vec_id = 1 OR vec_id IS NULL")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 3), (1, 2, 3, 2)]


def test_queries_skip_cells_that_cannot_hold_a_neighbour(spark, monkeypatch):
    monkeypatch.setattr(near, "SHARD_ROWS", 100)
    rng = np.random.default_rng(5)
    # Eight groups around the corners of a cube.
    centres = np.array([[1_000 if i >> d & 1 else -1_000 for d in range(3)] + [0] * 5 for i in range(8)])
    vectors = {i: (centres[i % 8] + rng.integers(-9, 9, 8)).astype(int).tolist() for i in range(1_600)}
    vectors |= {i: [i, 1] for i in range(2_000, 2_050)}  # another length
    searched = []
    search = near._search
    monkeypatch.setattr(near, "_search", lambda trees, queries, top: searched.append(queries.count()) or search(trees, queries, top))
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, v array<long>")
    got = {tuple(r) for r in near.nearest(df, df.filter("vec_id % 50 = 0")).collect()}
    alike = [{i: v for i, v in vectors.items() if len(v) == n} for n in (8, 2)]
    assert got == {r for rows in alike for r in brute(rows, [i for i in rows if i % 50 == 0])}
    assert searched[0] == 33 and searched[1] < 33 * 4  # each query could reach 15 more shards
