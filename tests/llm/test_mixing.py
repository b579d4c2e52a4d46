"""Texts in this file are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from cauce.llm import mixing


def brute_targets(sizes, weights, budget=1.5, most=2.0):
    """Split the budget by weight, stop sources at their cap, split the rest again."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), budget * sum(sizes.values()), set(names)
    while open_:
        unit = left / sum(weight[n] for n in open_)
        full = {n for n in open_ if most * sizes[n] <= unit * weight[n]}
        if not full:
            return target | {n: unit * weight[n] for n in open_}
        target |= {n: most * sizes[n] for n in full}
        left -= sum(most * sizes[n] for n in full)
        open_ -= full
    return target


def documents(spark):
    per_source = {"a": 40, "B": 900, "é": 300, "z": 30, None: 700, "b": 5, "empty": 2}
    rows, i = [], 0
    for source, n in per_source.items():
        for _ in range(n):
            text = None if source == "empty" else " word two\tthree " * (1 + i % 3)
            rows.append((i, text, source, "x"))
            i += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, weight string")


def test_targets_match_brute_force(spark):
    docs = documents(spark)
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len([w for w in (r.text or "").replace("\t", " ").split(" ") if w])
    got = {r.source: r.target for r in mixing.source_targets(
        docs.select("source", mixing.word_count(F.col("text")).alias("size"))).collect()}
    want = brute_targets(dict(sizes), mixing.WEIGHTS)
    assert got.keys() == want.keys()
    assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = documents(spark)
    mixed = mixing.mix(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    taken = Counter(r.source for r in mixed.collect())
    words = mixed.select("source", mixing.word_count(F.col("text")).alias("n")).groupBy("source").sum("n")
    got = {r[0]: r[1] for r in words.collect()}
    want = {r.source: r.target for r in mixing.source_targets(
        docs.select("source", mixing.word_count(F.col("text")).alias("size"))).collect()}
    assert all(abs(got.get(s, 0) - want[s]) <= 0.2 * want[s] + 12 for s in want)
    assert taken == Counter(r.source for r in mixing.mix(docs.repartition(3)).collect())
    assert mixed.agg(F.max("copy")).first()[0] == 2
    assert mixing.mix(docs.limit(0)).count() == 0


def test_places_in_order(spark):
    df = spark.createDataFrame([(f"s{i:03}",) for i in range(200)] + [(None,)], "source string")
    got = sorted((r.position, r.source) for r in mixing.in_order(df, "source").collect())
    assert [p for p, _ in got] == list(range(201)) and got[-1][1] is None
    assert [s for _, s in got[:-1]] == sorted(s for _, s in got[:-1])
