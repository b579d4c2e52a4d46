import datetime as dt
import random
from collections import defaultdict

import pytest

from cauce.operators import components
from cauce.operators.components import connected_components
from cauce.operators.sequence import sequence_within
from cauce.operators.transforms import enrich, first_event
from cauce.operators.versions import latest_per_key, version_starts
from cauce.session import stored


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(60):
        for batch in rnd.sample(range(10), rnd.randint(1, 4)):
            rows += [(key, batch, f"v{key}-{batch}")] * rnd.randint(1, 3)
    rows.append((None, 3, "null-key"))
    rows.append((None, 3, "null-key"))
    df = spark.createDataFrame(rows, "k int, batch_time int, v string")
    got = sorted((r.k, r.v) for r in latest_per_key(df, ["k"]).collect()
                 if r.k is not None)
    best = {}
    for k, b, v in rows:
        if k is not None and (k not in best or b > best[k][0]):
            best[k] = (b, v)
    assert got == sorted((k, v) for k, (_, v) in best.items())
    assert latest_per_key(df, ["k"]).filter("k IS NULL").count() == 2


def test_version_starts(spark):
    rows = [(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (1, 3, "b"), (1, 4, "a"), (2, 2, None),
            (2, 3, None), (2, 5, "c")]
    df = spark.createDataFrame(rows, "k int, batch_time int, v string")
    got = sorted((r.k, r.batch_time) for r in version_starts(df, ["k"], ["v"]).collect())
    assert got == [(1, 1), (1, 3), (1, 4), (2, 2), (2, 5)]


@pytest.mark.parametrize("partitions, reuse", [(1, "true"), (3, "true"), (8, "false")])
def test_sequence_within_splits_a_hot_group(spark, partitions, reuse):
    """Also where Spark plans the range partitioning anew for each use."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        check_sequence(spark, partitions)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def check_sequence(spark, partitions):
    rnd = random.Random(partitions)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(600):
        group = 1 if i % 3 else rnd.choice([None, *range(2, 12)])  # group 1 holds two thirds
        rows.append((i, group, base + dt.timedelta(minutes=rnd.randint(0, 50))))
    df = spark.createDataFrame(rows, "id int, g int, t timestamp")
    out = sequence_within(df, "g", ["t", "id"], carry=["id", "t"], partitions=partitions)
    got = {r.id: (r.position, r.prev_id, r.prev_t) for r in out.collect()}
    by_group = defaultdict(list)
    for i, g, t in rows:
        by_group[g].append((t, i))
    for g, items in by_group.items():
        items.sort()
        for pos, (t, i) in enumerate(items, start=1):
            prev = items[pos - 2] if pos > 1 else (None, None)
            assert got[i] == (pos, prev[1], prev[0])


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(n, f"id{rnd.randint(0, 40)}") for n in range(120) for _ in range(rnd.randint(0, 2))]
    # A long chain: node 200+i shares an identifier with node 201+i.
    edges += [(200 + i, f"chain{i}") for i in range(15)] + [(201 + i, f"chain{i}") for i in range(15)]
    # One identifier shared by many nodes.
    edges += [(300 + i, "hub") for i in range(40)]
    df = spark.createDataFrame(edges, "node long, ident string")
    got = {r.node: r.component for r in connected_components(df).collect()}

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    holders = defaultdict(set)
    for n, i in edges:
        holders[i].add(n)
    linked = set()
    for nodes in holders.values():
        nodes = sorted(nodes)
        if len(nodes) > 1:
            linked.update(nodes)
            for n in nodes[1:]:
                a, b = find(nodes[0]), find(n)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in linked:
        members[find(n)].append(n)
    expected = {n: min(ns) for ns in members.values() for n in ns}
    assert got == expected


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: rounds.append(1) or stored(df, purpose))
    ids = list(range(1_000))
    random.Random(1).shuffle(ids)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = components.link_components(links).collect()
    assert {r.a for r in got} == set(ids) and {r.component for r in got} == {0}
    assert len(rounds) <= 20


def test_enrich_keeps_unmatched_and_null_keys_both_ways(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (1, "d")], "k int, x string")
    lookup = spark.createDataFrame([(1, "one"), (1, "uno"), (None, "nothing")], "k int, y string")
    for limit in (500_000, 0):
        got = sorted(repr(tuple(r)) for r in enrich(left, lookup, "k", ["y"],
                                                    max_broadcast_rows=limit).collect())
        assert got == sorted(repr(t) for t in [(1, "a", "one"), (1, "a", "uno"), (1, "d", "one"),
                                               (1, "d", "uno"), (2, "b", None), (None, "c", None)])


def test_first_event(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (2, 9), (None, 1)], "k int, t int")
    assert sorted(tuple(r) for r in first_event(df, "k", "t", "first").collect()) == [(1, 3), (2, 9)]
