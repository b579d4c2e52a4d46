"""A missed extract that is loaded late, against tables that never missed it. All rows are made up."""

import datetime as dt
from collections import Counter

import pytest

from cauce.plans.layer_jobs import run_concurrently
from cauce.plans.specs import SPECS, TABLES
from cauce.sources.changes import ChangeTable
from cauce.sources.layers import LayerStore


def _groups(df, key):
    groups = {}
    for r in df.collect():
        groups.setdefault(r[key], Counter())[tuple(r)] += 1
    return groups


def _state(read, report):
    """The rows of every key of every table, from ``read(layer, table)`` and the ``report``."""
    places = [(layer, t) for layer in ("bronze", "silver") for t in TABLES]
    groups = run_concurrently([lambda p=p: _groups(read(*p), SPECS[p[1]].key) for p in places])
    return dict(zip(places, groups)) | {("gold", "prospectos_activaciones"): _groups(report, "ID")}


def _rebuilt(layers):
    return _state(lambda layer, t: getattr(layers, layer)(t), layers.gold)


@pytest.mark.parametrize("fresh", [True, False])
def test_a_missed_run_is_read_behind_later_folds(spark, workdir, fresh):
    schema = "k long, v string"
    table = ChangeTable(LayerStore(spark, workdir, fresh=fresh), "bronze", "t", ["k"], spark.createDataFrame([], schema).schema)
    table.upsert(spark.createDataFrame([(1, "a"), (2, "a")], schema), 10)
    table.upsert(spark.createDataFrame([(1, "c"), (3, "c")], schema), 30)  # folded here
    late = spark.createDataFrame([(1, "b"), (2, "b"), (3, "b"), (4, None), (None, "x")], schema)
    assert sorted(tuple(r) for r in table.fill_in(late, 20).collect()) == [(2, "b", "updated"), (4, None, "inserted")]
    now = sorted((tuple(r) for r in table.read().collect()), key=str)
    assert now == [(1, "c"), (2, "b"), (3, "c"), (4, None), (None, "x")]
    assert table.fill_in(late, 20).isEmpty()
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == now
    keys = spark.createDataFrame([(1,), (2,), (9,)], "k long")
    assert sorted(tuple(r) for r in table.read_keys(keys).collect()) == [(1, "c"), (2, "b")]
