"""Tables stored as changes, on made-up rows."""

import os

import pytest

from cauce.sources.changes import ChangeTable, GroupTable
from cauce.sources.layers import LayerStore


def _table(spark, workdir, fresh):
    schema = spark.createDataFrame([], "k long, v string").schema
    return ChangeTable(LayerStore(spark, workdir, fresh=fresh), "bronze", "t", ["k"], schema)


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), "k long, v string")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _read(table, before_run=None):
    return sorted((tuple(r) for r in table.read(before_run).collect()), key=str)


def test_an_upsert_writes_its_own_rows_and_folds_now_and_then(spark, workdir):
    table = _table(spark, workdir, fresh=True)
    assert table.read() is None
    assert table.upsert(_rows(spark, *[(i, "a") for i in range(5)]), 1) == 5
    assert table.upsert(_rows(spark, (0, "b")), 2) == 1
    assert _read(table) == [(0, "b")] + [(i, "a") for i in range(1, 5)]
    assert table.upsert(_rows(spark, (0, None), (1, "c"), (7, "c"), (8, "c")), 3) == 4 + 7
    now = _read(table)
    assert now == sorted([(0, None), (1, "c"), (2, "a"), (3, "a"), (4, "a"), (7, "c"), (8, "c")], key=str)
    assert _read(table, before_run=3) == [(0, "b")] + [(i, "a") for i in range(1, 5)]
    assert table.most_rows() == 7 and table.history().count() == 10


def test_a_repeated_run_replaces_its_rows_even_after_a_fold(spark, workdir):
    table = _table(spark, workdir, fresh=False)
    table.upsert(_rows(spark, (1, "a"), (None, "x")), 1)
    table.upsert(_rows(spark, (1, "b"), (None, "x")), 2)
    assert _read(table) == [(1, "b"), (None, "x"), (None, "x")]
    table.upsert(_rows(spark, (1, "c"), (2, "c")), 2)
    assert _read(table) == [(1, "c"), (2, "c"), (None, "x")]


def test_loaded_extracts_are_versions_and_old_ones_expire(spark, workdir):
    table = _table(spark, workdir, fresh=True)
    extracts = spark.sql("""SELECT k, v, timestamp_micros(t) AS batch_time FROM VALUES
        (1L, 'a', 10L), (1L, 'a', 10L), (2L, 'a', 10L), (1L, 'b', 20L), (3L, 'c', 30L), (1L, NULL, 40L)
        AS r(k, v, t)""")
    table.load(extracts)
    assert table.versions() == [10, 20, 30, 40]
    states = {v: _read(table, v + 1) for v in table.versions()}
    assert states[10] == [(1, "a"), (2, "a")] and states[40] == [(1, None), (2, "a"), (3, "c")]
    folder = table.store.table_dir("bronze", "t")
    for _ in range(2):  # the second time changes nothing
        table.expire(25)
        assert table.versions() == [20, 30, 40]
        assert {v: _read(table, v + 1) for v in table.versions()} == {v: states[v] for v in (20, 30, 40)}
        assert {f for f in os.listdir(folder) if "=" in f} == {"compacted=20", "run=30", "run=40"}
    for expired in (lambda: table.read(before_run=11), lambda: table.upsert(_rows(spark, (1, "z")), 20)):
        with pytest.raises(ValueError):
            expired()
    table.expire(5)
    assert table.versions() == [20, 30, 40]


def test_loading_no_extract_gives_an_empty_table(spark, workdir):
    table = _table(spark, workdir, fresh=True)
    table.load(spark.sql("SELECT 1L AS k, 'a' AS v, current_timestamp() AS batch_time WHERE false"))
    assert _read(table) == []


@pytest.mark.parametrize("kind", [ChangeTable, GroupTable])
@pytest.mark.parametrize("fresh", [True, False])
def test_a_read_does_not_shuffle_the_folded_table(spark, workdir, fresh, kind):
    schema = spark.createDataFrame([], "k long, v string").schema
    table = kind(LayerStore(spark, workdir, fresh=fresh), "bronze", "t", ["k"], schema)
    table.upsert(_rows(spark, *[(i, "a") for i in range(40)], (None, "a")), 10)
    assert "Exchange" not in _plan(table.read())
    table.upsert(_rows(spark, (1, "b"), (None, "b")), 20)
    table.upsert(_rows(spark, (1, "c"), (50, None)), 30)
    now = table.read()
    kept = _plan(now).split("LeftAnti")[1].split("BroadcastExchange")[0]
    assert "FileScan" in kept and "hashpartitioning" not in kept
    nulls = [(None, "a"), (None, "b")] if kind is ChangeTable else [(None, "b")]
    want = sorted([(0, "a"), (1, "c"), *[(i, "a") for i in range(2, 40)], (50, None), *nulls], key=str)
    assert _read(table) == want
    table.upsert(_rows(spark, (2, "z")), 5)  # older than all: the first fold is made anew
    assert _read(table) == want and _read(table, before_run=6) == [(2, "z")]


def test_rows_of_an_earlier_run_can_be_the_newest(spark, workdir):
    schema = spark.createDataFrame([], "k long, t long").schema
    table = ChangeTable(LayerStore(spark, workdir, fresh=True), "bronze", "t", ["k"], schema, order="t")
    for run, rows in enumerate([[(1, 5), (2, 5), (3, 5), (4, 5), (5, 5)], [(1, 4), (2, 6)], [(1, 3), (6, 1)]]):
        table.upsert(spark.createDataFrame(rows, schema), run)
    assert _read(table) == [(1, 5), (2, 6), (3, 5), (4, 5), (5, 5), (6, 1)]


def test_a_fold_shuffles_only_the_keys_of_the_run_it_takes_in(spark, workdir, monkeypatch):
    plans = []
    compact = LayerStore.compact

    def watched(self, layer, table, schema, run, fold):
        def seen(rows):
            folded = fold(rows)
            plans.append(_plan(folded))
            return folded
        compact(self, layer, table, schema, run, fold=seen)

    monkeypatch.setattr(LayerStore, "compact", watched)
    for kind, nulls in ((ChangeTable, ["a", "b"]), (GroupTable, ["b"])):
        schema = spark.createDataFrame([], "k long, v string").schema
        table = kind(LayerStore(spark, workdir, fresh=True), "silver", kind.__name__, ["k"], schema)
        table.upsert(_rows(spark, (1, "a"), (2, "a"), (None, "a")), 1)
        table.upsert(_rows(spark, (2, "b"), (3, "b"), (None, "b")), 2)
        assert "Window" not in plans.pop() and not plans
        assert "Join" not in _plan(table.read())  # all rows are in the fold
        assert _read(table) == sorted([(1, "a"), (2, "b"), (3, "b"), *[(None, v) for v in nulls]], key=str)
