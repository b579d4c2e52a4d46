"""Comparing and repairing stored tables, on made-up rows."""

import pytest
from pyspark.sql import functions as F
from cauce.plans.repair import repair
from cauce.sources.changes import GroupTable
from cauce.sources.layers import LayerStore

SCHEMA = "k long, v string, w string"


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def test_the_expected_rows_are_computed_once(spark, workdir):
    computed = spark.sparkContext.accumulator(0)

    def value(k):
        computed.add(1)
        return f"v{k}"

    expected = spark.range(20).select(F.col("id").alias("k"), F.udf(value)("id").alias("v"))
    table = GroupTable(LayerStore(spark, workdir, fresh=True), "bronze", "t", ["k"], expected.schema)
    table.upsert(spark.createDataFrame([(k, f"v{k}") for k in range(1, 20)], "k long, v string"), 1)
    assert [tuple(r) for r in repair(table, expected, 2).collect()] == [(0, "lost")]
    assert computed.value == 20


def test_groups_are_replaced_whole(spark, workdir):
    table = GroupTable(LayerStore(spark, workdir, fresh=True), "gold", "t", ["k"], rows(spark).schema)
    table.upsert(rows(spark, (1, "a", None), (1, "a", None), (2, "b", None), (None, "n", None)), 1)
    table.upsert(rows(spark, (1, "c", None), (3, "d", None), (3, "d", None)), 2)
    now = sorted([(1, "c", None), (2, "b", None), (3, "d", None), (3, "d", None), (None, "n", None)], key=str)
    assert sorted(map(tuple, table.read().collect()), key=str) == now
    table.upsert(rows(spark, *[(k, "e", None) for k in range(4, 9)]), 3)  # folds
    assert table.read(before_run=3).count() == 5 and table.read().count() == 10
    with pytest.raises(ValueError):
        table.load(rows(spark))
