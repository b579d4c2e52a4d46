from collections import Counter

from pyspark.sql import functions as F

from cauce.operators.skew import heavy_keys, spread_join


def tables(spark):
    """Key 7 has half of the rows, a fifth has none, and key 3 matches twice."""
    rows = spark.range(4000).select(
        F.col("id").alias("row"),
        F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, None)
        .otherwise(F.col("id") % 100).cast("long").alias("key"))
    other = spark.createDataFrame([(7, "heavy"), (3, "a"), (3, "b"), (1000, "unused"), (None, "null")],
                                  "key long, name string")
    return rows, other


def test_same_rows_as_a_plain_join(spark):
    rows, other = tables(spark)
    for how in ("left", "inner"):
        got = spread_join(rows, other, "key", how, slice_rows=150)
        want = rows.join(other, "key", how).select("row", "key", "name")
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_a_heavy_key_and_null_keys_fill_no_task(spark):
    rows, other = tables(spark)
    assert {r.key: r._slices for r in heavy_keys(rows, "key", 150).collect()} == {7: 14}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_task = (spread_join(rows, other, "key", slice_rows=150)
                    .groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in per_task) < 1200  # 2,000 rows have key 7, over 8 tasks


def test_text_keys(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, ""), (4, "x")], "row long, key string")
    other = spark.createDataFrame([("x", 10), ("", 20)], "key string, value long")
    got = spread_join(rows, other, "key", slice_rows=1).collect()
    assert sorted((r.row, r.value) for r in got if r.value) == [(1, 10), (3, 20), (4, 10)]
    assert len(got) == 4
