"""Report rows merged per ID, on made-up rows."""

from cauce.plans.gold_merge import merge_report


def test_all_rows_of_an_id_are_replaced_together(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old"), (2, "old")], "ID long, ORIGEN string")
    source = spark.createDataFrame([(1, "new"), (3, "new"), (3, "new")], "ID long, ORIGEN string")
    got = sorted(tuple(r) for r in merge_report(target, source).collect())
    assert got == [(1, "new", "updated"), (2, "old", "kept"), (3, "new", "inserted"), (3, "new", "inserted")]
