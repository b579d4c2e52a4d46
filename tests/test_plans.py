"""Physical plan checks: filters reach the scan, scans read only needed columns, no
Python runs per row and no join pairs every row with every other."""

from cauce.plans.refine import Layers
from cauce.plans.report import rate_by_region


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_cutoff_is_pushed_to_the_scan(spark, small):
    plan = _plan(Layers(spark, small).silver("prospectos"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThan(updated_at,2024-01-01 00:00:00)" in p for p in pushed)


def test_report_prunes_columns_and_stays_in_the_jvm(spark, small):
    plan = _plan(rate_by_region(Layers(spark, small).gold))
    assert "direccion" not in plan and "curpProspecto" not in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan
    assert "BroadcastHashJoin" in plan


def test_small_source_upsert_does_not_shuffle_the_target(spark, workdir):
    from cauce.operators.merge import upsert
    target_path = f"{workdir}/target"
    spark.range(0, 50_000).selectExpr("id AS k", "CAST(id AS STRING) AS v") \
        .write.parquet(target_path)
    target = spark.read.parquet(target_path)
    source = spark.createDataFrame([(1, "x"), (70_000, "y")], "k long, v string")
    plan = _plan(upsert(target, source, ["k"]))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan and "FullOuter" not in plan


def test_latest_version_reads_its_input_once(spark, small):
    assert _plan(Layers(spark, small).bronze("ventas")).count("Scan parquet") <= 2  # the plan and its details


def test_null_lookup_keys_are_salted_not_split(spark):
    from cauce.operators.transforms import enrich
    left = spark.range(100).selectExpr("CASE WHEN id % 3 = 0 THEN NULL ELSE id END AS k", "id")
    look = spark.range(100).selectExpr("id AS k", "id * 2 AS v")
    plan = _plan(enrich(left, look, "k", ["v"], max_broadcast_rows=0))
    assert "Union" not in plan and "_slice" in plan


def test_reports_run_no_lookup_to_measure_it(spark, small, monkeypatch):
    def measured(*args, **kwargs):
        raise AssertionError("a lookup was computed to measure it")
    monkeypatch.setattr("cauce.operators.transforms.fits_broadcast", measured)
    assert rate_by_region(Layers(spark, small).gold).count() > 0


def test_dangling_references_read_each_table_once(spark, small):
    from cauce.plans.audits import orphan_counts, parse_audit
    layers = Layers(spark, small)
    optimized = orphan_counts(layers)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parquet") == 10
    assert parse_audit(layers)._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 5
