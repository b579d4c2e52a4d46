"""The registered jobs over the smallest staged tables, checked against their own
invariants and against brute-force versions computed in pandas."""

import pytest
from pyspark.sql import functions as F

from cauce.plans import audits, gold, layer_jobs, prospects, report, sales, staging_jobs
from cauce.plans.refine import Layers
from cauce.plans.specs import SPECS, TABLES
from cauce.streaming import sales_streams


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("table", TABLES)
def test_bronze_has_one_row_per_key_from_latest_extract(spark, small, table):
    key = SPECS[table].key
    bronze = layer_jobs.bronze_job(spark, small, table)
    assert bronze.columns == SPECS[table].columns
    raw = spark.read.parquet(f"{small}/{table}.parquet").toPandas()
    latest = raw.sort_values("batch_time").groupby(key).tail(1)
    got = bronze.toPandas()
    assert len(got) == got[key].nunique() == raw[key].nunique()
    text = [c for c in SPECS[table].columns if c not in SPECS[table].parse]
    left = latest[text].sort_values(key).reset_index(drop=True).astype(object)
    right = got[text].sort_values(key).reset_index(drop=True).astype(object)
    assert left.where(left.notna(), None).values.tolist() == \
        right.where(right.notna(), None).values.tolist()


def test_gold_ids_are_silver_prospects(spark, small):
    g = gold.prospect_activations(spark, small)
    silver = layer_jobs.silver_job(spark, small, "prospectos")
    assert {r.ID for r in g.select("ID").distinct().collect()} == \
        {r.id_prospecto for r in silver.collect()}
    dups = report.gold_duplicate_ids(spark, small).collect()
    for d in dups:
        assert d.row_count == max(d.assignments, 1) * max(d.distributors, 1)


def test_stream_equals_batch_bronze(spark, small):
    streamed = sales_streams.stream_ingest_ventas(spark, small)
    assert _rows(streamed) == _rows(layer_jobs.bronze_job(spark, small, "ventas"))


def test_stream_sales_aggregates(spark, small):
    layers = Layers(spark, small)
    daily = sales_streams.stream_daily_sales_counts(spark, small)
    bronze = layers.bronze("ventas").filter(F.col("fechaVenta").isNotNull())
    want = bronze.groupBy(F.to_date("fechaVenta").alias("sale_day")).agg(
        F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum("cantidad"), F.lit(0)).alias("units"))
    assert _rows(daily) == _rows(want.select("sale_day", "sales", F.col("units").cast("bigint")))
    first = sales_streams.stream_first_sale_per_distributor(spark, small)
    rows = (layers.versions("ventas").filter(F.col("id_distribuidor").isNotNull())
            .filter(F.col("fechaVenta") > F.lit("2024-01-01 00:00:00").cast("timestamp")))
    want = rows.groupBy("id_distribuidor").agg(F.min("fechaVenta").alias("first_sale"),
                                               F.countDistinct("id_venta").alias("sales"))
    assert _rows(first) == _rows(want)


def test_sequences_match_a_plain_window(spark, small):
    from pyspark.sql import Window
    silver = Layers(spark, small).silver("ventas").filter(F.col("id_distribuidor").isNotNull())
    w = Window.partitionBy("id_distribuidor").orderBy("fechaVenta", "id_venta")
    want = silver.select("id_venta", "id_distribuidor", "fechaVenta",
                         F.row_number().over(w).cast("bigint").alias("running_sales"))
    assert _rows(sales.sales_running_total(spark, small)) == _rows(want)
    gaps = silver.select("id_venta", "id_distribuidor",
                         F.lag("id_venta").over(w).alias("prev_id_venta"),
                         F.floor((F.unix_micros("fechaVenta")
                                  - F.unix_micros(F.lag("fechaVenta").over(w))) / 1e6)
                         .cast("bigint").alias("gap_seconds"))
    assert _rows(sales.repeat_purchase_gaps(spark, small)) == _rows(gaps)


def test_zone_rank_matches_rank_function(spark, small):
    from pyspark.sql import Window
    got = sales.distributor_sales_rank_in_zone(spark, small)
    w = Window.partitionBy("id_zona").orderBy(F.col("sales").desc())
    want = got.select("id_zona", "id_distribuidor", "sales",
                      F.rank().over(w).cast("int").alias("zone_rank"))
    assert _rows(got) == _rows(want)


def test_partitioned_write_counts_sum_to_bronze(spark, small):
    parts = sales.partitioned_layer_write(spark, small).collect()
    assert sum(r.row_count for r in parts) == layer_jobs.bronze_job(spark, small, "ventas").count()
    assert any(r.sale_month is None for r in parts)


def test_staging_counts_equal_input(spark, small):
    got = {(r.table_name, r.batch_time): r.row_count
           for r in staging_jobs.stage_extract_batches(spark, small).collect()}
    for table in TABLES:
        raw = spark.read.parquet(f"{small}/{table}.parquet")
        for r in raw.groupBy("batch_time").count().collect():
            assert got[(table, r.batch_time)] == r["count"]
    latest = {r.table_name: r for r in staging_jobs.latest_batch_per_table(spark, small).collect()}
    for table in TABLES:
        raw = spark.read.parquet(f"{small}/{table}.parquet")
        top = raw.agg(F.max("batch_time")).first()[0]
        assert latest[table].batch_time == top
        assert latest[table].row_count == raw.filter(F.col("batch_time") == F.lit(top)).count()


def test_seed_round_trip_is_exact(spark, small):
    for r in staging_jobs.seed_csv_roundtrip(spark, small).collect():
        n = spark.read.parquet(f"{small}/{r.table_name}.parquet").count()
        assert (r.rows_written, r.rows_read, r.rows_equal) == (n, n, n)


def test_latest_merge_reports_changes(spark, small):
    merged = staging_jobs.upsert_latest_batch_ventas(spark, small)
    assert _rows(merged.drop("change")) == _rows(layer_jobs.bronze_job(spark, small, "ventas"))
    assert {r.change for r in merged.select("change").distinct().collect()} <= {
        "inserted", "updated", "kept"}


def test_audit_counts_add_up(spark, small):
    for r in audits.timestamp_parse_audit(spark, small).collect():
        assert r.null_text + r.parsed + r.unparsed == r.row_count
    summary = audits.batch_change_summary(spark, small).collect()
    for table in TABLES:
        key = SPECS[table].key
        raw = spark.read.parquet(f"{small}/{table}.parquet")
        inserted = sum(r.inserted for r in summary if r.table_name == table)
        assert inserted == raw.select(key).distinct().count()


def test_history_versions_end_with_current_bronze(spark, small):
    hist = prospects.prospect_history_scd2(spark, small)
    cur = hist.filter("is_current").select("id_prospecto", "estatus", "updated_at", "id_sucursal")
    bronze = layer_jobs.bronze_job(spark, small, "prospectos").select(
        "id_prospecto", "estatus", "updated_at", "id_sucursal")
    assert _rows(cur) == _rows(bronze)
    assert hist.filter("valid_to <= valid_from").count() == 0


def test_propensity_scores_find_a_planted_signal(spark):
    """Made-up prospects: those of origin 1 activate four times as often as the others."""
    ids = spark.range(2000).selectExpr(
        "id AS id_prospecto", "id % 2 AS id_origen", "id % 3 AS id_perfil", "id % 7 AS id_sucursal",
        "IF(id % 5 = 0, NULL, 'BUENO') AS resultado_historialCredito",
        "pmod(xxhash64(id), 10) < IF(id % 2 = 1, 8, 2) AS active")
    gold = ids.selectExpr("id_prospecto AS ID", "IF(active, timestamp'2024-02-01', NULL) AS FECHA_ACTIVACION")
    branches = spark.range(5).selectExpr("id AS id_sucursal")
    frame = prospects.propensity_frame(ids, ids, gold, branches).cache()
    categories = {r[0] for r in frame.select("id_sucursal_cat").distinct().collect()}
    assert categories == {"0", "1", "2", "3", "4", "unknown"}
    test = F.pmod(F.xxhash64("id_prospecto", F.lit(1)), F.lit(5)) == 0
    scored = prospects.score(prospects.fit_propensity(frame.filter(~test)), frame.filter(test)).toPandas()
    frame.unpersist()

    def auc(labels):
        ranks = scored["score"].rank()
        n = labels.sum()
        return (ranks[labels].sum() - n * (n + 1) / 2) / (n * (len(labels) - n))

    truth = scored["activated"] == 1
    shuffled = truth.sample(frac=1, random_state=1).reset_index(drop=True)
    assert auc(truth) > 0.7 and auc(truth) > auc(shuffled) + 0.15
