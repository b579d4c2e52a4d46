import pytest
from helpers import DAY1, DAY2, extracts_from, staged
from pyspark.sql import functions as F

from cauce.plans.layer_jobs import bronze_from_staging, stored_layers
from cauce.plans.refine import Layers
from cauce.plans.specs import SPECS
from cauce.session import pin_utc
from cauce.sources.layers import LayerStore
from cauce.sources.seeds import load_seed, write_seed
from cauce.sources.staging import (
    batch_time_of,
    large_extracts,
    latest_batch_path,
    read_batch,
    read_latest_batch,
    read_log,
    read_logged,
    read_staged,
    stage_batches,
)

# Made-up branch rows with the awkward values staging must keep intact.
BRANCHES = [
    dict(id_sucursal=1, updated_at="2024-01-05 10:00:00.0", descripcionSucursal="AÑIL NORTE, 1",
         id_zona=3, id_region=1, ubicacionSucursal="19.43,-99.13", cpSucursal="01234",
         estatus="ACTIVO\r", batch_time=DAY1),
    dict(id_sucursal=1, updated_at="2024-01-05 10:00:00.0", descripcionSucursal="AÑIL NORTE, 1",
         id_zona=3, id_region=1, ubicacionSucursal="19.43,-99.13", cpSucursal="01234",
         estatus="ACTIVO\r", batch_time=DAY1),
    dict(id_sucursal=2, updated_at=None, descripcionSucursal='DOS "B"', id_zona=None,
         id_region=2, ubicacionSucursal=None, cpSucursal="00007", estatus="ACT\nIVO ",
         batch_time=DAY1),
    dict(id_sucursal=1, updated_at="2024-01-06 10:00:00", descripcionSucursal="AÑIL NORTE, 1",
         id_zona=3, id_region=1, ubicacionSucursal="19.43,-99.13", cpSucursal="01234",
         estatus=" ACTIVO\r", batch_time=DAY2),
]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stage_and_read_back_exact_rows(spark, workdir):
    pin_utc(spark)
    schema = SPECS["sucursales"].staging_schema
    df = staged(spark, "sucursales", BRANCHES)
    log = stage_batches(df, workdir, "sucursales", schema).collect()
    assert sorted(r.write_time for r in log) == [DAY1, DAY2]
    for r in log:
        back = read_batch(spark, r.write_path, schema)
        want = df.filter(F.col("batch_time") == F.lit(r.write_time)).drop("batch_time")
        assert _rows(back) == _rows(want)
    path, when = latest_batch_path(spark, workdir, "sucursales")
    assert when == DAY2 and path.endswith("batch=20240111T150000Z")
    assert read_latest_batch(spark, workdir, "sucursales", schema).count() == 1


def test_restaging_a_batch_replaces_its_folder(spark, workdir):
    pin_utc(spark)
    schema = SPECS["sucursales"].staging_schema
    df = staged(spark, "sucursales", BRANCHES)
    stage_batches(df, workdir, "sucursales", schema)
    stage_batches(df.filter(F.col("batch_time") == F.lit(DAY1)), workdir, "sucursales", schema)
    path, _ = latest_batch_path(spark, workdir, "sucursales")
    assert read_batch(spark, path, schema).count() == 1
    day1 = [r.write_path for r in read_log(spark, workdir, "sucursales").collect()
            if r.write_time == DAY1][0]
    assert read_batch(spark, day1, schema).count() == 3


def test_large_extracts_are_staged_from_the_tasks_that_read_them(spark, workdir):
    pin_utc(spark)
    schema = SPECS["regiones"].staging_schema
    rows = [dict(id_region=i, batch_time=DAY1 if i % 4 else DAY2) for i in range(40)]
    for _ in range(2):  # read by two tasks, each with 30 rows of one extract and 10 of the other
        staged(spark, "regiones", [*rows, dict(id_region=40)]).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
    df = spark.read.parquet(f"{workdir}/in")
    assert large_extracts(df, file_rows=31) == []
    large = large_extracts(df, file_rows=11)
    assert large == ["20240110T150000Z"]
    stage_batches(df, workdir, "regiones", schema, large=large)
    back = read_staged(spark, f"{workdir}/regiones", schema, with_batch=True)
    label = F.date_format("batch_time", "yyyyMMdd'T'HHmmss'Z'").alias("batch")
    assert _rows(back) == _rows(df.select(*schema.fieldNames(), label))
    files = {r[0]: r[1] for r in back.select("batch", F.input_file_name()).distinct().groupBy("batch").count().collect()}
    assert files == {"20240110T150000Z": 2, "20240111T150000Z": 1, None: 1}


def test_missing_or_empty_log_is_an_error(spark, workdir):
    with pytest.raises(RuntimeError, match="no last-write log"):
        latest_batch_path(spark, workdir, "zonas")
    spark.createDataFrame([], "write_path string, write_time timestamp").write.option(
        "header", True).csv(f"{workdir}/logs/zonas")
    with pytest.raises(RuntimeError, match="empty"):
        latest_batch_path(spark, workdir, "zonas")


def test_a_missing_column_reads_as_null_and_overwrites(spark, workdir):
    pin_utc(spark)
    schema = SPECS["sucursales"].staging_schema
    df = staged(spark, "sucursales", BRANCHES)
    narrow = type(schema)([f for f in schema.fields if f.name != "ubicacionSucursal"])
    stage_batches(df.filter(F.col("batch_time") == F.lit(DAY1)), workdir, "sucursales", schema)
    stage_batches(df.filter(F.col("batch_time") == F.lit(DAY2)), workdir, "sucursales", narrow)
    got = {r.id_sucursal: (r.ubicacionSucursal, r.estatus, r.updated_at)
           for r in bronze_from_staging(spark, workdir, "sucursales").collect()}
    assert got[1] == (None, " ACTIVO\r", None)
    assert got[2] == (None, "ACT\nIVO ", None)


def test_seed_round_trip(spark, workdir):
    schema = SPECS["sucursales"].staging_schema
    df = staged(spark, "sucursales", BRANCHES).drop("batch_time")
    df = df.unionByName(spark.createDataFrame(
        [(9, "", "", None, None, "", "", "")], schema))
    write_seed(df, f"{workdir}/seed")
    raw = spark.read.text(f"{workdir}/seed", wholetext=True).collect()
    text = "".join(r.value for r in raw)
    assert '"01234"' in text and ',,' in text
    back = load_seed(spark, f"{workdir}/seed", schema)
    assert _rows(back) == _rows(df)


def test_database_rows_are_staged_as_text(spark, workdir):
    import datetime as dt

    from cauce.sources.jdbc import stage_extract
    # Made-up rows typed as the operational database returns them.
    rows = spark.createDataFrame(
        [(7, dt.datetime(2024, 1, 5, 10, 0, 0), 3, 11, dt.date(2024, 1, 2), "activo\r", "extra")],
        "id_distribuidor int, created_at timestamp, id_perfil int, id_prospecto int, "
        "fechaAlta date, estatus string, unused string")
    log = stage_extract(rows, workdir, "distribuidores", DAY1).collect()
    back = read_batch(spark, log[0].write_path, SPECS["distribuidores"].staging_schema).collect()
    assert [tuple(r) for r in back] == [(7, "2024-01-05 10:00:00.0", 3, 11, "2024-01-02", "activo\r")]


def test_extracts_within_one_second_have_folders_of_their_own(spark, workdir):
    pin_utc(spark)
    times = [DAY1, DAY1.replace(microsecond=250_000)]
    df = staged(spark, "regiones", [dict(id_region=1, batch_time=t) for t in times])
    schema = SPECS["regiones"].staging_schema
    stage_batches(df, workdir, "regiones", schema)
    rows = read_logged(spark, workdir, "regiones", schema)
    assert sorted(r[0] for r in rows.select(batch_time_of(F.col("batch"))).collect()) == times


def test_layers_are_stored_from_the_staged_files_without_a_shuffle(spark, workdir, monkeypatch):
    """Each staged file holds one extract, so the rows need no second grouping by extract."""
    moved = {}
    write_runs = LayerStore.write_runs

    def watched(self, df, layer, table, run_column, in_files=False):
        moved[layer] = "Exchange" in df._jdf.queryExecution().executedPlan().toString() or not in_files
        return write_runs(self, df, layer, table, run_column, in_files)

    monkeypatch.setattr(LayerStore, "write_runs", watched)
    rows = [dict(r, batch_time=day) for r in BRANCHES for day in (DAY1, DAY2)]
    layers = Layers(spark, extracts=extracts_from(spark, {"sucursales": rows}))
    _, silver = stored_layers(layers, workdir, ("sucursales",))
    assert moved == {"bronze": False, "silver": False}
    assert _rows(silver["sucursales"].read()) == _rows(layers.silver("sucursales"))
