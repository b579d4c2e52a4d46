"""Jobs that load the bronze and silver tables from all staged extracts of a folder.

Each job stores its layer table as Parquet in a fresh folder under the cluster's shared
checkpoint root, one upsert per extract, and returns the stored table. The upserts hold only
the rows of their extract, so one job writes them all. The silver jobs read the stored bronze
table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.refine import Layers, current, to_bronze, to_silver
from cauce.plans.specs import SPECS, TABLES
from cauce.session import new_work_dir, pin_utc
from cauce.sources.changes import RUN, ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore
from cauce.sources.staging import BATCH_DIR, batch_time_of, large_extracts, read_logged, stage_batches


def layer_table(store: LayerStore, layer: str, table: str) -> ChangeTable:
    """The stored ``bronze`` or ``silver`` version of a source table."""
    spec = SPECS[table]
    rows = to_bronze(store.spark.createDataFrame([], spec.staging_schema), spec)
    if layer == "silver":
        rows = to_silver(rows, spec)
    return ChangeTable(store, layer, table, [spec.key], rows.schema)


def stored_bronze(layers: Layers, store: LayerStore, table: str, staging_root: str | None = None) -> ChangeTable:
    """The bronze table with every extract upserted onto it. If ``staging_root`` holds the staged
    extracts, they are read from there: each has its own files, so no row is shuffled."""
    bronze = layer_table(store, "bronze", table)
    staged = staging_root and read_logged(layers.spark, staging_root, table, SPECS[table].staging_schema)
    if staged is not None:
        staged = staged.withColumn(BATCH, batch_time_of(F.col(BATCH_DIR))).drop(BATCH_DIR)
        bronze.load(to_bronze(staged, SPECS[table]), in_files=True)
    else:
        bronze.load(layers.versions(table))
    return bronze


def stored_silver(bronze: ChangeTable, store: LayerStore, table: str) -> ChangeTable:
    """The silver table with, for every extract that ``bronze`` stored, the rows that pass the
    table's rule upserted onto it."""
    silver = layer_table(store, "silver", table)
    versions = bronze.history().withColumn(BATCH, F.timestamp_micros(RUN))
    silver.load(to_silver(versions, SPECS[table]), in_files=True)
    return silver


def stored_layers(layers: Layers, work_root: str, tables: tuple[str, ...] = TABLES,
                  ) -> tuple[LayerStore, dict[str, ChangeTable]]:
    """Stage every extract under ``work_root``, a new folder, and carry each as a run of its own
    into bronze and silver. Returns the store of both layers and the silver tables."""
    store = LayerStore(layers.spark, f"{work_root}/layers", fresh=True)

    def load(table: str) -> ChangeTable:
        extracts = layers.read_extracts(table)
        stage_batches(extracts, f"{work_root}/staging", table, SPECS[table].staging_schema,
                      large=large_extracts(extracts))
        return stored_silver(stored_bronze(layers, store, table, f"{work_root}/staging"), store, table)

    return store, dict(zip(tables, run_concurrently([lambda t=t: load(t) for t in tables])))


def load_silver(layers: Layers, store: LayerStore, table: str, run_id: int = 0) -> DataFrame:
    """Upsert the latest passing version of every key onto the stored silver table."""
    return store.upsert(layers.silver(table), "silver", table, [SPECS[table].key], run_id,
                        source_is_unique=True)


def bronze_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = LayerStore(spark, new_work_dir(spark, f"bronze-{table}"), fresh=True)
    return stored_bronze(Layers(spark, tables_dir), store, table).read()


def silver_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = LayerStore(spark, new_work_dir(spark, f"silver-{table}"), fresh=True)
    bronze = stored_bronze(Layers(spark, tables_dir), store, table)
    return stored_silver(bronze, store, table).read()


def silver_store(spark: SparkSession, tables_dir: str, purpose: str,
                 tables: tuple[str, ...] = TABLES) -> tuple[Layers, LayerStore]:
    """Store the silver tables of ``tables`` in a fresh folder; return both handles."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, purpose), fresh=True)
    run_concurrently([lambda t=t: load_silver(layers, store, t) for t in tables])
    return layers, store


def run_concurrently(tasks: list[Callable[[], object]], max_workers: int = 10) -> list:
    """Run independent table loads as concurrent Spark jobs.

    The loads share nothing, so submitting them together lets the scheduler fill the
    cluster with the small tables' tasks while the large ones run.
    """
    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def bronze_afiliacion_usuarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "afiliacion_usuarios")


def bronze_distribuidores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "distribuidores")


def bronze_distribuidores_perfiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "distribuidores_perfiles")


def bronze_prospectos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "prospectos")


def bronze_referidos_origenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "referidos_origenes")


def bronze_regiones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "regiones")


def bronze_sucursales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "sucursales")


def bronze_zonas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "zonas")


def bronze_ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "ventas")


def bronze_referidos_asignaciones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze_job(spark, tables_dir, "referidos_asignaciones")


def silver_afiliacion_usuarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "afiliacion_usuarios")


def silver_distribuidores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "distribuidores")


def silver_distribuidores_perfiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "distribuidores_perfiles")


def silver_prospectos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "prospectos")


def silver_referidos_origenes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "referidos_origenes")


def silver_regiones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "regiones")


def silver_sucursales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "sucursales")


def silver_zonas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "zonas")


def silver_ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "ventas")


def silver_referidos_asignaciones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_job(spark, tables_dir, "referidos_asignaciones")


def bronze_from_staging(spark: SparkSession, staging_root: str, table: str) -> DataFrame:
    """The bronze table rebuilt from every Avro batch staged under ``staging_root``.

    Each batch is read with the types it was staged with, then cast to the declared ones. A
    column that a later extract lacks reads as NULL there and overwrites the stored value, as it
    would in the daily upsert.
    """
    pin_utc(spark)
    spec = SPECS[table]
    staged = (read_logged(spark, staging_root, table, spec.staging_schema)
              .withColumn(BATCH, batch_time_of(F.col(BATCH_DIR))).drop(BATCH_DIR))
    return current(to_bronze(staged, spec), spec)
