"""Jobs over the staging area: stage every extract as an Avro batch with a last-write
log, resolve and read the latest batch, round-trip the lookup tables through CSV seed
files, and merge the latest sales extract onto the earlier state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.layer_jobs import run_concurrently
from cauce.plans.refine import Layers, current, to_bronze
from cauce.plans.specs import LOOKUP_TABLES, SPECS, TABLES
from cauce.session import new_work_dir
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore
from cauce.sources.seeds import load_seed, write_seed
from cauce.sources.staging import (
    BATCH_DIR,
    batch_time_of,
    latest_batch_path,
    read_batch,
    read_staged,
    stage_batches,
    table_dir,
)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_all(layers: Layers, root: str, tables: tuple[str, ...] = TABLES) -> None:
    """Stage every extract of every table under ``root``; tables go concurrently."""
    run_concurrently([
        lambda t=t: stage_batches(layers.read_extracts(t), root, t, SPECS[t].staging_schema)
        for t in tables])


def staged_counts(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows per staged batch folder, read back from the Avro files."""
    staged = read_staged(spark, table_dir(root, table), SPECS[table].staging_schema,
                         with_batch=True)
    return (staged.groupBy(BATCH_DIR).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"),
                    batch_time_of(F.col(BATCH_DIR)).alias("batch_time"), "row_count"))


def stage_extract_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage each extract of the ten tables as its own Avro folder and log it; return
    the rows written per table and batch, counted from the staged files."""
    layers = Layers(spark, tables_dir)
    root = new_work_dir(spark, "staging")
    stage_all(layers, root)
    return _union_all([staged_counts(spark, root, t) for t in TABLES])


def latest_batch_per_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every extract, then for each table resolve its latest batch from the log
    and read only that folder."""
    layers = Layers(spark, tables_dir)
    root = new_work_dir(spark, "staging")
    stage_all(layers, root)
    parts = []
    for table in TABLES:
        path, batch_time = latest_batch_path(spark, root, table)
        rows = read_batch(spark, path, SPECS[table].staging_schema)
        parts.append(rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"),
            F.lit(batch_time).cast("timestamp").alias("batch_time"), "row_count"))
    return _union_all(parts)


def multiset_overlap(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``b`` matched to a row of ``a``, counting duplicates as a multiset and
    NULL equal to NULL: one aggregate per side, then a null-safe join on all columns."""
    cols = a.columns
    ca = a.groupBy(*cols).agg(F.count(F.lit(1)).alias("_na"))
    cb = b.groupBy(*cols).agg(F.count(F.lit(1)).alias("_nb"))
    cond = None
    for c in cols:
        e = ca[c].eqNullSafe(cb[c])
        cond = e if cond is None else cond & e
    return ca.join(cb, cond).agg(F.coalesce(F.sum(F.least("_na", "_nb")), F.lit(0))
                                 .alias("rows_equal"))


def seed_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each lookup table as a quoted headerless CSV seed, load it back with the
    declared schema, and count rows written, read and equal."""
    layers = Layers(spark, tables_dir)
    root = new_work_dir(spark, "seeds")
    parts = []
    for table in LOOKUP_TABLES:
        schema = SPECS[table].staging_schema
        rows = layers.read_extracts(table).select(*schema.fieldNames())
        path = f"{root}/{table}"
        write_seed(rows, path)
        loaded = load_seed(spark, path, schema)
        written = rows.agg(F.count(F.lit(1)).alias("rows_written"))
        read = loaded.agg(F.count(F.lit(1)).alias("rows_read"))
        equal = multiset_overlap(rows, loaded)
        parts.append(written.unionByName(read, allowMissingColumns=True)
                     .unionByName(equal, allowMissingColumns=True)
                     .agg(F.max("rows_written").alias("rows_written"),
                          F.max("rows_read").alias("rows_read"),
                          F.max("rows_equal").alias("rows_equal"))
                     .select(F.lit(table).alias("table_name"),
                             *[F.col(c).cast("bigint") for c in
                               ("rows_written", "rows_read", "rows_equal")]))
    return _union_all(parts)


def merge_latest_extract(spark: SparkSession, layers: Layers, store: LayerStore,
                         table: str) -> DataFrame:
    """Store the bronze state of all extracts but the latest, then upsert the latest
    extract onto it, marking each key inserted, updated or kept."""
    spec = SPECS[table]
    versions = layers.versions(table)
    latest = versions.agg(F.max(BATCH)).first()[0]
    if latest is None:
        raise RuntimeError(f"table {table!r} has no staged extract")
    earlier = current(versions.filter(F.col(BATCH) < F.lit(latest)), spec)
    store.write(earlier, "bronze", table, run_id=1)
    batch = to_bronze(layers.read_extracts(table).filter(F.col(BATCH) == F.lit(latest)),
                      spec).drop(BATCH)
    return store.upsert(batch, "bronze", table, [spec.key], run_id=2, change_column="change")


def upsert_latest_batch_ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest sales extract onto the bronze state of all earlier extracts."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, "upsert-ventas"), fresh=True)
    return merge_latest_extract(spark, layers, store, "ventas")
