"""Free the storage of old bronze table versions, and keep the recent ones readable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.layer_jobs import run_concurrently, stored_bronze
from cauce.plans.refine import Layers
from cauce.plans.specs import TABLES
from cauce.session import new_work_dir
from cauce.sources.changes import ChangeTable
from cauce.sources.layers import LayerStore

KEEP_DAYS = 7
DAY = 86_400_000_000  # microseconds


def expire_versions(tables: dict[str, ChangeTable], keep_days: int = KEEP_DAYS) -> DataFrame:
    """Keep, per table, the version that was current ``keep_days`` days before the newest
    extract of any table, and all later ones. Returns one row per version that stays, with the
    rows read back from it."""
    now = max((table.versions()[-1] for table in tables.values()), default=0)
    run_concurrently([lambda t=t: t.expire(now - keep_days * DAY) for t in tables.values()])
    # Run 0 is a table that no extract has reached yet.
    kept = [(name, run) for name, table in tables.items() for run in table.versions() if run]
    counts = run_concurrently([lambda n=n, r=r: tables[n].read(before_run=r + 1).count() for n, r in kept])
    spark = next(iter(tables.values())).store.spark
    rows = spark.createDataFrame([(*version, n) for version, n in zip(kept, counts)],
                                 "table_name string, run long, row_count long")
    return rows.select("table_name", F.timestamp_micros("run").alias("batch_time"), "row_count")


def expire_table_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a version of every bronze table per extract, then free those that no reader of the
    last seven days needs."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, "versions"), fresh=True)
    stored = run_concurrently([lambda t=t: stored_bronze(layers, store, t) for t in TABLES])
    return expire_versions(dict(zip(TABLES, stored)))
