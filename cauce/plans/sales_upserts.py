"""Sales extracts loaded one by one onto a stored table, with what each load wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.plans.refine import Layers, current
from cauce.plans.specs import SPECS
from cauce.session import new_work_dir
from cauce.sources.changes import ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore


def load_extracts(versions: DataFrame, table: ChangeTable) -> DataFrame:
    """Upsert each extract of ``versions`` in time order; return one row per extract: its keys,
    the table's keys after it, and the rows written for it, folds included.

    The keys known after each run are counted at the end, in one pass over what the runs
    stored: a key adds to the table in the first run that brings it.
    """
    spark, spec = versions.sparkSession, SPECS["ventas"]
    # One timestamp per extract, the calendar of the runs.
    times = [r[0] for r in versions.select(BATCH).distinct().orderBy(BATCH).collect()]
    written = [(run, time, table.upsert(current(versions.filter(F.col(BATCH) == F.lit(time)), spec), run))
               for run, time in enumerate(times, start=1)]
    runs = spark.createDataFrame(written, "_run long, batch_time timestamp, rows_written long")
    brought = table.history().select(spec.key, "_run")
    incoming = brought.groupBy("_run").agg(F.count(F.lit(1)).alias("incoming"))
    first_seen = (brought.groupBy(spec.key).agg(F.min("_run").alias("_run"))
                  .groupBy("_run").agg(F.count(F.lit(1)).alias("_new")))
    so_far = F.sum(F.coalesce("_new", F.lit(0))).over(Window.orderBy("_run"))  # one row per run
    return (runs.join(incoming, "_run", "left").join(first_seen, "_run", "left")
            .select(BATCH, "incoming", so_far.alias("table_rows"), "rows_written"))


def incremental_sales_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales extracts one by one onto the stored sales table, at a cost that follows
    each extract's size, not the table's."""
    versions = Layers(spark, tables_dir).versions("ventas")
    store = LayerStore(spark, new_work_dir(spark, "sales-upserts"), fresh=True)
    return load_extracts(versions, ChangeTable(store, "bronze", "ventas", [SPECS["ventas"].key],
                                               versions.drop(BATCH).schema))
