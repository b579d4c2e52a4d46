"""The daily refresh: stage the new extracts, upsert them into bronze and, where they pass
the row rules, into silver, then rebuild the report rows of the prospects they touch, all on
top of the tables earlier runs left.

Rows are never deleted: a prospect that turns inactive keeps its last passing version
in silver and its rows in gold, so an incremental history can differ from a rebuild
from current bronze. A run may cover several extracts (a catch-up after missed days);
bronze then takes, per key, the row of the newest of them, and silver the newest of
them that passes its rule, which is what running once per extract would leave.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.gold import GOLD_INPUTS, GOLD_TABLE, report_rows, report_table
from cauce.plans.layer_jobs import layer_table, run_concurrently
from cauce.plans.refine import Layers, current, to_bronze, to_silver
from cauce.plans.specs import SPECS, TABLES
from cauce.plans.touched import touched_prospects
from cauce.session import new_work_dir, pin_utc, stored
from cauce.sources.changes import ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore
from cauce.sources.staging import BATCH_DIR, batch_time_of, read_logged, stage_batches


class Refresh:
    """One deployment of the chain: a staging root and a layer store."""

    def __init__(self, spark: SparkSession, work_root: str, fresh: bool = False):
        """``fresh`` declares ``work_root`` a new, empty deployment."""
        pin_utc(spark)
        self.spark = spark
        self.staging_root = f"{work_root}/staging"
        self.store = LayerStore(spark, f"{work_root}/layers", fresh=fresh)
        self._staged: dict[tuple[str, tuple], DataFrame | None] = {}

    def stage(self, extracts: Callable[[str], DataFrame], batch_times: Sequence[dt.datetime]) -> None:
        lo, hi = min(batch_times), max(batch_times)

        def one(table: str) -> None:
            rows = extracts(table).filter(
                (F.col(BATCH) >= F.lit(lo)) & (F.col(BATCH) <= F.lit(hi)))
            stage_batches(rows, self.staging_root, table, SPECS[table].staging_schema, in_files=lo == hi)

        run_concurrently([lambda t=t: one(t) for t in TABLES])

    def staged_run(self, table: str, batch_times: Sequence[dt.datetime]) -> DataFrame:
        """The run's staged extracts of ``table``, read from their Avro folders only
        (the folder label is the partition column, so other batches are pruned)."""
        spec = SPECS[table]
        memo = (table, tuple(batch_times))
        if memo not in self._staged:
            self._staged[memo] = read_logged(self.spark, self.staging_root, table, spec.staging_schema, batch_times)
        staged = self._staged[memo]
        if staged is None:
            return self.spark.createDataFrame([], spec.staging_schema).withColumn(
                BATCH, F.lit(None).cast("timestamp"))
        return staged.withColumn(BATCH, batch_time_of(F.col(BATCH_DIR))).drop(BATCH_DIR)

    def table(self, layer: str, table: str) -> ChangeTable:
        """The stored ``bronze`` or ``silver`` table. A run writes only the rows it brings."""
        return layer_table(self.store, layer, table)

    def bronze(self, table: str, batch_times: Sequence[dt.datetime], run_id: int) -> None:
        spec = SPECS[table]
        rows = current(to_bronze(self.staged_run(table, batch_times), spec), spec)
        self.table("bronze", table).upsert(rows, run_id)

    def silver(self, table: str, batch_times: Sequence[dt.datetime], run_id: int) -> None:
        """Upsert, per key, the newest of the run's versions that passes the table's rule.

        Keys the run does not touch already hold their last passing version from an
        earlier run, so this equals running the daily job once per extract even when a
        run covers several extracts, and it reads only the run's rows.
        """
        spec = SPECS[table]
        typed = to_bronze(self.staged_run(table, batch_times), spec)
        passing = current(to_silver(typed, spec), spec)
        self.table("silver", table).upsert(passing, run_id)

    def gold(self, run_id: int) -> DataFrame:
        """Rebuild the report rows of the prospects that the run touched. Only these are written;
        together they hide the rows that earlier runs stored for the same prospects."""
        tables = {t: self.table("silver", t) for t in GOLD_INPUTS}
        silver = {t: table.read(before_run=run_id + 1) for t, table in tables.items()}
        if self.store.current_path("gold", GOLD_TABLE, before_run=run_id) is not None:
            touched = stored(touched_prospects(
                lambda t: tables[t].stored_rows(before_run=run_id),
                lambda t: tables[t].brought(run_id)), "touched-prospects")
            silver["prospectos"] = silver["prospectos"].join(touched, "id_prospecto", "left_semi")
        report = report_rows(silver.__getitem__, lambda t: tables[t].most_rows(before_run=run_id + 1))
        gold = report_table(self.store, report.schema)
        gold.upsert(report, run_id)
        return gold.read(before_run=run_id + 1)

    def run(self, extracts: Callable[[str], DataFrame], batch_times: Sequence[dt.datetime],
            run_id: int) -> DataFrame:
        """Carry the extracts of ``batch_times`` through every layer as run ``run_id``."""
        self.stage(extracts, batch_times)
        run_concurrently([lambda t=t: self.bronze(t, batch_times, run_id) for t in TABLES])
        run_concurrently([lambda t=t: self.silver(t, batch_times, run_id) for t in TABLES])
        return self.gold(run_id)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the chain over every extract under ``tables_dir``: the first extract as the
    initial full load, then all later extracts as one catch-up run on top of it.
    Returns the gold table after the last run."""
    layers = Layers(spark, tables_dir)
    refresh = Refresh(spark, new_work_dir(spark, "refresh"), fresh=True)
    # One row per extract across the ten tables: the calendar of batch times.
    calendar = layers.read_extracts("prospectos").select(BATCH)
    for t in TABLES:
        if t != "prospectos":
            calendar = calendar.unionByName(layers.read_extracts(t).select(BATCH))
    times = [r[0] for r in calendar.distinct().orderBy(BATCH).collect()]
    if not times:
        raise RuntimeError(f"no staged extract under {tables_dir}")
    gold = refresh.run(layers.read_extracts, times[:1], run_id=1)
    if len(times) > 1:
        gold = refresh.run(layers.read_extracts, times[1:], run_id=2)
    return gold
