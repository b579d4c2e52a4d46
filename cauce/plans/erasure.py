"""Erase the personal data of prospects who went inactive and never became distributors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.transforms import status_matches
from cauce.plans.gold import GOLD_INPUTS, GOLD_KEY, report_rows, report_table
from cauce.plans.layer_jobs import layer_table, run_concurrently, stored_layers
from cauce.plans.refine import Layers
from cauce.plans.specs import PROSPECTOS
from cauce.session import new_work_dir, stored
from cauce.sources.changes import RUN, ChangeTable, GroupTable
from cauce.sources.staging import erase_staged

KEEP_DAYS = 30
DAY = 86_400_000_000  # microseconds


def due_prospects(prospects: ChangeTable, distributors: ChangeTable, keep_days: int = KEEP_DAYS) -> DataFrame:
    """(id_prospecto, staged_rows) of prospects whose newest row is inactive and came ``keep_days``
    or more before the newest extract, and whom no distributor row of any extract names.
    Both are bronze tables with every extract. ``staged_rows`` counts a prospect's rows in all of
    them, copies included."""
    newest = max(prospects.versions(), default=0)
    state = (prospects.history().filter("id_prospecto IS NOT NULL").groupBy("id_prospecto")
             .agg(F.count(F.lit(1)).alias("staged_rows"), F.max(RUN).alias("since"),
                  F.max_by("estatus", RUN).alias("estatus")))
    inactive = state.filter(status_matches("estatus", "INACTIVO", clean="compare")
                            & (F.col("since") <= newest - keep_days * DAY))
    return (inactive.join(distributors.history().select("id_prospecto"), "id_prospecto", "left_anti")
            .select("id_prospecto", "staged_rows"))


def erase_prospects(ids: DataFrame, staging_root: str, tables: list[ChangeTable], report: GroupTable) -> None:
    """Remove the rows of ``ids`` (id_prospecto) from the staged extracts, from every version of
    ``tables``, and from the report. All other rows stay. Repeating it changes nothing."""
    spark = ids.sparkSession
    run_concurrently([
        lambda: erase_staged(spark, staging_root, PROSPECTOS.name, PROSPECTOS.staging_schema, ids),
        lambda: report.erase(ids.withColumnRenamed("id_prospecto", GOLD_KEY)),
        *[lambda t=t: t.erase(ids) for t in tables]])


def erase_inactive_prospects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every extract in all layers, then erase the prospects that are long inactive."""
    return erase_due(spark, tables_dir, KEEP_DAYS)


def erase_due(spark: SparkSession, tables_dir: str, keep_days: int) -> DataFrame:
    """Store every extract in all layers, then erase the prospects that are due from all of them.
    Returns each with the number of its staged rows and of its report rows before."""
    root = new_work_dir(spark, "erasure")
    store, silver = stored_layers(Layers(spark, tables_dir), root, GOLD_INPUTS)
    rows = report_rows(lambda t: silver[t].read(), lambda t: silver[t].most_rows())
    report, prospects = report_table(store, rows.schema), layer_table(store, "bronze", "prospectos")
    report.upsert(rows, max(prospects.versions()))

    shown = report.read().groupBy(F.col(GOLD_KEY).alias("id_prospecto")).agg(F.count(F.lit(1)).alias("n"))
    due = stored(due_prospects(prospects, layer_table(store, "bronze", "distribuidores"), keep_days)
                 .join(shown, "id_prospecto", "left")
                 .select("id_prospecto", "staged_rows", F.coalesce("n", F.lit(0)).cast("bigint").alias("report_rows")),
                 "erased-prospects")
    erase_prospects(due.select("id_prospecto"), f"{root}/staging", [prospects, silver["prospectos"]], report)
    return due
