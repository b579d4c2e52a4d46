"""A new report merged onto the stored one, all rows of an ID together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.merge import INSERTED, KEPT, UPDATED, replace_groups
from cauce.plans.gold import GOLD_INPUTS, GOLD_KEY, GOLD_TABLE, report_from_extracts
from cauce.plans.refine import Layers
from cauce.session import new_work_dir
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore


def merge_report(target: DataFrame, source: DataFrame) -> DataFrame:
    """Replace the rows of every ID that ``source`` holds; ``change`` tells, per ID, whether it
    was inserted, updated or kept."""
    known = target.select(F.col(GOLD_KEY).alias("_known")).distinct()
    marked = (source.join(known, F.col(GOLD_KEY) == F.col("_known"), "left")
              .withColumn("change", F.when(F.col("_known").isNull(), INSERTED).otherwise(UPDATED))
              .drop("_known"))
    return replace_groups(target.withColumn("change", F.lit(KEPT)), marked, [GOLD_KEY])


def gold_upsert_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the report of all extracts but the latest, then merge the report of all extracts
    onto it. Report IDs repeat, so each ID's rows are replaced as a group."""
    read = Layers(spark, tables_dir).read_extracts
    latest = max((t for t in (read(name).agg(F.max(BATCH)).first()[0] for name in GOLD_INPUTS) if t),
                 default=None)
    store = LayerStore(spark, new_work_dir(spark, "gold-merge"), fresh=True)
    earlier = report_from_extracts(spark, lambda name: read(name).filter(F.col(BATCH) < F.lit(latest)))
    target = store.write(earlier, "gold", GOLD_TABLE, run_id=1)
    source = store.write(report_from_extracts(spark, read), "work", GOLD_TABLE)
    return store.write(merge_report(target, source), "gold", GOLD_TABLE, run_id=2)
