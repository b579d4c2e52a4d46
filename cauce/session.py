"""Session settings every job relies on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"

CODEC = "zstd"  # for stored tables: about two thirds of the size that the default gives


def pin_utc(spark: SparkSession) -> None:
    """Make the session render and truncate timestamps in UTC.

    Staged timestamps are UTC wall-clock text; months and days in the reports are UTC
    months and days. Parsing itself never depends on this setting (see
    ``cauce.functions.time``), but formatting (``date_format``, ``to_date``) does.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Every executor can read and write it, so tables and checkpoints written there survive
    the loss of an executor. A job never falls back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/cauce/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root, if it is not already."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/cauce/rdd-checkpoints")


def numbered(df: DataFrame, purpose: str, column: str) -> DataFrame:
    """``stored``, with a number in ``column`` that no two rows share. It stays the same
    however often the result is read."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), purpose)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table under the shared root and read it back.

    This cuts the lineage like a checkpoint but runs the plan once, where
    ``DataFrame.checkpoint`` runs it a second time to write it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", CODEC).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
