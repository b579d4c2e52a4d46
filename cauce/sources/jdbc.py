"""Extraction of source tables from the operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.specs import SPECS
from cauce.session import pin_utc
from cauce.sources.extracts import conform
from cauce.sources.staging import stage_batches


def extract_table(spark: SparkSession, url: str, table: str, *,
                  partition_column: str | None = None, lower_bound: int | None = None,
                  upper_bound: int | None = None, num_partitions: int = 8,
                  properties: dict[str, str] | None = None,
                  fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` over JDBC.

    With a numeric ``partition_column`` the read is split into ``num_partitions``
    parallel range queries between the bounds (rows outside them still land in the
    first and last partitions). Without bounds they are looked up first with one
    ``MIN``/``MAX`` query, so the split follows the table's actual key range.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                 f"FROM {table}) bounds", properties=props).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = int(bounds["lo"]), int(bounds["hi"]) + 1
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


def staged_text(df: DataFrame) -> DataFrame:
    """Render timestamp and date columns the way staging keeps them: text, timestamps
    with one fractional digit (``2024-01-05 10:00:00.0``), dates as ``yyyy-MM-dd``."""
    out = {}
    for name, kind in df.dtypes:
        if kind.startswith("timestamp"):
            out[name] = F.date_format(name, "yyyy-MM-dd HH:mm:ss.S")
        elif kind == "date":
            out[name] = F.date_format(name, "yyyy-MM-dd")
    return df.withColumns(out) if out else df


def stage_extract(df: DataFrame, root: str, table: str, batch_time) -> DataFrame:
    """Stage one extract of ``table`` read from the database: dates become staging text,
    columns take the declared staging schema, and the rows go to the batch folder of
    ``batch_time`` with a last-write log row. Returns the log row."""
    pin_utc(df.sparkSession)
    spec = SPECS[table]
    rows = conform(staged_text(df), spec.staging_schema).withColumn(
        "batch_time", F.lit(batch_time).cast("timestamp"))
    return stage_batches(rows, root, table, spec.staging_schema)


def extract_to_staging(spark: SparkSession, url: str, table: str, root: str, batch_time, *,
                       partition_column: str | None = None, num_partitions: int = 8,
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Extract ``table`` over JDBC in parallel ranges and stage it as one batch."""
    df = extract_table(spark, url, table, partition_column=partition_column,
                       num_partitions=num_partitions, properties=properties)
    return stage_extract(df, root, table, batch_time)
