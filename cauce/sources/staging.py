"""Staging batches: one Avro folder per table and extract, and the last-write log.

Layout under a staging root::

    <root>/<table>/batch=<yyyyMMdd'T'HHmmss'Z'>/part-*.avro   one folder per extract
    <root>/logs/<table>/part-*.csv                          write_path, write_time, columns

``columns`` names the types an extract was staged with, so it is still read right after the
source database has changed a column's type.

The log lives outside the table folders, so a file stream over ``<root>/<table>`` never
sees it. A log row is appended only after its folders are committed, so a reader that
resolves the latest batch through the log never sees a half-written folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cauce.operators.transforms import fits_broadcast
from cauce.session import stored
from cauce.sources.extracts import BATCH

# Spark's built-in Avro source, named by class: the short name "avro" is not registered
# in every deployment, the class name always resolves.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_CODEC = "zstandard"

BATCH_DIR = "batch"
BATCH_DIR_FORMAT = "yyyyMMdd'T'HHmmss'Z'"
LOG_SCHEMA = "write_path STRING, write_time TIMESTAMP, columns STRING"

#: Rows of an extract in one task that are worth a file of their own.
FILE_ROWS = 100_000


def table_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}"


def log_dir(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/logs/{table}"


def batch_label(batch_time: Column) -> Column:
    """Folder label of an extract, from its UTC batch time (session zone pinned to UTC). Only times
    between two seconds show their microseconds, so every extract has a folder of its own."""
    whole = F.date_trunc("second", batch_time) == batch_time
    return (F.when(whole, F.date_format(batch_time, BATCH_DIR_FORMAT))
            .otherwise(F.date_format(batch_time, BATCH_DIR_FORMAT.replace("ss'", "ss.SSSSSS'"))))


def batch_time_of(label: Column) -> Column:
    return F.to_timestamp(label, BATCH_DIR_FORMAT.replace("ss'", "ss[.SSSSSS]'"))


def types_of(schema: StructType) -> str:
    """The columns of ``schema`` as Spark SQL declares them."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def large_extracts(extracts: DataFrame, file_rows: int = FILE_ROWS) -> list[str]:
    """Folder labels of the extracts, such as a first full load, of which each task that reads them
    finds ``file_rows`` rows or more on average. So there is at most one per ``file_rows`` rows."""
    parts = extracts.select(batch_label(F.col(BATCH)).alias(BATCH_DIR), F.spark_partition_id().alias("part"))
    sizes = parts.filter(f"{BATCH_DIR} IS NOT NULL").groupBy(BATCH_DIR, "part").count()
    large = sizes.groupBy(BATCH_DIR).agg(F.avg("count").alias("rows")).filter(F.col("rows") >= file_rows)
    return sorted(r[0] for r in large.select(BATCH_DIR).collect())


def stage_batches(extracts: DataFrame, root: str, table: str, schema: StructType,
                  in_files: bool = False, large: Collection[str] = ()) -> DataFrame:
    """Write every extract in ``extracts`` (rows carrying ``batch_time``) to its own
    Avro folder, then append one log row per folder. Returns the log rows written.

    Rows and values are written unchanged, copies included, without ``batch_time``
    (it is the folder name). All extracts go out in one job, partitioned by folder.
    Dynamic partition overwrite replaces only the folders being written, so earlier
    batches stay and a retried run rewrites its own folders instead of adding copies.
    ``in_files`` says that ``extracts`` holds only one, or reads files that hold one each. Its
    tasks then have few extracts each, and write them without a shuffle. Neither are the rows of
    ``large`` extracts shuffled (see ``large_extracts``); ``extracts`` is then read twice.
    """
    tdir = table_dir(root, table)
    staged = extracts.select(*schema.fieldNames(), batch_label(F.col(BATCH)).alias(BATCH_DIR))
    if large and not in_files:
        in_place = F.coalesce(F.col(BATCH_DIR).isin(*large), F.lit(False))
        staged = staged.filter(in_place).unionByName(staged.filter(~in_place).hint("rebalance", BATCH_DIR))
    elif not in_files:
        staged = staged.hint("rebalance", BATCH_DIR)
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", AVRO_CODEC)
     .partitionBy(BATCH_DIR).format(AVRO).save(tdir))
    # One log row per extract just written: taken from the extracts themselves, so the
    # cost follows the new data, not the staging history.
    log_rows = (extracts.select(BATCH).distinct().select(
        F.concat(F.lit(f"{tdir}/{BATCH_DIR}="), batch_label(F.col(BATCH))).alias("write_path"),
        F.col(BATCH).alias("write_time"), F.lit(types_of(schema)).alias("columns")))
    log_rows.coalesce(1).write.mode("append").option("header", True).csv(log_dir(root, table))
    return log_rows


def read_batch(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One staged extract with the declared schema. Fields match by name; a declared
    field the files lack reads as NULL."""
    return spark.read.format(AVRO).schema(schema).load(path)


def read_staged(spark: SparkSession, tdir: str, schema: StructType,
                with_batch: bool = False) -> DataFrame:
    """Every staged extract of a table; with ``with_batch`` the folder label comes along
    as the string partition column ``batch``."""
    fields = list(schema.fields)
    if with_batch:
        fields.append(StructField(BATCH_DIR, StringType(), True))
    return (spark.read.format(AVRO).schema(StructType(fields))
            .option("basePath", tdir).load(tdir))


def read_batches(spark: SparkSession, root: str, table: str, labels: list[str],
                 schema: StructType, columns: str | None = None) -> DataFrame:
    """The named batch folders of a table, with the folder label as column ``batch``.
    Only those folders are listed and read.

    ``columns`` are the types these batches were staged with, if they can differ from ``schema``.
    Values are then cast: a number becomes its digits, and text its number or NULL.
    """
    tdir = table_dir(root, table)
    written = types_of(schema) if columns is None else columns
    paths = [f"{tdir}/{BATCH_DIR}={label}" for label in labels]
    staged = (spark.read.format(AVRO).schema(f"{written}, `{BATCH_DIR}` string")
              .option("basePath", tdir).load(paths))
    if written == types_of(schema):
        return staged
    return staged.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in staged.columns
                            else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields], BATCH_DIR)


def read_logged(spark: SparkSession, root: str, table: str, schema: StructType,
                batch_times: Iterable[dt.datetime] | None = None) -> DataFrame | None:
    """The extracts that the last-write log of a table names, or those of ``batch_times``, each
    read with the types it was staged with and cast to ``schema``. The folder label comes along
    as ``batch``. None if the log names none of them."""
    wanted = None if batch_times is None else set(batch_times)
    labels: dict[str | None, set[str]] = {}
    for r in read_log(spark, root, table).collect():  # one short row per staged extract
        if wanted is None or r.write_time in wanted:
            labels.setdefault(r.columns, set()).add(r.write_path.rsplit("=", 1)[1])
    parts = [read_batches(spark, root, table, sorted(names), schema, columns)
             for columns, names in sorted(labels.items(), key=lambda p: p[0] or "")]
    return reduce(DataFrame.unionByName, parts) if parts else None


def read_log(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).option("header", True).csv(log_dir(root, table))


def erase_staged(spark: SparkSession, root: str, table: str, schema: StructType, keys: DataFrame) -> None:
    """Remove the rows of ``keys``, which holds one column of the table, from every staged extract.
    Only extracts that hold such rows are written again, from a copy of their other rows."""
    rows, on = read_logged(spark, root, table, schema), keys.columns
    if rows is None:
        return
    few = fits_broadcast(keys)
    keys = F.broadcast(keys) if few else keys
    held = {r[0] for r in rows.join(keys, on, "left_semi").select(BATCH_DIR).distinct().collect()}
    if held:
        kept = stored(rows.filter(F.col(BATCH_DIR).isin(*held)).join(keys, on, "left_anti")
                      .withColumn(BATCH, batch_time_of(F.col(BATCH_DIR))), "kept-rows")
        rest = {r[0] for r in kept.select(BATCH_DIR).distinct().collect()}
        stage_batches(kept, root, table, schema, in_files=few)
        for label in held - rest:
            (kept.select(*schema.fieldNames()).limit(0).write.mode("overwrite").format(AVRO)
             .save(f"{table_dir(root, table)}/{BATCH_DIR}={label}"))


def latest_batch_path(spark: SparkSession, root: str, table: str) -> tuple[str, object]:
    """The folder and time of the latest extract in the log: the greatest write time.

    Only one short string crosses to the driver. An empty or missing log is an error,
    never an empty result.
    """
    try:
        log = read_log(spark, root, table)
        row = log.agg(F.max_by("write_path", "write_time").alias("p"),
                      F.max("write_time").alias("t")).first()
    except Exception as exc:  # a log folder that does not exist
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise RuntimeError(f"no last-write log for table {table!r} under {root}") from exc
        raise
    if row is None or row["p"] is None:
        raise RuntimeError(f"the last-write log of table {table!r} is empty")
    return row["p"], row["t"]


def read_latest_batch(spark: SparkSession, root: str, table: str,
                      schema: StructType) -> DataFrame:
    """Scan only the latest staged extract of ``table``."""
    path, _ = latest_batch_path(spark, root, table)
    return read_batch(spark, path, schema)
