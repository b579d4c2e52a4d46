"""New staged extracts as a file stream, upserted into bronze per micro-batch.

The stream's checkpoint records which files were read, so a restart on the same
checkpoint reads only files that arrived since; removed files are ignored. Each
micro-batch writes its rows as run ``epoch + 1`` of its table, so replaying a micro-batch
after a failure rewrites the same run with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from cauce.operators.versions import latest_per_key
from cauce.plans.layer_jobs import layer_table
from cauce.plans.refine import to_bronze
from cauce.plans.specs import SPECS
from cauce.session import pin_utc
from cauce.sources.changes import ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore
from cauce.sources.staging import AVRO, BATCH_DIR, batch_time_of, table_dir


def staged_stream(spark: SparkSession, staging_root: str, table: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New staged files of ``table`` read with its declared schema; ``batch_time`` comes
    from the batch folder each file sits in."""
    schema = StructType(SPECS[table].staging_schema.fields
                        + [StructField(BATCH_DIR, StringType(), True)])
    reader = spark.readStream.format(AVRO).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(table_dir(staging_root, table))
    return stream.withColumn(BATCH, batch_time_of(F.col(BATCH_DIR))).drop(BATCH_DIR)


def streamed_table(store: LayerStore, table: str) -> ChangeTable:
    """The streamed bronze table. A file stream does not promise to deliver extracts in time
    order, so the rows keep ``batch_time``, and it decides which row of a key is newest."""
    bronze = layer_table(store, "bronze", table)
    schema = StructType([*(bronze.schema[c] for c in bronze.columns), StructField(BATCH, TimestampType())])
    return ChangeTable(store, "bronze", table, bronze.keys, schema, order=BATCH)


def bronze_upsert(store: LayerStore, table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: type the micro-batch, keep per key the row of its
    greatest batch time, and upsert that onto the stored bronze table. Only the
    micro-batch's rows are written."""
    spec = SPECS[table]
    bronze = streamed_table(store, table)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        bronze.upsert(latest_per_key(to_bronze(batch, spec), [spec.key], BATCH), run_id=epoch_id + 1)

    return apply


def read_bronze(store: LayerStore, table: str) -> DataFrame | None:
    """The streamed bronze table with the declared bronze columns."""
    stored = streamed_table(store, table).read()
    return None if stored is None else stored.drop(BATCH)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                  checkpoint: str) -> None:
    """Process every file available now, in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_available(spark: SparkSession, staging_root: str, table: str, store: LayerStore,
                     checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Upsert every staged extract of ``table`` not yet processed into bronze."""
    pin_utc(spark)
    run_available(staged_stream(spark, staging_root, table, max_files_per_trigger),
                  bronze_upsert(store, table), checkpoint)
