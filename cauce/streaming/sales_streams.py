"""Streaming jobs over the sales extracts.

* ``stream_ingest_ventas`` / ``stream_ingest_prospectos``: bronze kept current by a file
  stream, one upsert per micro-batch.
* ``stream_first_sale_per_distributor``: each distributor's activation date and count
  of distinct sales after the cutoff, over every staged row.
* ``stream_daily_sales_counts``: sales and units per sale day over the current version
  of every sale; a later version moves its sale between days.

State lives in stored tables, not in the stream: the checkpoint only tracks files.
Per micro-batch, the stored state is touched through the micro-batch's keys (broadcast
once their count is checked), so the large state is scanned but never shuffled. State and
results are stored as changes: a micro-batch writes what it adds, and changes are folded
together now and then. A replayed micro-batch writes its own changes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cauce.functions.time import CUTOFF, cutoff_instant
from cauce.operators.transforms import fits_broadcast
from cauce.operators.versions import latest_per_key
from cauce.plans.refine import Layers, to_bronze
from cauce.plans.specs import SPECS
from cauce.session import new_work_dir, pin_utc
from cauce.sources.changes import ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore
from cauce.streaming.ingest import bronze_upsert, read_bronze, run_available, staged_stream
from cauce.streaming.waves import in_waves

FILES_PER_TRIGGER = 64


def _stream_job(spark: SparkSession, tables_dir: str, table: str, purpose: str,
                handler_for) -> LayerStore:
    pin_utc(spark)
    layers = Layers(spark, tables_dir)
    work = new_work_dir(spark, purpose)
    staging, store = f"{work}/staging", LayerStore(spark, f"{work}/tables", fresh=True)
    handler = handler_for(store)
    in_waves(spark, layers, staging, table, lambda: run_available(
        staged_stream(spark, staging, table, FILES_PER_TRIGGER), handler,
        f"{work}/checkpoint"))
    return store


def stream_ingest(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    store = _stream_job(spark, tables_dir, table, f"stream-{table}",
                        lambda s: bronze_upsert(s, table))
    return read_bronze(store, table)


def stream_ingest_ventas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze sales kept current by a file stream over the staged extracts."""
    return stream_ingest(spark, tables_dir, "ventas")


def stream_ingest_prospectos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze prospects kept current by a file stream over the staged extracts."""
    return stream_ingest(spark, tables_dir, "prospectos")


class _Totals:
    """A result kept as contributions per key, which ``fold`` adds up."""

    def __init__(self, store: LayerStore, name: str, schema: str, key: str, sums: list[str],
                 compact_every: int, least: str | None = None):
        self.store, self.name, self.schema, self.compact_every = store, name, schema, compact_every
        self.key, self.sums, self.least = key, sums, least

    def fold(self, rows: DataFrame) -> DataFrame:
        least = [F.min(self.least).alias(self.least)] if self.least else []
        return rows.groupBy(self.key).agg(*least, *[F.sum(c).cast("bigint").alias(c) for c in self.sums])

    def add(self, rows: DataFrame, run_id: int) -> None:
        self.store.write(self.fold(rows), "result", self.name, run_id=run_id)
        if run_id % self.compact_every == 0:
            self.store.compact("result", self.name, self.schema, upto_run=run_id, fold=self.fold)

    def read(self) -> DataFrame:
        return self.fold(self.store.read_appended("result", self.name, self.schema))


COMPACT_EVERY = 32


def first_sales(store: LayerStore, compact_every: int = COMPACT_EVERY) -> _Totals:
    """(id_distribuidor, first_sale, sales) as ``first_sale_update`` maintains it."""
    return _Totals(store, "first_sale", "id_distribuidor BIGINT, first_sale TIMESTAMP, sales BIGINT",
                   "id_distribuidor", ["sales"], compact_every, least="first_sale")


def daily_sales(store: LayerStore, compact_every: int = COMPACT_EVERY) -> _Totals:
    """(sale_day, sales, units) as ``daily_counts_update`` maintains it."""
    return _Totals(store, "daily_sales", "sale_day DATE, sales BIGINT, units BIGINT", "sale_day",
                   ["sales", "units"], compact_every)


def first_sale_update(store: LayerStore, cutoff: str = CUTOFF, compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` function maintaining (distributor, first sale, distinct sales).

    The distinct-sale state is the set of (distributor, sale) pairs seen so far, kept
    append-only: each micro-batch writes just the pairs it saw first. Only those add to
    a distributor's count, so copies, versions and replays never count twice. Every
    ``compact_every`` micro-batches the pair runs are folded into one folder.
    """
    spec = SPECS["ventas"]
    pair_schema = "id_distribuidor BIGINT, id_venta BIGINT"
    result = first_sales(store, compact_every)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        rows = (to_bronze(batch, spec)
                .filter(F.col("id_distribuidor").isNotNull()
                        & (F.col("fechaVenta") > cutoff_instant(cutoff))))
        pairs = rows.groupBy("id_distribuidor", "id_venta").agg(
            F.min("fechaVenta").alias("first_sale"))
        seen = store.read_appended("state", "sale_pairs", pair_schema, before_run=epoch_id + 1)
        keys = pairs.select("id_distribuidor", "id_venta")
        if seen is None:
            new_pairs = keys
        else:
            if fits_broadcast(keys):
                keys = F.broadcast(keys)
            known = seen.join(keys, ["id_distribuidor", "id_venta"], "left_semi")
            new_pairs = keys.join(known, ["id_distribuidor", "id_venta"], "left_anti")
        delta = (pairs.join(new_pairs.withColumn("_new", F.lit(1)),
                            ["id_distribuidor", "id_venta"], "left")
                 .groupBy("id_distribuidor")
                 .agg(F.min("first_sale").alias("first_sale"),
                      F.coalesce(F.sum("_new"), F.lit(0)).cast("bigint").alias("sales")))
        store.write(new_pairs, "state", "sale_pairs", run_id=epoch_id + 1)
        if (epoch_id + 1) % compact_every == 0:
            store.compact("state", "sale_pairs", pair_schema, upto_run=epoch_id + 1)
        result.add(delta, epoch_id + 1)

    return apply


def stream_first_sale_per_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distributor's first sale after the cutoff and its distinct sales, kept
    current as sales extracts stream in; late rows count like any other."""
    store = _stream_job(spark, tables_dir, "ventas", "stream-first-sale", first_sale_update)
    return first_sales(store).read().filter(F.col("first_sale").isNotNull())


def daily_counts_update(store: LayerStore, compact_every: int = COMPACT_EVERY):
    """``foreachBatch`` function maintaining sales and units per UTC sale day.

    The state is each sale's current (day, quantity, batch time). A micro-batch's newest
    version of a sale replaces the stored one when it is not older; the day counts then
    change by the new versions' contributions minus the replaced ones'. Only the new versions
    and the changes per day are written.
    """
    spec = SPECS["ventas"]
    schema = StructType.fromDDL("id_venta BIGINT, sale_day DATE, cantidad INT, batch_time TIMESTAMP")
    state = ChangeTable(store, "state", "sale_days", ["id_venta"], schema, order=BATCH)
    result = daily_sales(store, compact_every)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        run = epoch_id + 1
        newest = latest_per_key(to_bronze(batch, spec), ["id_venta"]).select(
            "id_venta", F.to_date("fechaVenta").alias("sale_day"), "cantidad", BATCH)
        rows = store.read_appended("state", "sale_days", state.schema, before_run=run)
        replaced = None
        if rows is not None:
            keys = newest.select("id_venta")
            if fits_broadcast(keys):
                keys = F.broadcast(keys)
            known = latest_per_key(rows.join(keys, "id_venta", "left_semi"), ["id_venta"]).select(
                "id_venta", F.struct("sale_day", "cantidad", BATCH).alias("_old"))
            paired = newest.join(known, "id_venta", "left").filter(
                F.col("_old").isNull() | (F.col(BATCH) >= F.col(f"_old.{BATCH}")))
            newest = paired.drop("_old")
            replaced = paired.filter(F.col("_old").isNotNull()).select("_old.sale_day", "_old.cantidad")

        def counted(versions: DataFrame, sign: int) -> DataFrame:
            return versions.filter(F.col("sale_day").isNotNull()).select(
                "sale_day", F.lit(sign).alias("sales"),
                (sign * F.coalesce("cantidad", F.lit(0)).cast("bigint")).alias("units"))

        changes = counted(newest, 1)
        if replaced is not None:
            changes = changes.unionByName(counted(replaced, -1))
        result.add(changes, run)
        state.upsert(newest, run)

    return apply


def stream_daily_sales_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales and units over the current version of every sale, kept current as
    sales extracts stream in; nothing is dropped for lateness."""
    store = _stream_job(spark, tables_dir, "ventas", "stream-daily-sales", daily_counts_update)
    return daily_sales(store).read().filter("sales <> 0")
