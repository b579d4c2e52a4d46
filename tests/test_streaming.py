import datetime as dt

from helpers import DAY1, DAY2, staged
from pyspark.sql import functions as F

from cauce.plans.refine import current, to_bronze
from cauce.plans.specs import SPECS
from cauce.session import pin_utc
from cauce.sources.layers import LayerStore
from cauce.sources.staging import stage_batches
from cauce.streaming.ingest import bronze_upsert, ingest_available, read_bronze, staged_stream

DAY3 = DAY2.replace(day=12)

# Made-up sales: sale 1 changes status on day 2, sale 2 arrives on day 3.
SALES = [
    dict(id_venta=1, fechaVenta="2024-01-09 10:00:00.0", cantidad=2, id_distribuidor=5,
         estatus="PAGADA", batch_time=DAY1),
    dict(id_venta=1, fechaVenta="2024-01-09 10:00:00.0", cantidad=2, id_distribuidor=5,
         estatus="PAGADA", batch_time=DAY1),
    dict(id_venta=3, fechaVenta="N/D", cantidad=None, id_distribuidor=None,
         estatus="ENTREGADA\r", batch_time=DAY1),
    dict(id_venta=1, fechaVenta="2024-01-09 10:00:00.0", cantidad=2, id_distribuidor=5,
         estatus="CANCELADA", batch_time=DAY2),
    dict(id_venta=2, fechaVenta="2024-01-11 10:00:00.5", cantidad=1, id_distribuidor=6,
         estatus="PAGADA", batch_time=DAY3),
]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _expected(spark):
    spec = SPECS["ventas"]
    return current(to_bronze(staged(spark, "ventas", SALES), spec), spec)


def test_restart_reads_only_new_files_and_equals_batch(spark, workdir):
    pin_utc(spark)
    schema = SPECS["ventas"].staging_schema
    df = staged(spark, "ventas", SALES)
    store = LayerStore(spark, f"{workdir}/tables")
    staging, ck = f"{workdir}/staging", f"{workdir}/ck"
    stage_batches(df.filter(F.col("batch_time") <= F.lit(DAY2)), staging, "ventas", schema)
    ingest_available(spark, staging, "ventas", store, ck)
    first_runs = store.runs("bronze", "ventas").count()
    stage_batches(df.filter(F.col("batch_time") == F.lit(DAY3)), staging, "ventas", schema)
    ingest_available(spark, staging, "ventas", store, ck)
    runs = sorted(r.run_id for r in store.runs("bronze", "ventas").collect())
    assert len(runs) == first_runs + 1
    assert _rows(read_bronze(store, "ventas")) == _rows(_expected(spark))


def test_replaying_a_micro_batch_changes_nothing(spark, workdir):
    pin_utc(spark)
    schema = SPECS["ventas"].staging_schema
    df = staged(spark, "ventas", SALES)
    staging = f"{workdir}/staging"
    stage_batches(df, staging, "ventas", schema)
    store = LayerStore(spark, f"{workdir}/tables")
    handler = bronze_upsert(store, "ventas")
    batches = {}
    query = (staged_stream(spark, staging, "ventas", max_files_per_trigger=1).writeStream
             .foreachBatch(lambda b, e: batches.setdefault(e, b.collect()))
             .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    sch = staged(spark, "ventas", []).schema
    for epoch in sorted(batches):
        handler(spark.createDataFrame(batches[epoch], sch), epoch)
    before = _rows(read_bronze(store, "ventas"))
    last = max(batches)
    handler(spark.createDataFrame(batches[last], sch), last)
    assert _rows(read_bronze(store, "ventas")) == before == _rows(_expected(spark))


def test_first_sale_replay_counts_each_sale_once(spark, workdir):
    from cauce.streaming.sales_streams import first_sale_update, first_sales
    pin_utc(spark)
    rows = SALES + [dict(id_venta=9, fechaVenta="2024-01-02 08:00:00.0", cantidad=1,
                         id_distribuidor=5, estatus="PAGADA", batch_time=DAY3)]
    df = staged(spark, "ventas", rows)
    store = LayerStore(spark, f"{workdir}/tables")
    handler = first_sale_update(store)
    by_day = [df.filter(F.col("batch_time") == F.lit(d)) for d in (DAY1, DAY2, DAY3)]
    for epoch, batch in enumerate(by_day):
        handler(batch, epoch)
    handler(by_day[-1], len(by_day) - 1)
    got = sorted(tuple(r) for r in first_sales(store).read().collect())
    assert got == [(5, dt.datetime(2024, 1, 2, 8, 0), 2),
                   (6, dt.datetime(2024, 1, 11, 10, 0, 0, 500000), 1)]


def test_compacted_append_only_state_reads_the_same(spark, workdir):
    schema = "k BIGINT"
    for fresh in (True, False):
        store = LayerStore(spark, f"{workdir}/state-{fresh}", fresh=fresh)
        for run in (1, 2, 3):
            store.write(spark.createDataFrame([(run * 10 + i,) for i in range(3)], schema),
                        "state", "pairs", run_id=run)
        store.compact("state", "pairs", schema, upto_run=2)
        store.compact("state", "pairs", schema, upto_run=2)
        assert len(store.appended_paths("state", "pairs")) == 2
        for before, want in ((4, 9), (3, 6), (2, 3)):
            got = store.read_appended("state", "pairs", schema, before_run=before)
            assert sorted(r.k for r in got.collect()) == sorted(
                r * 10 + i for r in range(1, before) for i in range(3))[:want]


def test_daily_counts_write_only_changes(spark, workdir):
    """A sale changes its day and quantity, an older version of it comes late, and the last
    micro-batch is replayed."""
    from cauce.streaming.sales_streams import daily_counts_update, daily_sales
    pin_utc(spark)

    def sale(key, day, quantity, sent):
        return dict(id_venta=key, fechaVenta=f"2024-01-{day:02d} 08:00:00.0", cantidad=quantity, batch_time=sent)
    batches = [[sale(k, 2, 1, DAY1) for k in range(20)] + [sale(0, 2, 1, DAY1)],
               [sale(0, 3, 5, DAY3), sale(1, 2, None, DAY3)], [sale(0, 9, 9, DAY2), sale(30, 3, 1, DAY2)]]
    store = LayerStore(spark, f"{workdir}/tables", fresh=True)
    handler = daily_counts_update(store, compact_every=2)
    for epoch, rows in [*enumerate(batches), (2, batches[2])]:
        handler(staged(spark, "ventas", rows), epoch)
    got = {str(r.sale_day): (r.sales, r.units) for r in daily_sales(store).read().collect()}
    assert got == {"2024-01-02": (19, 18), "2024-01-03": (2, 6)}
    assert [store.count(f"{store.table_dir('state', 'sale_days')}/run={r}") for r in (1, 2, 3)] == [20, 2, 1]
