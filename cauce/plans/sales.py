"""Sales reports over the bronze and silver sales tables.

Every aggregate here groups by a distributor, product or month, and each of those can
hold a large share of the sales (one house distributor has about a tenth of them).
Spark aggregates partially before the shuffle, so such a key costs one row per input
partition in the exchange. Per-distributor sequences use ``sequence_within``, which
splits a large distributor across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions.money import price_is_valid, price_to_decimal
from cauce.functions.text import strip_line_breaks
from cauce.functions.time import month_utc
from cauce.operators.sequence import sequence_within
from cauce.operators.transforms import fits_broadcast, in_small_tasks
from cauce.plans.refine import Layers
from cauce.session import new_work_dir
from cauce.sources.layers import LayerStore


def _distributor_sales(layers: Layers) -> DataFrame:
    return layers.silver("ventas").filter(F.col("id_distribuidor").isNotNull())


def running_sales(sales: DataFrame) -> DataFrame:
    """Position of each sale among its distributor's sales, by date then id."""
    seq = sequence_within(sales.select("id_venta", "id_distribuidor", "fechaVenta"),
                          "id_distribuidor", ["fechaVenta", "id_venta"],
                          position="running_sales")
    return seq.select("id_venta", "id_distribuidor", "fechaVenta", "running_sales")


def sales_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each distributor's sales after the cutoff, in sale order."""
    return running_sales(_distributor_sales(Layers(spark, tables_dir)))


def purchase_gaps(sales: DataFrame) -> DataFrame:
    """The previous sale of the same distributor and the whole seconds since it."""
    seq = sequence_within(sales.select("id_venta", "id_distribuidor", "fechaVenta"),
                          "id_distribuidor", ["fechaVenta", "id_venta"],
                          carry=["id_venta", "fechaVenta"])
    gap = F.floor((F.unix_micros("fechaVenta") - F.unix_micros("prev_fechaVenta")) / 1_000_000)
    return seq.select("id_venta", "id_distribuidor", "prev_id_venta",
                      gap.cast("bigint").alias("gap_seconds"))


def repeat_purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between consecutive sales of each distributor after the cutoff."""
    return purchase_gaps(_distributor_sales(Layers(spark, tables_dir)))


def sales_variety(layers: Layers) -> DataFrame:
    """Sales, distinct products and distinct clients per distributor, over current sales.

    Sales are first counted per distributor and product, and per distributor and client. These
    pairs can be as many as the sales, so they are dealt over tasks of a bounded size; a
    distributor with many sales is spread over all of them.
    """
    sales = (layers.bronze_columns("ventas", ["id_distribuidor", "id_producto", "id_cliente"])
             .filter(F.col("id_distribuidor").isNotNull()))
    ends = [F.struct(F.lit(of).alias("of"), F.col(column).alias("value"))
            for of, column in (("product", "id_producto"), ("client", "id_cliente"))]
    values = (sales.select("id_distribuidor", F.inline(F.array(*ends)))
              .filter("of = 'product' OR value IS NOT NULL"))  # a sale without a product counts as well
    pair = ["id_distribuidor", "of", "value"]
    pairs = (in_small_tasks(values, 2 * layers.report_input_rows["ventas"], *pair)
             .groupBy(*pair).agg(F.count(F.lit(1)).alias("n")))
    product, client = F.col("of") == "product", F.col("of") == "client"
    return pairs.groupBy("id_distribuidor").agg(
        F.sum(F.when(product, F.col("n")).otherwise(0)).alias("sales"),
        F.count(F.when(product, F.col("value"))).alias("products"),
        F.count(F.when(client, F.col("value"))).alias("clients"))


def distinct_products_per_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products and clients per distributor."""
    return sales_variety(Layers(spark, tables_dir))


def _dated_sales(layers: Layers) -> DataFrame:
    return (layers.bronze("ventas").filter(F.col("fechaVenta").isNotNull())
            .withColumn("sale_month", month_utc("fechaVenta")))


def approx_distinct_clients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying clients per month (1% relative
    standard deviation). Sketches merge partially, so no client list is shuffled."""
    sales = _dated_sales(Layers(spark, tables_dir))
    return sales.groupBy("sale_month").agg(
        F.approx_count_distinct("id_cliente", rsd=0.01).cast("double").alias("approx_clients"))


def approx_sale_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of units per sale per month, from a mergeable
    quantile summary with rank error at most n / 10000; every value occurs in the data."""
    sales = _dated_sales(Layers(spark, tables_dir)).filter(F.col("cantidad").isNotNull())
    q = F.percentile_approx("cantidad", [0.5, 0.9, 0.99], 10_000)
    return (sales.groupBy("sale_month")
            .agg(F.count("cantidad").alias("n"), q.alias("_q"))
            .select("sale_month", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def top_products(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the sales with a product.

    Counting per product aggregates partially, so the count is exact and as cheap as a
    sketch; the total is one number computed first.
    """
    with_product = sales.filter(F.col("id_producto").isNotNull())
    counts = with_product.groupBy("id_producto").agg(F.count(F.lit(1)).alias("_n"))
    total = with_product.count()
    return (counts.filter(F.col("_n") >= F.lit(share * total))
            .select("id_producto", F.col("_n").cast("double").alias("est_sales")))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter products: those with at least 1% of all current sales."""
    return top_products(Layers(spark, tables_dir).bronze("ventas"))


def monthly_distributor_sales(sales: DataFrame) -> DataFrame:
    """Sales, units and revenue per distributor and month; revenue is exact decimal
    arithmetic over rows with a plain price and a quantity. A price or a sum that does not
    fit its type fails the job rather than leave the revenue."""
    line = F.when(price_is_valid("precioProducto") & F.col("cantidad").isNotNull(),
                  F.col("precioProducto").cast("decimal(24,2)") * F.col("cantidad").cast("decimal(10,0)"))
    return (sales.filter(F.col("id_distribuidor").isNotNull() & F.col("fechaVenta").isNotNull())
            .withColumn("sale_month", month_utc("fechaVenta"))
            .groupBy("id_distribuidor", "sale_month")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(line), F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def sales_by_distributor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales, units and revenue per distributor."""
    return monthly_distributor_sales(Layers(spark, tables_dir).bronze("ventas"))


def top_distributors(sales: DataFrame, distributors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` distributors with the most sales, with their prospect.

    ``orderBy(...).limit(k)`` keeps a top-k per partition and merges those, so only
    ``k`` rows per partition reach the final sort.
    """
    counts = (sales.filter(F.col("id_distribuidor").isNotNull())
              .groupBy("id_distribuidor").agg(F.count(F.lit(1)).alias("sales")))
    top = counts.orderBy(F.col("sales").desc(), F.col("id_distribuidor").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("sales").desc(), F.col("id_distribuidor").asc())).cast("int"))
    owners = distributors.select("id_distribuidor", "id_prospecto")
    return (ranked.join(owners, "id_distribuidor", "left")
            .select("rank", "id_distribuidor", F.col("sales").cast("bigint"), "id_prospecto"))


def top_distributors_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten distributors with the most sales after the cutoff."""
    layers = Layers(spark, tables_dir)
    return top_distributors(layers.silver("ventas"), layers.bronze("distribuidores"))


def rank_in_zone(distributors: DataFrame, prospects: DataFrame, branches: DataFrame,
                 sales: DataFrame) -> DataFrame:
    """Competition rank of each distributor's sales within its prospect's zone.

    rank = 1 + distributors of the zone with more sales. It is computed from a histogram
    of (zone, sales) - at most one row per distinct sales count in a zone - instead of a
    window over all distributors of a zone, so a zone holding many distributors is never
    one task.
    """
    zoned = (distributors.select("id_distribuidor", "id_prospecto")
             .join(prospects.select("id_prospecto", "id_sucursal"), "id_prospecto")
             .join(branches.select("id_sucursal", "id_zona"), "id_sucursal")
             .filter(F.col("id_zona").isNotNull()))
    counts = (sales.filter(F.col("id_distribuidor").isNotNull())
              .groupBy("id_distribuidor").agg(F.count(F.lit(1)).alias("_n")))
    scored = (zoned.join(counts, "id_distribuidor", "left")
              .withColumn("sales", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")))
    hist = scored.groupBy("id_zona", "sales").agg(F.count(F.lit(1)).alias("_same"))
    higher = Window.partitionBy("id_zona").orderBy(F.col("sales").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    hist = hist.withColumn("zone_rank", (1 + F.coalesce(F.sum("_same").over(higher), F.lit(0)))
                           .cast("int")).select("id_zona", "sales", "zone_rank")
    if fits_broadcast(hist):
        hist = F.broadcast(hist)
    return scored.join(hist, ["id_zona", "sales"]).select(
        "id_zona", "id_distribuidor", "sales", "zone_rank")


def distributor_sales_rank_in_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank active distributors by sales within their prospect's zone."""
    layers = Layers(spark, tables_dir)
    return rank_in_zone(layers.silver("distribuidores"), layers.silver("prospectos"),
                        layers.silver("sucursales"), layers.silver("ventas"))


def distributor_activation_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distributor's activation date (earliest silver sale, any status) and its
    number of silver sales; distributors need not exist in the distributor table."""
    sales = _distributor_sales(Layers(spark, tables_dir))
    return sales.groupBy("id_distribuidor").agg(
        F.min("fechaVenta").alias("FechaActivacion"), F.count(F.lit(1)).alias("sales"))


def normalised_status(c: str) -> F.Column:
    """CR and LF removed, surrounding spaces trimmed, upper-cased."""
    return F.upper(F.trim(strip_line_breaks(c)))


def sales_status_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and units per month and normalised status, NULLs as their own groups."""
    sales = Layers(spark, tables_dir).bronze("ventas")
    return (sales.withColumn("sale_month", month_utc("fechaVenta"))
            .withColumn("status", normalised_status("estatus"))
            .groupBy("sale_month", "status")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("units")))


def validate_sales(sales: DataFrame) -> DataFrame:
    """Add ``reason`` (the first failing check, NULL when all pass) and ``precio``. A price too
    large for the type of ``precio`` is a bad price."""
    reason = (F.when(F.col("fechaVenta").isNull(), F.lit("bad_date"))
              .when(F.col("id_distribuidor").isNull(), F.lit("no_distributor"))
              .when(F.col("cantidad").isNull() | (F.col("cantidad") < 1), F.lit("bad_quantity"))
              .when(price_to_decimal("precioProducto").isNull(), F.lit("bad_price")))
    return sales.withColumns({"reason": reason,
                              "precio": price_to_decimal("precioProducto")})


def ventas_validated_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate current sales, typing the price; write valid rows to a validated sales
    table and failing rows, with all bronze columns and their reason, to a quarantine
    table. Returns one row per current sale: id_venta, reason, precio."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, "ventas-validated"), fresh=True)
    checked = store.write(validate_sales(layers.bronze("ventas")), "work", "ventas_checked")
    store.write(checked.filter(F.col("reason").isNull()).drop("reason"), "silver",
                "ventas_validadas")
    store.write(checked.filter(F.col("reason").isNotNull()).drop("precio"), "quarantine",
                "ventas")
    return checked.select("id_venta", "reason", "precio")


def partitioned_layer_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write bronze sales partitioned by UTC sale month (NULL dates in their own
    partition), so reads filtering on the month prune partitions. Returns the rows per
    partition written, counted from the stored table."""
    layers = Layers(spark, tables_dir)
    store = LayerStore(spark, new_work_dir(spark, "ventas-by-month"), fresh=True)
    bronze = layers.bronze("ventas").withColumn("sale_month", month_utc("fechaVenta"))
    stored = store.write(bronze, "bronze", "ventas", partition_by=["sale_month"])
    return stored.groupBy("sale_month").agg(F.count(F.lit(1)).alias("row_count"))


def monthly_branch_sales(sales: DataFrame, distributors: DataFrame, prospects: DataFrame,
                         branches: DataFrame) -> DataFrame:
    """Silver sales per month and branch of the distributor's prospect.

    Sales are first counted per (distributor, month), a partial aggregate, so the house
    distributor is one row per month before it meets the distributor -> prospect ->
    branch chain; the chain itself is one row per distributor.
    """
    per_distributor = (sales.filter(F.col("id_distribuidor").isNotNull())
                       .groupBy("id_distribuidor", month_utc("fechaVenta").alias("sale_month"))
                       .agg(F.count(F.lit(1)).alias("_n")))
    chain = (distributors.select("id_distribuidor", "id_prospecto")
             .join(prospects.select("id_prospecto", "id_sucursal"), "id_prospecto", "left")
             .withColumnRenamed("id_sucursal", "_branch")
             .join(branches.select("id_sucursal", "descripcionSucursal"),
                   F.col("_branch") == F.col("id_sucursal"), "left")
             .select("id_distribuidor", "id_sucursal", "descripcionSucursal"))
    return (per_distributor.join(chain, "id_distribuidor", "left")
            .groupBy("sale_month", "id_sucursal", "descripcionSucursal")
            .agg(F.sum("_n").cast("bigint").alias("sales"),
                 F.countDistinct("id_distribuidor").alias("distributors")))


def branch_monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly silver sales and selling distributors per branch, through each
    distributor's prospect; sales of distributors without an active prospect or branch
    fall in the NULL branch."""
    layers = Layers(spark, tables_dir)
    return monthly_branch_sales(layers.silver("ventas"), layers.silver("distribuidores"),
                                layers.silver("prospectos"), layers.silver("sucursales"))
