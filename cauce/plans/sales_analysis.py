"""Analyses of the sales history: restated months, retention, recruiters and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions.time import month_utc
from cauce.operators.transforms import fits_broadcast
from cauce.operators.versions import latest_per_key
from cauce.plans.refine import Layers
from cauce.plans.sales import normalised_status
from cauce.session import stored
from cauce.sources.extracts import BATCH


def monthly_closes(versions: DataFrame) -> DataFrame:
    """Sales and units per sale month and status, as known at the close of each month.

    A close is the last extract of a calendar month. A version of a sale counts from the
    close of its own month until the close that knows a newer version. So each version adds
    to its group at one close and is taken off at another, and a running sum over these few
    sums per group gives every close without building the table once per close.
    """
    months = versions.withColumn("_month", month_utc(BATCH))
    # One short text per calendar month with an extract.
    closes = sorted(r[0] for r in months.select("_month").distinct().collect())
    at_close = latest_per_key(months, ["id_venta", "_month"])
    replaced = F.when(F.col("id_venta").isNotNull(), F.lead("_month").over(
        Window.partitionBy("id_venta").orderBy("_month")))
    units = F.coalesce(F.col("cantidad"), F.lit(0)).cast("bigint")
    changes = at_close.withColumn("_replaced", replaced).select(
        month_utc("fechaVenta").alias("sale_month"), normalised_status("estatus").alias("status"),
        F.explode(F.array(
            F.struct(F.col("_month").alias("close"), F.lit(1).alias("sales"), units.alias("units")),
            F.struct(F.col("_replaced").alias("close"), F.lit(-1).alias("sales"), (-units).alias("units")),
        )).alias("_change"))
    group = ["sale_month", "status"]
    sums = (changes.filter(F.col("_change.close").isNotNull())
            .groupBy(*group, F.col("_change.close").alias("_from"))
            .agg(F.sum("_change.sales").alias("_sales"), F.sum("_change.units").alias("_units")))
    in_order = Window.partitionBy(*group).orderBy("_from")
    known = F.array(*[F.lit(c) for c in closes]).cast("array<string>")
    return (sums.select(*group, "_from", F.lead("_from").over(in_order).alias("_until"),
                        F.sum("_sales").over(in_order).alias("sales"),
                        F.sum("_units").over(in_order).alias("units"))
            .filter(F.col("sales") > 0)
            .withColumn("close_month", F.explode(F.filter(known, lambda c: (
                c >= F.col("_from")) & (F.col("_until").isNull() | (c < F.col("_until"))))))
            .select("close_month", *group, "sales", "units"))


def sales_as_of_month_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales as they stood at each month's close, to show what late and changed
    sales restated afterwards."""
    return monthly_closes(Layers(spark, tables_dir).versions("ventas"))


def monthly_retention(sales: DataFrame) -> DataFrame:
    """New, retained, returned and lapsed distributors per month.

    Sales shrink to one row per distributor and active month before the shuffle, so a
    distributor's window holds at most one row per month, however much it sells.
    """
    active = (sales.filter(F.col("id_distribuidor").isNotNull() & F.col("fechaVenta").isNotNull())
              .select("id_distribuidor", F.trunc("fechaVenta", "month").alias("_month")).distinct())
    by_month = Window.partitionBy("id_distribuidor").orderBy("_month")
    before, after = F.lag("_month").over(by_month), F.lead("_month").over(by_month)
    following = F.add_months("_month", 1)
    kind = (F.when(before.isNull(), "new_distributors")
            .when(before == F.add_months("_month", -1), "retained").otherwise("returned"))
    lapse = F.when(after.isNull() | (after > following), F.struct(
        following.alias("month"), F.lit("lapsed").alias("kind")))
    activity = F.struct(F.col("_month").alias("month"), kind.alias("kind"))
    events = (active.withColumns({"_activity": activity, "_lapse": lapse})
              .select(F.explode(F.array("_activity", "_lapse")).alias("_event")))
    kinds = ["new_distributors", "retained", "returned", "lapsed"]
    counts = (events.filter(F.col("_event").isNotNull()).groupBy("_event.month")
              .agg(*[F.count_if(F.col("_event.kind") == k).alias(k) for k in kinds]))
    # One row per month by now. Nobody can have lapsed yet in the month after the last sale.
    selling = F.when(F.col("new_distributors") + F.col("retained") + F.col("returned") > 0, F.col("month"))
    return (counts.withColumn("_last", F.max(selling).over(Window.partitionBy()))
            .filter(F.col("month") <= F.col("_last"))
            .select(F.date_format("month", "yyyy-MM").alias("sale_month"), *kinds))


def distributor_monthly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returned and lapsed selling distributors per month."""
    return monthly_retention(Layers(spark, tables_dir).bronze("ventas"))


def recruiters_of_sales(sales: DataFrame, distributors: DataFrame, prospects: DataFrame,
                        assignments: DataFrame) -> DataFrame:
    """The assignment that held the selling distributor's referral at the time of each sale.

    Each assignment holds its referral from its own time until the next later one, so a sale
    meets at most one of these spans. Of assignments at the same time the greatest id holds.
    The spans are broadcast when their checked size allows; otherwise the join is by
    distributor, and Spark splits the sales of a large one.
    """
    holder = F.max(F.struct("id_asignacion", "id_usuarioAfiliacion")).alias("_holder")
    until = F.lead("fechaAsignacion").over(Window.partitionBy("id_referido").orderBy("fechaAsignacion"))
    spans = (assignments.filter(F.col("id_referido").isNotNull() & F.col("fechaAsignacion").isNotNull())
             .groupBy("id_referido", "fechaAsignacion").agg(holder)
             .select("id_referido", F.col("fechaAsignacion").alias("_from"), until.alias("_until"), "_holder.*"))
    held = (distributors.select(F.col("id_distribuidor").alias("_seller"), "id_prospecto")
            .join(prospects.select("id_prospecto", "id_referido"), "id_prospecto")
            .join(spans, "id_referido")
            .select("_seller", "_from", "_until", "id_asignacion", "id_usuarioAfiliacion"))
    if fits_broadcast(held):
        held = F.broadcast(held)
    at_sale = ((F.col("id_distribuidor") == F.col("_seller")) & (F.col("fechaVenta") >= F.col("_from"))
               & (F.col("_until").isNull() | (F.col("fechaVenta") < F.col("_until"))))
    return (sales.select("id_venta", "id_distribuidor", "fechaVenta").join(held, at_sale, "left")
            .select("id_venta", "id_asignacion", "id_usuarioAfiliacion"))


def sale_recruiter_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit each current sale to the affiliation user who held the selling distributor's
    referral when the sale was made."""
    layers = Layers(spark, tables_dir)
    return recruiters_of_sales(*[layers.bronze(t) for t in (
        "ventas", "distribuidores", "prospectos", "referidos_asignaciones")])


def product_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of products that a client bought both of, with their clients and lift.

    A client counts once per product, so the pairs of one client are bounded by the range of
    products, not by its sales. Pairs are counted before they are shuffled.
    """
    bought = stored(sales.select("id_cliente", "id_producto").dropna().distinct(), "client-products")
    clients = bought.select("id_cliente").distinct().count()
    buyers = bought.groupBy("id_producto").agg(F.count(F.lit(1)).alias("_buyers"))
    a = bought.withColumnRenamed("id_producto", "product_a")
    b = bought.withColumnRenamed("id_producto", "product_b")
    pairs = (a.join(b, "id_cliente").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("clients")))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("id_producto").alias(f"product_{side}"),
                                         F.col("_buyers").alias(f"_{side}")), f"product_{side}")
    lift = F.col("clients").cast("double") * F.lit(clients) / (F.col("_a").cast("double") * F.col("_b"))
    return pairs.select("product_a", "product_b", "clients", lift.alias("lift"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products the same clients buy, and how much more often than chance."""
    return product_pairs(Layers(spark, tables_dir).bronze("ventas"))
