"""Where report rows come from, and which of them a rebuild would not give."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.compare import digests
from cauce.operators.transforms import enrich
from cauce.operators.versions import latest_per_key
from cauce.plans.gold import GOLD_COLUMNS, GOLD_KEY, report_rows
from cauce.plans.refine import Layers, to_silver
from cauce.plans.specs import SPECS
from cauce.session import stored
from cauce.sources.extracts import BATCH


def drift(report: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """(ID, drift, stored_rows, rebuilt_rows, changed_columns) per ID whose rows differ: ``gone`` if
    ``rebuilt`` lacks it, else ``changed``, with the columns whose sets of values differ. IDs
    are compared by digests, so only rows of differing ones are compared by column."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return digests(df, [GOLD_KEY]).select(GOLD_KEY, F.struct("rows", "digest").alias(name))

    differing = stored(side(report, "a").join(side(rebuilt, "b"), GOLD_KEY, "left")
                       .filter(~F.col("a").eqNullSafe(F.col("b")))
                       .select(GOLD_KEY, F.col("a.rows").alias("stored_rows"),
                               F.coalesce("b.rows", F.lit(0)).cast("bigint").alias("rebuilt_rows")), "report-drift")
    columns = [c for c in GOLD_COLUMNS.values() if c != GOLD_KEY]
    changed = differing.filter("rebuilt_rows > 0").select(GOLD_KEY)

    def values(df: DataFrame, name: str) -> DataFrame:
        """The distinct values of one ID's rows per column, NULL being one."""
        sets = [F.array_sort(F.collect_set(F.struct(c))).alias(c) for c in columns]
        return (df.join(changed, GOLD_KEY, "left_semi").groupBy(GOLD_KEY).agg(*sets)
                .select(GOLD_KEY, F.struct(*columns).alias(name)))

    names = F.array_compact(F.array(*[F.when(F.col(f"x.{c}") != F.col(f"y.{c}"), F.lit(c)) for c in columns]))
    compared = values(report, "x").join(values(rebuilt, "y"), GOLD_KEY).select(GOLD_KEY, names.alias("changed_columns"))
    return (differing.join(compared, GOLD_KEY, "left")
            .select(GOLD_KEY, F.when(F.col("rebuilt_rows") == 0, "gone").otherwise("changed").alias("drift"),
                    "stored_rows", "rebuilt_rows", "changed_columns"))


def report_rebuild_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report entries that a rebuild from current source rows would drop or change, as the daily
    upserts keep rows that no longer pass."""
    layers = Layers(spark, tables_dir)

    def current_silver(table: str) -> DataFrame:
        newest = latest_per_key(layers.versions(table), [SPECS[table].key], BATCH)
        return to_silver(newest, SPECS[table]).drop(BATCH)

    rebuilt = report_rows(current_silver, layers.report_input_rows.__getitem__)
    return drift(stored(layers.gold, "report"), stored(rebuilt, "rebuilt-report"))


def row_sources(layers: Layers) -> DataFrame:
    """Per report row, the ids of the silver rows it was joined from, and the newest extract among
    them. Rows follow the joins of ``report_rows``; the sale is the one that activated."""
    def silver(table: str) -> DataFrame:
        spec = SPECS[table]
        return latest_per_key(to_silver(layers.versions(table), spec), [spec.key], BATCH)

    rows, times = layers.report_input_rows, []

    def joined(df: DataFrame, lookup: DataFrame, table: str, on: str) -> DataFrame:
        """``lookup`` holds ``on`` and further columns, and the extract of its rows."""
        times.append(f"_t{len(times)}")
        lookup = lookup.withColumnRenamed(BATCH, times[-1])
        return enrich(df, lookup, on, [c for c in lookup.columns if c != on], lookup_rows=rows[table])

    df = silver("prospectos").select(
        F.col("id_prospecto").alias("ID"), "id_referido", F.col("id_sucursal").alias("_branch"),
        F.col("id_origen").alias("_origin"), F.col("id_perfil").alias("_profile"), F.col(BATCH).alias("_prospect"))
    for table, on, following in (("sucursales", "_branch", {"id_zona": "_zone"}), ("zonas", "_zone", {"id_region": "_region"}),
                                 ("regiones", "_region", {}), ("referidos_origenes", "_origin", {}),
                                 ("distribuidores_perfiles", "_profile", {})):
        key = SPECS[table].key
        df = joined(df, silver(table).select(F.col(key).alias(on), key, BATCH, *[
            F.col(c).alias(name) for c, name in following.items()]), table, on)
    df = joined(df, silver("referidos_asignaciones").select("id_referido", "id_asignacion", BATCH),
                "referidos_asignaciones", "id_referido")
    first = (silver("ventas").filter("id_distribuidor IS NOT NULL").groupBy("id_distribuidor")
             .agg(F.min(F.struct("fechaVenta", "id_venta", BATCH)).alias("s"))
             .select("id_distribuidor", "s.id_venta", f"s.{BATCH}"))
    sellers = silver("distribuidores").select(F.col("id_prospecto").alias("ID"), "id_distribuidor",
                                              F.col(BATCH).alias("_seller"))
    df = joined(df, joined(sellers, first, "ventas", "id_distribuidor"), "distribuidores", "ID")
    return df.select("ID", "id_sucursal", "id_zona", "id_region", "id_origen", "id_perfil", "id_asignacion",
                     "id_distribuidor", "id_venta",
                     F.greatest("_prospect", "_seller", *[t for t in times if t in df.columns]).alias("newest_batch_time"))


def report_row_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace every report row to its source rows, so that a questioned value can be checked."""
    return row_sources(Layers(spark, tables_dir))
