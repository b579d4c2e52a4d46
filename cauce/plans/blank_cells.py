"""Why lookup columns of the gold report are blank."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.plans.refine import Layers

# Report column -> the lookup table behind it, its key and its description.
LOOKUPS = {
    "ORIGEN": ("referidos_origenes", "id_origen", "descripcionOrigen"),
    "PERFIL": ("distribuidores_perfiles", "id_perfil", "descripcionPerfil"),
    "SUCURSAL": ("sucursales", "id_sucursal", "descripcionSucursal"),
    "ZONA": ("zonas", "id_zona", "descripcionZona"),
    "REGION": ("regiones", "id_region", "descripcionRegion"),
}
# The id of a zone comes from the branch found before it, that of a region from the zone.
LEADS_TO = {"SUCURSAL": ("ZONA", "id_zona"), "ZONA": ("REGION", "id_region")}


def blank_causes(layers: Layers) -> DataFrame:
    """Per report column and id that leaves it blank: the cause and the prospects affected.

    Prospects are counted per id before they meet a lookup, so each join sees one row per
    id, however many prospects share it.
    """
    prospects = layers.silver("prospectos")

    def per_id(rows: DataFrame, key: str, count) -> DataFrame:
        return rows.groupBy(F.col(key).alias("missing_id")).agg(count.alias("prospects"))

    counts = {column: per_id(prospects, LOOKUPS[column][1], F.count(F.lit(1)))
              for column in ("ORIGEN", "PERFIL", "SUCURSAL")}
    blanks = []
    for column, (table, key, text) in LOOKUPS.items():
        following = LEADS_TO.get(column)
        carried = [F.col(following[1]).alias("_next")] if following else []
        stored = layers.bronze(table).select(F.col(key).alias("_stored"))
        passing = layers.silver(table).select(F.col(key).alias("_passing"), F.col(text).alias("_text"), *carried)
        looked_up = (counts[column].join(stored, F.col("missing_id") == F.col("_stored"), "left")
                     .join(passing, F.col("missing_id") == F.col("_passing"), "left"))
        if following:
            counts[following[0]] = per_id(looked_up, "_next", F.sum("prospects"))
        cause = (F.when(F.col("missing_id").isNull(), "no_id")
                 .when(F.col("_passing").isNotNull(), "no_text")
                 .when(F.col("_stored").isNotNull(), "filtered").otherwise("unknown_id"))
        blanks.append(looked_up.filter(F.col("_text").isNull()).select(
            F.lit(column).alias("column_name"), "missing_id", cause.alias("cause"), "prospects"))
    return reduce(DataFrame.unionByName, blanks)


def report_blank_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explain the blank branch, zone, region, origin and profile cells of the report, so
    that the source rows behind them can be fixed."""
    return blank_causes(Layers(spark, tables_dir))
