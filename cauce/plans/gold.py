"""The gold report ``Prospectos_Activaciones``: each active prospect with its branch,
zone, region, referral source, profile, assignment date, capture date and activation
(first sale after the cutoff, whatever its status)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cauce.operators.transforms import enrich, first_event, rename
from cauce.sources.changes import GroupTable
from cauce.sources.layers import LayerStore

GOLD_TABLE = "Prospectos_Activaciones"
GOLD_KEY = "ID"

# Silver tables the report reads; affiliation users are not joined.
GOLD_INPUTS = ("prospectos", "sucursales", "zonas", "regiones", "referidos_origenes",
               "distribuidores_perfiles", "referidos_asignaciones", "distribuidores", "ventas")

# Report column names, in order, and the silver column each comes from.
GOLD_COLUMNS = {
    "id_prospecto": "ID",
    "NombreCompleto": "NOMBRE_PROSPECTO",
    "descripcionOrigen": "ORIGEN",
    "descripcionPerfil": "PERFIL",
    "descripcionSucursal": "SUCURSAL",
    "descripcionZona": "ZONA",
    "descripcionRegion": "REGION",
    "fechaAsignacion": "FECHA_ASIGNACION",
    "created_at": "FECHA_CAPTURA",
    "FechaActivacion": "FECHA_ACTIVACION",
}


def activations(sales: DataFrame) -> DataFrame:
    """Activation date per distributor: its earliest silver sale."""
    return first_event(sales, "id_distribuidor", "fechaVenta", "FechaActivacion")


def report_rows(silver: Callable[[str], DataFrame],
                rows: Callable[[str], int]) -> DataFrame:
    """Build the report from the silver tables. ``silver(name)`` returns one, and
    ``rows(name)`` an upper bound of its rows, so no lookup is computed to measure it.

    All joins are left outer on one column; NULL keys never match. The lookups
    (branch, zone, region, origin, profile) are broadcast when their checked size
    allows. The region comes through the branch's zone, never the branch's own
    ``id_region``. Assignments join on ``id_referido`` and distributors on
    ``id_prospecto``; neither is the lookup's key, so a prospect gets one row per
    combination of matches, and identical rows are kept.

    Sales are aggregated to one activation date per distributor *before* any join, and
    that date is attached to the distributors first, so the large sales table is never
    joined row by row and a distributor with a large share of the sales costs nothing
    extra.
    """
    prospects = silver("prospectos")

    def lookup(df, table, on, columns):
        return enrich(df, silver(table), on, columns, lookup_rows=rows(table),
                      counted_in=prospects if on in prospects.columns else None)

    df = prospects
    df = lookup(df, "sucursales", "id_sucursal", ["descripcionSucursal", "id_zona"])
    df = lookup(df, "zonas", "id_zona", ["descripcionZona", "id_region"])
    df = lookup(df, "regiones", "id_region", ["descripcionRegion"])
    df = lookup(df, "referidos_origenes", "id_origen", ["descripcionOrigen"])
    df = lookup(df, "distribuidores_perfiles", "id_perfil", ["descripcionPerfil"])
    df = lookup(df, "referidos_asignaciones", "id_referido", ["fechaAsignacion"])
    distributors = enrich(silver("distribuidores").select("id_distribuidor", "id_prospecto"),
                          activations(silver("ventas")), "id_distribuidor",
                          ["FechaActivacion"], lookup_rows=rows("ventas"))
    # One activation per distributor, so this lookup has at most one row per distributor.
    df = enrich(df, distributors, "id_prospecto", ["id_distribuidor", "FechaActivacion"],
                lookup_rows=rows("distribuidores"), counted_in=prospects)
    return rename(df, GOLD_COLUMNS)


def report_table(store: LayerStore, schema: StructType) -> GroupTable:
    """The stored report, to which each run brings the whole groups of some IDs."""
    return GroupTable(store, "gold", GOLD_TABLE, [GOLD_KEY], schema)


def prospect_activations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of the gold report onto an empty gold table, from the silver tables of
    every extract under ``tables_dir``. Returns the stored report."""
    from cauce.plans.layer_jobs import silver_store
    layers, store = silver_store(spark, tables_dir, "gold", GOLD_INPUTS)
    gold = report_rows(lambda t: store.read("silver", t), lambda t: store.rows("silver", t))
    return store.upsert(gold, "gold", GOLD_TABLE, [GOLD_KEY])


def report_from_extracts(spark: SparkSession, extracts: Callable[[str], DataFrame]) -> DataFrame:
    """The report over any source of staged extracts: ``extracts(table)`` returns a
    table's rows with its declared staging columns and ``batch_time``."""
    from cauce.plans.refine import Layers
    return Layers(spark, extracts=extracts).gold
