"""Declarative description of the ten source tables.

Each spec carries what the layer jobs need to know about one table: the staging schema
its extracts are read with, the merge key (always the first column), which text columns
bronze parses, and the silver row rule, derived columns and report columns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, IntegerType, StructField, StructType

from cauce.functions.text import full_name
from cauce.functions.time import CUTOFF, cutoff_instant
from cauce.operators.transforms import status_matches

TS = "timestamp"
DATE = "date"


def _schema(*cols: tuple[str, str]) -> StructType:
    types = {"bigint": LongType(), "string": StringType(), "int": IntegerType()}
    return StructType([StructField(n, types[t], True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    staging_schema: StructType
    parse: dict[str, str] = field(default_factory=dict)
    silver_rule: Callable[[], Column] | None = None
    silver_columns: tuple[str, ...] = ()
    silver_derive: Callable[[DataFrame], DataFrame] | None = None
    status_rule: Callable[[], Column] | None = None
    # Rules are bare predicates: NULL where an input is NULL, which a filter drops.

    @property
    def key(self) -> str:
        return self.staging_schema.fieldNames()[0]

    @property
    def columns(self) -> list[str]:
        return self.staging_schema.fieldNames()


def _after_cutoff(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) > cutoff_instant(CUTOFF)


def _prospect_rule() -> Column:
    # The update time is compared as text, so "2024-01-01 00:00:00.0" and "N/D" pass.
    return status_matches("estatus", "ACTIVO", clean="compare") & (
        F.col("updated_at") > F.lit(CUTOFF))


def _prospect_names(df: DataFrame) -> DataFrame:
    df = df.fillna({"segundoNombre": ""})
    return df.withColumn("NombreCompleto", full_name(
        "primerNombre", "segundoNombre", "primerApellido", "segundoApellido"))


AFILIACION_USUARIOS = TableSpec(
    name="afiliacion_usuarios",
    staging_schema=_schema(
        ("id_usuarioAfiliacion", "bigint"), ("descripcionUsuario", "string"),
        ("nombreUsuario", "string"), ("id_empleado", "bigint"), ("correo", "string"),
        ("estatus", "string")),
    silver_columns=("id_usuarioAfiliacion", "nombreUsuario"),
)

DISTRIBUIDORES = TableSpec(
    name="distribuidores",
    staging_schema=_schema(
        ("id_distribuidor", "bigint"), ("created_at", "string"), ("id_perfil", "bigint"),
        ("id_prospecto", "bigint"), ("fechaAlta", "string"), ("estatus", "string")),
    parse={"created_at": TS, "fechaAlta": DATE},
    # Distributor statuses are lower case; the raw value is kept in silver.
    silver_rule=lambda: status_matches("estatus", "activo", clean="compare"),
    status_rule=lambda: status_matches("estatus", "activo", clean="compare"),
    silver_columns=("id_distribuidor", "id_prospecto", "estatus"),
)

DISTRIBUIDORES_PERFILES = TableSpec(
    name="distribuidores_perfiles",
    staging_schema=_schema(
        ("id_perfil", "bigint"), ("descripcionPerfil", "string"), ("estatus", "string"),
        ("updated_at", "string")),
    silver_rule=lambda: status_matches("estatus", "ACTIVO"),
    status_rule=lambda: status_matches("estatus", "ACTIVO"),
    silver_columns=("id_perfil", "descripcionPerfil"),
)

PROSPECTOS = TableSpec(
    name="prospectos",
    staging_schema=_schema(
        ("id_prospecto", "bigint"), ("created_at", "string"), ("updated_at", "string"),
        ("id_origen", "bigint"), ("id_referido", "bigint"), ("primerNombre", "string"),
        ("segundoNombre", "string"), ("primerApellido", "string"),
        ("segundoApellido", "string"), ("curpProspecto", "string"),
        ("rfcProspecto", "string"), ("telefono", "string"), ("correo", "string"),
        ("direccion", "string"), ("salario", "string"), ("id_perfil", "bigint"),
        ("id_sucursal", "bigint"), ("resultado_historialCredito", "string"),
        ("estatus", "string")),
    silver_rule=_prospect_rule,
    status_rule=lambda: status_matches("estatus", "ACTIVO", clean="compare"),
    silver_derive=_prospect_names,
    silver_columns=("id_prospecto", "id_referido", "created_at", "id_origen", "id_perfil",
                    "primerNombre", "segundoNombre", "primerApellido", "segundoApellido",
                    "id_sucursal", "NombreCompleto"),
)

REFERIDOS_ORIGENES = TableSpec(
    name="referidos_origenes",
    staging_schema=_schema(
        ("id_origen", "bigint"), ("descripcionOrigen", "string"), ("estatus", "string"),
        ("updated_at", "string")),
    parse={"updated_at": TS},
    silver_rule=lambda: status_matches("estatus", "ACTIVO"),
    status_rule=lambda: status_matches("estatus", "ACTIVO"),
    silver_columns=("id_origen", "descripcionOrigen"),
)

REGIONES = TableSpec(
    name="regiones",
    staging_schema=_schema(
        ("id_region", "bigint"), ("descripcionRegion", "string"), ("id_empleado", "bigint"),
        ("estatus", "string")),
    # Inactive regions still show in the report.
    silver_columns=("id_region", "descripcionRegion"),
)

SUCURSALES = TableSpec(
    name="sucursales",
    staging_schema=_schema(
        ("id_sucursal", "bigint"), ("updated_at", "string"),
        ("descripcionSucursal", "string"), ("id_zona", "bigint"), ("id_region", "bigint"),
        ("ubicacionSucursal", "string"), ("cpSucursal", "string"), ("estatus", "string")),
    parse={"updated_at": TS},
    silver_rule=lambda: status_matches("estatus", "ACTIVO", clean="rewrite"),
    status_rule=lambda: status_matches("estatus", "ACTIVO", clean="rewrite"),
    silver_columns=("id_sucursal", "descripcionSucursal", "id_zona", "id_region"),
)

ZONAS = TableSpec(
    name="zonas",
    staging_schema=_schema(
        ("id_zona", "bigint"), ("descripcionZona", "string"), ("id_region", "bigint"),
        ("id_empleado", "bigint"), ("estatus", "string")),
    silver_rule=lambda: status_matches("estatus", "ACTIVO", clean="compare"),
    status_rule=lambda: status_matches("estatus", "ACTIVO", clean="compare"),
    silver_columns=("id_zona", "descripcionZona", "id_region"),
)

VENTAS = TableSpec(
    name="ventas",
    staging_schema=_schema(
        ("id_venta", "bigint"), ("created_at", "string"), ("fechaVenta", "string"),
        ("id_producto", "bigint"), ("precioProducto", "string"), ("cantidad", "int"),
        ("id_distribuidor", "bigint"), ("fechaact_de_ref", "string"),
        ("id_cliente", "bigint"), ("estatus", "string")),
    parse={"created_at": TS, "fechaVenta": TS},
    # Status is ignored: a cancelled sale still activates its distributor.
    silver_rule=_after_cutoff("fechaVenta"),
    silver_columns=("id_venta", "fechaVenta", "id_distribuidor"),
)

REFERIDOS_ASIGNACIONES = TableSpec(
    name="referidos_asignaciones",
    staging_schema=_schema(
        ("id_asignacion", "bigint"), ("fechaAsignacion", "string"),
        ("id_referido", "bigint"), ("id_usuarioAfiliacion", "bigint"),
        ("id_sucursal", "bigint")),
    parse={"fechaAsignacion": TS},
    silver_rule=_after_cutoff("fechaAsignacion"),
    silver_columns=("id_asignacion", "fechaAsignacion", "id_referido",
                    "id_usuarioAfiliacion"),
)

SPECS: dict[str, TableSpec] = {s.name: s for s in (
    AFILIACION_USUARIOS, DISTRIBUIDORES, DISTRIBUIDORES_PERFILES, PROSPECTOS,
    REFERIDOS_ORIGENES, REGIONES, SUCURSALES, ZONAS, VENTAS, REFERIDOS_ASIGNACIONES)}

TABLES: tuple[str, ...] = tuple(SPECS)

# The five lookup tables whose size does not grow with the business.
LOOKUP_TABLES: tuple[str, ...] = ("regiones", "zonas", "sucursales",
                                  "distribuidores_perfiles", "referidos_origenes")
