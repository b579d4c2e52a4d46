"""Small staged tables built in the tests. All names, ids and values are made up."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from cauce.plans.specs import SPECS, TABLES

DAY1 = dt.datetime(2024, 1, 10, 15, 0)
DAY2 = dt.datetime(2024, 1, 11, 15, 0)


def staged(spark, table, rows):
    """``rows`` are dicts of staging columns plus ``batch_time``; absent columns are NULL."""
    schema = SPECS[table].staging_schema
    full = StructType(schema.fields + [StructField("batch_time", TimestampType(), True)])
    data = [tuple(r.get(f.name) for f in full.fields) for r in rows]
    return spark.createDataFrame(data, full)


def extracts_from(spark, tables):
    """An ``extracts(table)`` callable over in-memory tables; unlisted tables are empty."""
    def read(table):
        return staged(spark, table, tables.get(table, []))
    return read


def lookups(day=DAY1):
    """Branch 1 in zone 10 (region 2), whose own region says 1; zone 10; regions 1 and 2."""
    return {
        "sucursales": [dict(id_sucursal=1, descripcionSucursal="SUC UNO", id_zona=10,
                            id_region=1, estatus="ACTIVO\r", batch_time=day),
                       dict(id_sucursal=2, descripcionSucursal="SUC DOS", id_zona=10,
                            id_region=2, estatus="INACTIVO\r", batch_time=day)],
        "zonas": [dict(id_zona=10, descripcionZona="ZONA DIEZ", id_region=2,
                       estatus="ACTIVO\r", batch_time=day)],
        "regiones": [dict(id_region=1, descripcionRegion="UNO", estatus="ACTIVO\r", batch_time=day),
                     dict(id_region=2, descripcionRegion="DOS", estatus="INACTIVO\r", batch_time=day)],
        "referidos_origenes": [dict(id_origen=1, descripcionOrigen="RED", estatus="ACTIVO",
                                    batch_time=day)],
        "distribuidores_perfiles": [dict(id_perfil=1, descripcionPerfil="DIRECTA", estatus="ACTIVO",
                                         batch_time=day)],
    }


def prospect(pid, status="ACTIVO\r", updated="2024-02-01 10:00:00.0", day=DAY1, **kw):
    row = dict(id_prospecto=pid, created_at="2023-06-01 09:30:00.0", updated_at=updated,
               id_origen=1, id_referido=pid + 1000, primerNombre="ANA", segundoNombre=None,
               primerApellido="PEREZ", segundoApellido="LOPEZ", id_perfil=1, id_sucursal=1,
               estatus=status, batch_time=day)
    row.update(kw)
    return row


__all__ = ["DAY1", "DAY2", "F", "TABLES", "extracts_from", "lookups", "prospect", "staged"]
