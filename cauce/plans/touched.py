"""Which prospects' report rows a run can have changed."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from cauce.plans.specs import SPECS


def touched_prospects(before: Callable[[str], DataFrame], brought: Callable[[str], DataFrame]) -> DataFrame:
    """The distinct ids of prospects that a run's rows reach, as ``id_prospecto``.

    ``before`` gives the rows stored of a silver table before the run, and ``brought`` those
    that the run upserted onto it. A row that moved from one prospect to another touches both,
    so the rows that the run replaced count as well. ``before`` may hold older versions too:
    they can only add prospects, and rebuilding one more changes nothing. So no table has to
    be reduced to its current rows, and each is matched on the few values that changed.
    """
    def after(table: str) -> DataFrame:
        return before(table).unionByName(brought(table))

    def changed(table: str, column: str) -> DataFrame:
        key, rows = SPECS[table].key, brought(table)
        replaced = before(table).join(rows.select(key), key, "left_semi")
        return rows.select(column).unionByName(replaced.select(column))

    def reached(table: str, column: str, values: DataFrame) -> DataFrame:
        """Keys of the rows of ``table`` whose ``column`` is among ``values``."""
        return after(table).join(values, column, "left_semi").select(SPECS[table].key)

    zones = changed("zonas", "id_zona").union(reached("zonas", "id_region", changed("regiones", "id_region")))
    branches = changed("sucursales", "id_sucursal").union(reached("sucursales", "id_zona", zones))
    sellers = after("distribuidores").join(changed("ventas", "id_distribuidor"), "id_distribuidor", "left_semi")
    return reduce(DataFrame.union, [
        changed("prospectos", "id_prospecto"),
        changed("distribuidores", "id_prospecto"),
        sellers.select("id_prospecto"),
        reached("prospectos", "id_sucursal", branches),
        reached("prospectos", "id_origen", changed("referidos_origenes", "id_origen")),
        reached("prospectos", "id_perfil", changed("distribuidores_perfiles", "id_perfil")),
        reached("prospectos", "id_referido", changed("referidos_asignaciones", "id_referido")),
    ]).filter("id_prospecto IS NOT NULL").distinct()
