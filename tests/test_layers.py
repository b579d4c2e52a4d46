import datetime as dt

from helpers import DAY1, DAY2, extracts_from, lookups, prospect
from pyspark.sql import functions as F

from cauce.plans.gold import report_from_extracts
from cauce.plans.refine import Layers
from cauce.plans.refresh import Refresh


def _report(spark, tables):
    return report_from_extracts(spark, extracts_from(spark, tables))


def test_region_comes_through_the_zone_and_inactive_branch_gives_nulls(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1), prospect(2, id_sucursal=2)]
    rows = {r.ID: r for r in _report(spark, tables).collect()}
    assert (rows[1].SUCURSAL, rows[1].ZONA, rows[1].REGION) == ("SUC UNO", "ZONA DIEZ", "DOS")
    assert (rows[2].SUCURSAL, rows[2].ZONA, rows[2].REGION) == (None, None, None)
    assert rows[1].NOMBRE_PROSPECTO == "ANA PEREZ LOPEZ"
    assert rows[1].FECHA_CAPTURA == "2023-06-01 09:30:00.0"


def test_activation_is_first_sale_after_cutoff_any_status(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1)]
    tables["distribuidores"] = [dict(id_distribuidor=50, id_prospecto=1, estatus="activo\r",
                                     batch_time=DAY1)]
    tables["ventas"] = [
        dict(id_venta=1, fechaVenta="2023-12-01 10:00:00.0", id_distribuidor=50, estatus="PAGADA", batch_time=DAY1),
        dict(id_venta=2, fechaVenta="2024-02-01 10:00:00.0", id_distribuidor=50, estatus="CANCELADA", batch_time=DAY1),
        dict(id_venta=3, fechaVenta="2024-03-01 10:00:00.0", id_distribuidor=50, estatus="PAGADA", batch_time=DAY1),
        dict(id_venta=4, fechaVenta="2024-01-01 00:00:00.0", id_distribuidor=50, estatus="PAGADA", batch_time=DAY1)]
    row = _report(spark, tables).collect()[0]
    assert row.FECHA_ACTIVACION == dt.datetime(2024, 2, 1, 10, 0)


def test_fan_out_rows_are_kept(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1)]
    tables["referidos_asignaciones"] = [
        dict(id_asignacion=7, fechaAsignacion="2024-02-01 10:00:00.0", id_referido=1001, batch_time=DAY1),
        dict(id_asignacion=8, fechaAsignacion="2024-02-02 10:00:00.0", id_referido=1001, batch_time=DAY1)]
    tables["distribuidores"] = [
        dict(id_distribuidor=50, id_prospecto=1, estatus="activo\r", batch_time=DAY1),
        dict(id_distribuidor=51, id_prospecto=1, estatus="activo", batch_time=DAY1)]
    assert _report(spark, tables).count() == 4


def test_prospect_update_cutoff_is_text(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1, updated="2024-01-01 00:00:00.0"),
                            prospect(2, updated="2023-12-31 23:59:59.0"),
                            prospect(3, updated=None), prospect(4, status="ACTIVO ")]
    silver = Layers(spark, extracts=extracts_from(spark, tables)).silver("prospectos")
    assert [r.id_prospecto for r in silver.collect()] == [1]


def test_silver_keeps_last_passing_version(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1, day=DAY1), prospect(1, status="INACTIVO\r", day=DAY2)]
    layers = Layers(spark, extracts=extracts_from(spark, tables))
    assert layers.bronze("prospectos").collect()[0].estatus == "INACTIVO\r"
    assert layers.silver("prospectos").count() == 1


def test_refresh_over_two_runs_keeps_stale_and_missing_rows(spark, workdir):
    tables = lookups()
    tables["prospectos"] = [prospect(1, day=DAY1), prospect(2, day=DAY1),
                            prospect(1, status="INACTIVO\r", day=DAY2)]
    refresh = Refresh(spark, workdir)
    read = extracts_from(spark, tables)
    first = refresh.run(read, [DAY1], run_id=1)
    assert sorted(r.ID for r in first.collect()) == [1, 2]
    second = refresh.run(read, [DAY2], run_id=2)
    assert sorted(r.ID for r in second.collect()) == [1, 2]
    bronze = {r.id_prospecto: r.estatus for r in refresh.table("bronze", "prospectos").read().collect()}
    assert bronze == {1: "INACTIVO\r", 2: "ACTIVO\r"}
    assert refresh.table("silver", "prospectos").read().count() == 2


def test_each_refresh_equals_the_report_of_all_extracts_so_far(spark, workdir):
    """Made-up changes that reach a prospect from every table, some moving off another one."""
    day3 = DAY2 + dt.timedelta(days=1)
    tables = lookups()
    tables["prospectos"] = [prospect(i, id_sucursal=1 + i % 2) for i in range(1, 7)]
    sent = "2024-02-01 10:00:00.0"
    tables["referidos_asignaciones"] = [
        dict(id_asignacion=7, fechaAsignacion=sent, id_referido=1001, batch_time=DAY1),
        dict(id_asignacion=7, fechaAsignacion=sent, id_referido=1002, batch_time=DAY2)]
    tables["distribuidores"] = [
        dict(id_distribuidor=50, id_prospecto=3, estatus="activo", batch_time=DAY1),
        dict(id_distribuidor=51, id_prospecto=4, estatus="activo", batch_time=DAY1),
        dict(id_distribuidor=50, id_prospecto=5, estatus="activo", batch_time=day3)]
    tables["ventas"] = [
        dict(id_venta=1, fechaVenta=sent, id_distribuidor=50, batch_time=DAY1),
        dict(id_venta=1, fechaVenta=sent, id_distribuidor=51, batch_time=DAY2)]
    tables["sucursales"].append(dict(id_sucursal=2, descripcionSucursal="SUC DOS", id_zona=10,
                                     estatus="ACTIVO", batch_time=DAY2))
    tables["regiones"].append(dict(id_region=2, descripcionRegion="DOS B", batch_time=day3))
    tables["prospectos"] += [prospect(6, status="INACTIVO", day=DAY2), prospect(6, day=day3, primerNombre="EVA")]
    read = extracts_from(spark, tables)
    refresh = Refresh(spark, workdir, fresh=True)
    for run, day in enumerate((DAY1, DAY2, day3), start=1):
        got = refresh.run(read, [day], run_id=run)
        want = report_from_extracts(spark, lambda t: read(t).filter(F.col("batch_time") <= F.lit(day)))
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_only_touched_prospects_are_rebuilt(spark):
    from cauce.plans.touched import touched_prospects
    tables = lookups()
    tables["prospectos"] = [prospect(1), prospect(2, id_sucursal=2), prospect(3, id_sucursal=None)]
    silver = Layers(spark, extracts=extracts_from(spark, tables)).silver

    def brought(table):
        return silver(table).filter("id_sucursal = 1") if table == "sucursales" else silver(table).limit(0)
    assert [tuple(r) for r in touched_prospects(silver, brought).collect()] == [(1,)]
