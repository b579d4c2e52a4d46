"""Jobs over a folder of made-up tables, small enough that every result row is written out."""

import datetime as dt

import pytest

from cauce.plans import audits, blank_cells, report, sales_analysis
from cauce.plans.specs import TABLES
from helpers import DAY1, DAY2, lookups, prospect, staged

FEB = dt.datetime(2024, 2, 5, 15, 0)


@pytest.fixture(scope="module")
def folder(spark):
    from cauce.session import new_work_dir
    root = new_work_dir(spark, "made-up-tables")
    tables = lookups()
    tables["prospectos"] = [
        prospect(1, curpProspecto=" abc123 "), prospect(2, id_sucursal=2, id_origen=None),
        prospect(3, id_sucursal=99, id_perfil=7, curpProspecto="ABC123", created_at="N/D"),
        prospect(4, curpProspecto=""), prospect(4, status="INACTIVO", curpProspecto="", day=DAY2)]
    tables["distribuidores"] = [dict(id_distribuidor=50, id_prospecto=1, estatus="activo", batch_time=DAY1),
                                dict(id_distribuidor=51, id_prospecto=2, estatus="activo", batch_time=DAY1)]
    tables["referidos_asignaciones"] = [
        dict(id_asignacion=i, fechaAsignacion=f"{day} 10:00:00.0", id_referido=referral, id_usuarioAfiliacion=user,
             batch_time=DAY1)
        for i, day, referral, user in ((7, "2024-01-05", 1001, 5), (8, "2024-01-10", 1001, 6), (9, "2024-03-01", 1002, 7))]

    def sale(i, time, product, quantity, seller, client, status, sent):
        return dict(id_venta=i, created_at=time, fechaVenta=time, id_producto=product, cantidad=quantity,
                    id_distribuidor=seller, id_cliente=client, estatus=status, batch_time=sent)
    first = (1, "2024-01-09 10:00:00.0", 100, 2, 50, 900)
    tables["ventas"] = [
        sale(*first, "PAGADA", DAY1), sale(*first, "CANCELADA", FEB),
        sale(2, "2024-01-10 16:00:00.0", 101, None, 50, 900, "PAGADA", FEB),
        sale(3, "2024-02-01 10:00:00.0", 100, 1, 51, 901, "pagada", FEB),
        sale(4, "N/D", 102, 3, None, 901, None, DAY2)]
    for table in TABLES:
        staged(spark, table, tables.get(table, [])).write.parquet(f"{root}/{table}.parquet")
    return root


EXPECTED = {
    sales_analysis.sales_as_of_month_close: [
        ("2024-01", "2024-01", "PAGADA", 1, 2), ("2024-01", None, None, 1, 3), ("2024-02", "2024-01", "CANCELADA", 1, 2),
        ("2024-02", "2024-01", "PAGADA", 1, 0), ("2024-02", "2024-02", "PAGADA", 1, 1), ("2024-02", None, None, 1, 3)],
    sales_analysis.distributor_monthly_retention: [("2024-01", 1, 0, 0, 0), ("2024-02", 1, 0, 0, 1)],
    sales_analysis.sale_recruiter_attribution: [(1, 7, 5), (2, 8, 6), (3, None, None), (4, None, None)],
    sales_analysis.products_bought_together: [(100, 101, 1, 1.0), (100, 102, 1, 1.0)],
    blank_cells.report_blank_causes: [
        ("ORIGEN", None, "no_id", 1), ("PERFIL", 7, "unknown_id", 1), ("REGION", None, "no_id", 2),
        ("SUCURSAL", 2, "filtered", 1), ("SUCURSAL", 99, "unknown_id", 1), ("ZONA", None, "no_id", 2)],
    audits.late_arriving_sales: [(2, dt.datetime(2024, 1, 10, 16), DAY2, FEB, 25)],
    audits.region_mismatch_branches: [(1, 1, 2, "DOS")],
    audits.stale_silver_prospects: [(4, "INACTIVO", "2024-02-01 10:00:00.0")],
    audits.duplicate_prospect_identities: [("ABC123", 2, [1, 3])],
    audits.status_value_profile: [
        ("distribuidores", "activo", 2, True), ("distribuidores_perfiles", "ACTIVO", 1, True),
        ("prospectos", "ACTIVO\r", 3, True), ("prospectos", "INACTIVO", 1, False),
        ("referidos_origenes", "ACTIVO", 1, True), ("regiones", "ACTIVO\r", 1, None), ("regiones", "INACTIVO\r", 1, None),
        ("sucursales", "ACTIVO\r", 1, True), ("sucursales", "INACTIVO\r", 1, False), ("ventas", "CANCELADA", 1, None),
        ("ventas", "PAGADA", 1, None), ("ventas", "pagada", 1, None), ("ventas", None, 1, None), ("zonas", "ACTIVO\r", 1, True)],
    report.branch_prospect_counts: [("SUC UNO", "ZONA DIEZ", "DOS", 2, 1), (None, None, None, 2, 1)],
    report.cohort_activation: [("2023-06", "2024-01", 1), ("2023-06", "2024-02", 1), ("2023-06", None, 1), (None, None, 1)],
    report.origin_profile_matrix: [
        ("both", "RED", "DIRECTA", 2), ("both", "RED", None, 1), ("both", None, "DIRECTA", 1), ("origen", "RED", None, 3),
        ("origen", None, None, 1), ("perfil", None, "DIRECTA", 3), ("perfil", None, None, 1), ("total", None, None, 4)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_result_rows(spark, folder, job):
    assert sorted(map(tuple, job(spark, folder).collect()), key=repr) == sorted(EXPECTED[job], key=repr)
