"""Sales jobs on hand-made rows; all values are made up."""

import datetime as dt

from helpers import extracts_from

from cauce.operators import transforms
from cauce.plans.audits import orphan_counts
from cauce.plans.refine import Layers
from cauce.plans.report import user_workload
from cauce.plans.sales import monthly_branch_sales, monthly_distributor_sales, sales_variety, validate_sales

DAY = dt.datetime(2024, 2, 3)
SALES = "id_venta long, id_distribuidor long, fechaVenta timestamp, cantidad int, precioProducto string"


def test_large_prices_count_and_line_breaks_do_not_pass(spark):
    df = spark.createDataFrame([(1, 7, DAY, 1, "12345678901.00"), (2, 7, DAY, 1, "10.00"),
                                (3, 7, DAY, 1, "12.50\r"), (4, 7, DAY, 1, "12.50\n"), (5, 7, DAY, 2, "5")], SALES)
    assert str(monthly_distributor_sales(df).first()["revenue"]) == "12345678921.00"
    got = {r.id_venta: (r.reason, r.precio and str(r.precio)) for r in validate_sales(df).collect()}
    bad = ("bad_price", None)
    assert got == {1: bad, 2: (None, "10.00"), 3: bad, 4: bad, 5: (None, "5.00")}


def test_sales_without_an_active_branch_fall_in_the_null_branch(spark):
    sales = spark.createDataFrame([(i, d, DAY, 1, "1") for i, d in enumerate([1, 1, 2, 3])], SALES)
    owners = spark.createDataFrame([(1, 10), (2, 20)], "id_distribuidor long, id_prospecto long")
    prospects = spark.createDataFrame([(10, 5), (20, 6)], "id_prospecto long, id_sucursal long")
    branches = spark.createDataFrame([(5, "Uno")], "id_sucursal long, descripcionSucursal string")
    got = {tuple(r) for r in monthly_branch_sales(sales, owners, prospects, branches).collect()}
    assert got == {("2024-02", 5, "Uno", 2, 1), ("2024-02", None, None, 2, 2)}


def test_workload_counts_each_prospect_of_a_referral_once(spark):
    assigned = spark.createDataFrame([(1, 100), (1, 100), (1, 200), (2, 100), (None, 300)],
                                     "id_usuarioAfiliacion long, id_referido long")
    users = spark.createDataFrame([(1, "A"), (2, "B")], "id_usuarioAfiliacion long, nombreUsuario string")
    prospects = spark.createDataFrame([(1, 100), (2, 100), (3, 200), (4, None)], "id_prospecto long, id_referido long")
    got = {tuple(r) for r in user_workload(assigned, users, prospects).collect()}
    assert got == {(1, "A", 3, 3), (2, "B", 1, 2), (None, None, 1, 0)}


def test_tasks_that_count_values_stay_small_on_larger_tables(spark, monkeypatch):
    """Each holds a bounded number of sales. The sizes of the shuffles are fixed then."""
    sales = [dict(id_venta=i % 90, id_distribuidor=[None, 7, 7, 8][i % 4], id_producto=[None, 1, 2][i % 3],
                  id_cliente=[None, i % 9][i % 2], batch_time=DAY + dt.timedelta(days=i // 90)) for i in range(130)]
    layers = Layers(spark, extracts=extracts_from(spark, {
        "ventas": sales, "distribuidores": [dict(id_distribuidor=7, batch_time=DAY)]}))
    newest = {s["id_venta"]: s for s in sales}.values()
    want = set()
    for d in (7, 8):
        own = [s for s in newest if s["id_distribuidor"] == d]
        want.add((d, len(own), *[len({s[c] for s in own} - {None}) for c in ("id_producto", "id_cliente")]))
    monkeypatch.setattr(transforms, "TASK_ROWS", 2)
    variety, orphans = sales_variety(layers), orphan_counts(layers)
    for df in (variety, orphans):
        assert "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in variety.collect()} == want
    found = {(r.child_table, r.child_column): tuple(r)[3:] for r in orphans.collect()}
    own = [s["id_distribuidor"] for s in newest if s["id_distribuidor"]]
    assert found["ventas", "id_distribuidor"] == (len(own), own.count(8), 1)
