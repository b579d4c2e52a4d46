"""Extracts loaded one by one, on made-up sales."""

import datetime as dt

from helpers import DAY1, DAY2, extracts_from

from cauce.plans.refine import Layers
from cauce.plans.sales_upserts import load_extracts
from cauce.sources.changes import ChangeTable
from cauce.sources.layers import LayerStore


def test_each_extract_counts_its_keys_and_the_table(spark, workdir):
    day3 = DAY2 + dt.timedelta(days=1)
    rows = [dict(id_venta=i, estatus="A", batch_time=DAY1) for i in range(6)]
    rows += [dict(id_venta=1, estatus="B", batch_time=DAY2)] * 2
    rows += [dict(id_venta=1, estatus="C", batch_time=day3), dict(id_venta=9, estatus="C", batch_time=day3)]
    versions = Layers(spark, extracts=extracts_from(spark, {"ventas": rows})).versions("ventas")
    table = ChangeTable(LayerStore(spark, workdir, fresh=True), "bronze", "ventas", ["id_venta"],
                        versions.drop("batch_time").schema)
    got = sorted(tuple(r) for r in load_extracts(versions, table).collect())
    assert got == [(DAY1, 6, 6, 6), (DAY2, 1, 6, 1), (day3, 2, 7, 2)]
    status = {r.id_venta: r.estatus for r in table.read().collect()}
    assert status == {0: "A", 1: "C", 2: "A", 3: "A", 4: "A", 5: "A", 9: "C"}
