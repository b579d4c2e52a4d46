"""Drift and sources of report rows, on made-up tables."""

import datetime as dt

from pyspark.sql import functions as F

from cauce.plans.report_audits import drift, report_rebuild_drift, row_sources
from cauce.plans.refine import Layers
from helpers import DAY1, DAY2, extracts_from, lookups, prospect

SENT = "2024-02-01 10:00:00.0"


def test_drift_names_columns_whose_values_differ(spark):
    columns = ["NOMBRE_PROSPECTO", "ORIGEN", "PERFIL", "SUCURSAL", "ZONA", "REGION", "FECHA_ASIGNACION",
               "FECHA_CAPTURA", "FECHA_ACTIVACION"]

    def report(*rows):
        return spark.createDataFrame([(r[0], *[r[1].get(c) for c in columns]) for r in rows],
                                     "ID long, " + ", ".join(f"{c} string" for c in columns))
    before = report((1, {"ORIGEN": "x"}), (2, {"ZONA": "a"}), (3, {}), (3, {}), (4, {"ZONA": "a"}), (4, {"ZONA": "b"}))
    after = report((1, {"ORIGEN": "x"}), (2, {"REGION": "a"}), (3, {}), (4, {"ZONA": "b"}), (4, {"ZONA": "a"}))
    assert sorted(map(tuple, drift(before, after).collect())) == [(2, "changed", 1, 1, ["ZONA", "REGION"]), (3, "changed", 2, 1, [])]
    assert [tuple(r) for r in drift(before, after.filter("ID <> 1")).filter("ID = 1").collect()] == [(1, "gone", 1, 0, None)]


def test_gone_ids_are_the_stale_prospects(spark, small):
    from cauce.plans.audits import stale_silver_prospects
    gone = {r.ID for r in report_rebuild_drift(spark, small).filter("drift = 'gone'").collect()}
    assert gone and gone == {r.id_prospecto for r in stale_silver_prospects(spark, small).collect()}


def test_sources_name_matched_rows_only(spark):
    tables = lookups()
    tables["prospectos"] = [prospect(1), prospect(2, id_sucursal=2, id_origen=99, day=DAY2), prospect(3, id_perfil=None)]
    tables["referidos_asignaciones"] = [dict(id_asignacion=k, fechaAsignacion=SENT, id_referido=1001, batch_time=DAY1)
                                        for k in (7, 8)]
    tables["distribuidores"] = [dict(id_distribuidor=50, id_prospecto=3, estatus="activo", batch_time=DAY1)]
    tables["ventas"] = [dict(id_venta=k, fechaVenta=SENT, id_distribuidor=50, batch_time=day)
                        for k, day in ((12, DAY1), (11, DAY2), (13, DAY2 + dt.timedelta(days=9)))]
    got = row_sources(Layers(spark, extracts=extracts_from(spark, tables)))
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, 10, 2, 1, 1, 7, None, None, DAY1), (1, 1, 10, 2, 1, 1, 8, None, None, DAY1),
        (2, None, None, None, None, 1, None, None, None, DAY2), (3, 1, 10, 2, 1, None, None, 50, 11, DAY2)]


def test_one_source_row_per_report_row(spark, small):
    layers = Layers(spark, small)
    sources, report = row_sources(layers), layers.gold
    per_id = sources.groupBy("ID").agg(F.count(F.lit(1)).alias("n"), F.count("id_venta").alias("active"))
    want = report.groupBy("ID").agg(F.count(F.lit(1)).alias("n"), F.count("FECHA_ACTIVACION").alias("active"))
    assert sorted(map(tuple, per_id.collect())) == sorted(map(tuple, want.collect()))
