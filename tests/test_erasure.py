"""Erasing prospects from everything stored. All people, ids and values are made up."""

import datetime as dt
import os
from collections import Counter

from cauce.plans.erasure import due_prospects, erase_inactive_prospects, erase_prospects
from cauce.plans.layer_jobs import layer_table, stored_layers
from cauce.plans.refine import Layers
from cauce.plans.specs import PROSPECTOS
from cauce.session import shared_root
from cauce.sources.changes import ChangeTable, GroupTable
from cauce.sources.layers import LayerStore
from cauce.sources.staging import read_logged
from helpers import DAY1, DAY2, extracts_from, prospect


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_long_inactive_prospects_without_distributor_are_due(spark, workdir):
    later = DAY2 + dt.timedelta(days=30)
    tables = {"prospectos": [
        prospect(1), prospect(1, status="INAC\nTIVO\r", day=DAY2), prospect(1, status="INACTIVO", day=DAY1),
        prospect(2, status="INACTIVO"), prospect(2, status="INACTIVO"),
        prospect(3, status="INACTIVO"), prospect(3, day=DAY2),            # active again
        prospect(4, status="INACTIVO"), prospect(5, status="inactivo"),   # a distributor; another status
        prospect(6, status="INACTIVO", day=DAY2 + dt.timedelta(seconds=1)), prospect(7, status=None), prospect(8, day=later)],
        "distribuidores": [dict(id_distribuidor=50, id_prospecto=4, batch_time=DAY1),
                           dict(id_distribuidor=50, id_prospecto=9, batch_time=DAY2)]}
    store, _ = stored_layers(Layers(spark, extracts=extracts_from(spark, tables)), workdir, ("prospectos", "distribuidores"))
    due = due_prospects(layer_table(store, "bronze", "prospectos"), layer_table(store, "bronze", "distribuidores"))
    assert sorted(map(tuple, due.collect())) == [(1, 3), (2, 2)]


def test_no_version_or_fold_holds_erased_rows(spark, workdir):
    schema = "k long, v string"

    def rows(*values):
        return spark.createDataFrame(list(values), schema)

    for kind, name in ((ChangeTable, "single"), (GroupTable, "group")):
        table = kind(LayerStore(spark, workdir, fresh=True), "bronze", name, ["k"], rows((1, "a")).schema)
        for run, brought in ((10, [(1, "a"), (2, "a")]), (20, [(1, "b")]), (30, [(1, "c"), (3, "c"), (None, "x")]), (40, [(4, "d")])):
            table.upsert(rows(*brought), run)
        table.expire(20)
        want = {v: Counter({r: n for r, n in _rows(table.read(v + 1)).items() if r[0] != 1}) for v in table.versions()}
        for _ in range(2):  # the second time changes nothing
            table.erase(rows((1, "")).select("k"))
            assert {v: _rows(table.read(v + 1)) for v in table.versions()} == want
            assert spark.read.option("recursiveFileLookup", True).parquet(f"{workdir}/bronze/{name}").filter("k = 1").isEmpty()


def test_erased_prospects_leave_staging_too(spark, workdir):
    tables = {"prospectos": [prospect(1, day=DAY1), prospect(1, day=DAY2), prospect(2, day=DAY2), prospect(2, day=DAY2)]}
    layers = Layers(spark, extracts=extracts_from(spark, tables))
    store, silver = stored_layers(layers, workdir, ("prospectos",))
    ids = spark.createDataFrame([(1,)], "id_prospecto long")
    report = GroupTable(store, "gold", "r", ["ID"], spark.createDataFrame([], "ID long, N string").schema)
    report.upsert(spark.createDataFrame([(1, "x"), (2, "y"), (2, "y")], "ID long, N string"), 1)
    for _ in range(2):
        erase_prospects(ids, f"{workdir}/staging", [layer_table(store, "bronze", "prospectos"), silver["prospectos"]], report)
        staged = read_logged(spark, f"{workdir}/staging", "prospectos", PROSPECTOS.staging_schema)
        assert [(r.id_prospecto, r.primerNombre) for r in staged.collect()] == [(2, "ANA")] * 2
        assert _rows(report.read()) == {(2, "y"): 2}
        assert [r.id_prospecto for r in silver["prospectos"].read().collect()] == [2]


def test_no_stored_file_of_the_job_holds_an_erased_prospect(spark, small):
    root = f"{shared_root(spark)}/cauce"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    due = {r.id_prospecto: r for r in erase_inactive_prospects(spark, small).collect()}
    assert due and any(r.report_rows for r in due.values())
    raw = spark.read.parquet(f"{small}/prospectos.parquet").groupBy("id_prospecto").count()
    assert all(due[r.id_prospecto].staged_rows == r["count"] for r in raw.collect() if r.id_prospecto in due)
    new = set(os.listdir(root)) - before
    deployment = next(f for f in new if f.startswith("erasure"))
    places = [f"{deployment}/layers/{t}" for t in ("bronze/prospectos", "silver/prospectos", "gold")]
    for place in places + [f for f in new if f.startswith("kept-rows")]:
        rows = spark.read.option("recursiveFileLookup", True).parquet(f"{root}/{place}")
        key = "ID" if "ID" in rows.columns else "id_prospecto"
        assert rows.count() and rows.filter(rows[key].isin(*due)).isEmpty(), place
