"""Approximate and graph jobs over real staged tables, against exact brute force."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cauce.functions.contact import normalise_curp, normalise_email, normalise_phone
from cauce.plans import prospects, sales
from cauce.plans.refine import Layers


@pytest.fixture(scope="module")
def medium(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_clients_within_five_percent(spark, medium):
    got = {r.sale_month: r.approx_clients
           for r in sales.approx_distinct_clients_by_month(spark, medium).collect()}
    bronze = Layers(spark, medium).bronze("ventas").filter(F.col("fechaVenta").isNotNull())
    exact = {r[0]: r[1] for r in bronze.groupBy(F.date_format("fechaVenta", "yyyy-MM"))
             .agg(F.countDistinct("id_cliente")).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_have_ranks_within_one_percent(spark, medium):
    got = {r.sale_month: r for r in sales.approx_sale_quantity_quantiles(spark, medium).collect()}
    bronze = (Layers(spark, medium).bronze("ventas")
              .filter(F.col("fechaVenta").isNotNull() & F.col("cantidad").isNotNull())
              .select(F.date_format("fechaVenta", "yyyy-MM").alias("m"), "cantidad").toPandas())
    for month, group in bronze.groupby("m"):
        values = sorted(group["cantidad"])
        n = len(values)
        row = got[month]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_heavy_products_bounds(spark, medium):
    got = {r.id_producto: r.est_sales for r in sales.approx_top_products(spark, medium).collect()}
    current = Layers(spark, medium).bronze("ventas").filter(F.col("id_producto").isNotNull())
    counts = {r[0]: r[1] for r in current.groupBy("id_producto").count().collect()}
    n = sum(counts.values())
    for product, c in counts.items():
        if c >= 0.01 * n:
            assert product in got
        if c < 0.009 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - counts[product]) <= 0.01 * counts[product]


def test_identity_clusters_match_union_find(spark, medium):
    got = {r.id_prospecto: (r.cluster_id, r.cluster_size)
           for r in prospects.prospect_identity_clusters(spark, medium).collect()}
    cur = Layers(spark, medium).bronze("prospectos").select(
        "id_prospecto", normalise_curp("curpProspecto").alias("c"),
        normalise_phone("telefono").alias("p"), normalise_email("correo").alias("e")).collect()
    holders = defaultdict(set)
    for r in cur:
        if r.c:
            holders["c" + r.c].add(r.id_prospecto)
        if r.p and len(r.p) == 10 and r.p.isdigit():
            holders["p" + r.p].add(r.id_prospecto)
        if r.e and "@" in r.e:
            holders["e" + r.e].add(r.id_prospecto)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for ids in holders.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in members.values() if len(m) > 1 for x in m}
    assert got == want
