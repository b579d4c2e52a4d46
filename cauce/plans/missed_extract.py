"""Load an extract that the daily run missed, after later ones were loaded."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.compare import digests
from cauce.operators.transforms import fits_broadcast
from cauce.plans.gold import GOLD_INPUTS, GOLD_KEY, GOLD_TABLE, report_rows, report_table
from cauce.plans.layer_jobs import layer_table, run_concurrently
from cauce.plans.refine import current, to_bronze, to_silver
from cauce.plans.specs import SPECS, TABLES
from cauce.plans.touched import touched_prospects
from cauce.session import stored
from cauce.sources.changes import ChangeTable
from cauce.sources.extracts import BATCH
from cauce.sources.layers import LayerStore


def load_missed(store: LayerStore, extracts: Callable[[str], DataFrame], batch_time: dt.datetime) -> DataFrame:
    """Bring the extract of ``batch_time`` to every bronze and silver table of ``store`` and to the
    report, which then are as if it had been loaded in its turn.

    Its runs are numbered by its own time, so rows of later extracts stay current. Only prospects
    that its effective rows reach are rebuilt in the report, and of these only those whose rows
    differ are stored. Returns one row per table and key that changed: layer, table_name,
    key_value, change. An extract that is loaded again, or that does not exist, changes nothing.
    """
    run = int(batch_time.replace(microsecond=0).timestamp()) * 1_000_000 + batch_time.microsecond

    def load(layer: str, table: str) -> DataFrame:
        spec = SPECS[table]
        rows = to_bronze(extracts(table).filter(F.col(BATCH) == F.lit(batch_time)), spec)
        rows = to_silver(rows, spec) if layer == "silver" else rows
        return layer_table(store, layer, table).fill_in(current(rows, spec), run)

    places = [(layer, table) for layer in ("bronze", "silver") for table in TABLES]
    changed = dict(zip(places, run_concurrently([lambda p=p: load(*p) for p in places])))
    silver = {t: layer_table(store, "silver", t) for t in GOLD_INPUTS}
    listed = [_listed(rows, layer, table, SPECS[table].key) for (layer, table), rows in changed.items()]
    report = _rebuilt(store, silver, lambda t: changed["silver", t].drop("change"), run)
    return reduce(DataFrame.union, [*listed, _listed(report, "gold", GOLD_TABLE.lower(), GOLD_KEY)])


def _listed(changed: DataFrame, layer: str, table: str, key: str) -> DataFrame:
    return changed.select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"),
                          F.col(key).cast("bigint").alias("key_value"), "change")


def _among(rows: DataFrame, values: DataFrame) -> DataFrame:
    """The rows whose value is one of ``values``, a table of one column."""
    return rows.join(F.broadcast(values) if fits_broadcast(values) else values, values.columns, "left_semi")


def _rebuilt(store: LayerStore, silver: dict[str, ChangeTable], brought: Callable[[str], DataFrame],
             run: int) -> DataFrame:
    """Store the report rows of the prospects that ``brought`` reaches, where they differ from the
    stored ones. Returns their (ID, change)."""
    touched = stored(touched_prospects(lambda t: silver[t].stored_rows(), brought), "touched-prospects")
    # Only what these prospects need: of the distributors theirs, and of the sales those of these.
    prospects = stored(silver["prospectos"].read_keys(touched), "rebuilt-prospects")
    sellers = stored(_among(silver["distribuidores"].read(), touched), "rebuilt-distributors")
    sales = _among(silver["ventas"].read(), sellers.select("id_distribuidor"))
    needed = {"prospectos": prospects, "distribuidores": sellers, "ventas": sales}
    bounds = {"distribuidores": sellers.count()}
    now = stored(report_rows(lambda t: needed[t] if t in needed else silver[t].read(),
                             lambda t: bounds[t] if t in bounds else silver[t].most_rows()), "rebuilt-report")
    gold = report_table(store, now.schema)
    before = gold.read_keys(touched.withColumnRenamed("id_prospecto", GOLD_KEY))
    old, new = (digests(df.select(*now.columns), [GOLD_KEY]).select(GOLD_KEY, F.struct("rows", "digest").alias(name))
                for df, name in ((before, "old"), (now, "new")))
    change = F.when(F.col("old").isNull(), "inserted").otherwise("updated").alias("change")
    changes = stored(new.join(old, GOLD_KEY, "left").filter(~F.col("new").eqNullSafe(F.col("old")))
                     .select(GOLD_KEY, change), "report-changes")
    if not changes.isEmpty():
        # The newest run of an ID holds its rows, so this one comes after all others.
        gold.upsert(now.join(changes, GOLD_KEY, "left_semi"), max(run, *gold.versions()) + 1)
    return changes
