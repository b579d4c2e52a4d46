"""Keyed upsert (slowly changing dimension, type 1) with schema evolution.

``MERGE INTO`` needs a table format; this is the same operation as DataFrame joins over
plain Parquet. Matched target rows take every source value, NULLs included; source rows
without a match are inserted; other target rows are kept. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.transforms import MAX_BROADCAST_ROWS, fits_broadcast

INSERTED, UPDATED, KEPT = "inserted", "updated", "kept"


def collapse_copies(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; exact copies count once.

    Two *different* rows for one key would make the upsert pick one silently, so the
    plan fails with a clear error instead. The check is part of the same aggregation
    (no extra pass, nothing collected to the driver); ``min``/``max`` aggregate
    partially, so a key with many copies does not load one task.
    Rows with a NULL key never match and are passed through unchanged.
    """
    keys = list(keys)
    others = [c for c in source.columns if c not in keys]
    present = keys_present(keys)
    if not others:
        return source.dropDuplicates(keys)
    row = F.struct(*others)
    grouped = (source.filter(present).groupBy(*keys)
               .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    key_text = F.concat_ws(", ", *[F.col(k).cast("string") for k in keys])
    checked = grouped.filter(
        F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.lit(True)).otherwise(
            F.raise_error(F.concat(
                F.lit("ambiguous upsert: different source rows share the key ("),
                key_text, F.lit(")")))))
    collapsed = checked.select(*keys, "_lo.*")
    return collapsed.unionByName(source.filter(~present).select(*keys, *others))


def keys_present(keys: Sequence[str]) -> Column:
    """True when no key column is NULL (a NULL key never matches)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str], *,
           change_column: str | None = None, evolve: bool = True,
           max_broadcast_rows: int = MAX_BROADCAST_ROWS,
           source_is_unique: bool = False, order_column: str | None = None) -> DataFrame:
    """Merge ``source`` onto ``target`` by ``keys``.

    * A key in both takes every source value, NULLs included (never ``coalesce``).
    * A source-only key is inserted; a target-only key keeps its values.
    * With ``evolve``, source-only columns are added (NULL on kept rows) and target-only
      columns are kept on update and NULL on insert. Without it the source must carry
      exactly the target's columns.
    * NULL keys never match, so such a row is inserted again on every run.
    * ``change_column`` adds ``inserted`` / ``updated`` / ``kept`` per row.
    * With ``order_column`` (a column of both sides, such as the extract time), a source
      row replaces a matched row only when it is not older, so extracts applied out of
      order still leave each key's newest version; an older source row counts as kept.

    Plan: a small source (its row count is checked) is broadcast as a key set, so the
    large target is only scanned and filtered map-side, never shuffled. A large source
    is merged with one full outer join, shuffling both sides once on the key.
    """
    keys = list(keys)
    src = source if source_is_unique else collapse_copies(source, keys)
    if target is None:
        out = src
        if change_column:
            out = out.withColumn(change_column, F.lit(INSERTED))
        return out

    t_cols = list(target.columns)
    s_cols = list(src.columns)
    if not evolve and set(t_cols) != set(s_cols):
        raise ValueError(f"upsert without schema evolution needs equal columns: "
                         f"{sorted(t_cols)} vs {sorted(s_cols)}")
    out_cols = t_cols + [c for c in s_cols if c not in t_cols]
    t_only = [c for c in t_cols if c not in s_cols]
    s_types = dict(src.dtypes)
    t_types = dict(target.dtypes)

    if fits_broadcast(src, max_broadcast_rows):
        return _upsert_small_source(target, src, keys, out_cols, t_cols, s_types,
                                    t_types, change_column, order_column)
    return _upsert_full_join(target, src, keys, out_cols, t_cols, s_cols, change_column,
                             order_column)


def _source_wins(in_s: Column, in_t: Column, s_order: Column | None,
                 t_order: Column | None) -> Column:
    if s_order is None:
        return in_s
    return in_s & (~in_t | t_order.isNull() | (s_order >= t_order))


def _upsert_small_source(target, src, keys, out_cols, t_cols, s_types, t_types,
                         change_column, order_column):
    src_keys = F.broadcast(src.select(*keys).filter(keys_present(keys)))
    kept = target.join(src_keys, keys, "left_anti")
    kept = kept.withColumns({c: F.lit(None).cast(s_types[c])
                             for c in out_cols if c not in kept.columns})
    if change_column:
        kept = kept.withColumn(change_column, F.lit(KEPT))
    # Target rows the source touches: at most one per source key, found by a broadcast
    # semi-join, so only these few rows meet the source.
    hit = target.join(src_keys, keys, "left_semi")
    s = src.select(*[F.col(c).alias("_s_" + c) for c in src.columns]).withColumn(
        "_in_s", F.lit(True))
    t = hit.select(*[F.col(c).alias("_t_" + c) for c in t_cols]).withColumn(
        "_in_t", F.lit(True))
    cond = None
    for k in keys:
        e = F.col("_s_" + k) == F.col("_t_" + k)
        cond = e if cond is None else cond & e
    touched = s.join(t, cond, "left")
    cols = out_cols + ([change_column] if change_column else [])
    touched = touched.select(*_merged_columns(out_cols, t_cols, list(src.columns),
                                              change_column, order_column))
    return kept.select(*cols).unionByName(touched.select(*cols))


def _merged_columns(out_cols, t_cols, s_cols, change_column, order_column):
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    s_order = F.col("_s_" + order_column) if order_column else None
    t_order = F.col("_t_" + order_column) if order_column else None
    wins = _source_wins(in_s, in_t, s_order, t_order)
    exprs = []
    for c in out_cols:
        if c in s_cols and c in t_cols:
            e = F.when(wins, F.col("_s_" + c)).otherwise(F.col("_t_" + c))
        elif c in s_cols:
            e = F.when(wins, F.col("_s_" + c))
        else:
            e = F.col("_t_" + c)
        exprs.append(e.alias(c))
    if change_column:
        exprs.append(F.when(wins & in_t, F.lit(UPDATED))
                     .when(wins, F.lit(INSERTED)).otherwise(F.lit(KEPT)).alias(change_column))
    return exprs


def _upsert_full_join(target, src, keys, out_cols, t_cols, s_cols, change_column,
                      order_column):
    t = target.select(*[F.col(c).alias("_t_" + c) for c in t_cols])
    s = src.select(*[F.col(c).alias("_s_" + c) for c in s_cols])
    cond = None
    for k in keys:
        c = F.col("_t_" + k) == F.col("_s_" + k)
        cond = c if cond is None else cond & c
    joined = t.withColumn("_in_t", F.lit(True)).join(
        s.withColumn("_in_s", F.lit(True)), cond, "full")
    return joined.select(*_merged_columns(out_cols, t_cols, s_cols, change_column,
                                          order_column))


def replace_groups(target: DataFrame | None, source: DataFrame, keys: Sequence[str], *,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Replace every target row whose key occurs in ``source`` by all source rows of that
    key; other target rows stay.

    For tables whose key repeats by design (the report's fan-out rows), a row-by-row
    merge is ambiguous; replacing the key's whole group is not. The source's key set is
    broadcast when its checked size allows, so the target is filtered without a shuffle.
    """
    keys = list(keys)
    if target is None:
        return source
    src_keys = source.select(*keys).filter(keys_present(keys)).distinct()
    if fits_broadcast(src_keys, max_broadcast_rows):
        src_keys = F.broadcast(src_keys)
    kept = target.join(src_keys, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=True)
