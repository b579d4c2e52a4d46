"""Row and column operators the layer jobs are composed of."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.functions.text import strip_line_breaks
from cauce.operators.skew import spread_join

# Largest lookup (in rows) that a join may broadcast. The count is checked before the
# hint is given; a larger lookup is joined by shuffle instead.
MAX_BROADCAST_ROWS = 500_000


# Rows per task where a step keeps all rows of its task in memory.
TASK_ROWS = 500_000


def in_small_tasks(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, with equal ``keys`` in one task and about ``TASK_ROWS`` rows in
    each. So a step that sorts or groups by them takes no more memory on a larger table. A ``df``
    that fits one such task is left as it is."""
    if rows <= TASK_ROWS:
        return df
    tasks = max(-(-rows // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s keys, renamed to its values, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def status_matches(column: str, value: str, clean: str | None = None) -> Column:
    """The status predicate of a silver rule.

    ``clean=None`` compares the raw value exactly (``"ACTIVO\\r"`` fails);
    ``clean="compare"`` deletes CR and LF for the comparison only. A NULL status gives
    NULL, which a filter drops; the predicate is left bare so Spark can push it into the
    scan where the comparison allows.
    """
    c = F.col(column)
    if clean in ("compare", "rewrite"):
        c = strip_line_breaks(c)
    return c == F.lit(value)


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows. Reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def enrich(df: DataFrame, lookup: DataFrame, on: str, columns: Iterable[str], *,
           max_broadcast_rows: int = MAX_BROADCAST_ROWS,
           lookup_rows: int | None = None, counted_in: DataFrame | None = None) -> DataFrame:
    """Left outer equi-join on one same-named column, adding ``columns`` from ``lookup``.

    The key appears once; NULL keys never match and unmatched rows keep NULL attributes.
    A lookup that is not unique on ``on`` fans rows out, one per match.

    A lookup whose row count is checked to be small is broadcast, so ``df`` is not
    shuffled. ``lookup_rows``, a known upper bound of the lookup's rows (such as the
    count recorded when it was stored), replaces the counting job.

    Otherwise both sides are shuffled on the key, with NULL keys and keys that hold many rows
    dealt over several tasks (see ``spread_join``). ``counted_in`` is a table in which keys are
    about as frequent as in ``df``, to find these without computing ``df``.
    """
    columns = list(columns)
    look = lookup.select(on, *columns).filter(F.col(on).isNotNull())
    small = (lookup_rows <= max_broadcast_rows if lookup_rows is not None
             else fits_broadcast(look, max_broadcast_rows))
    if small:
        return df.join(F.broadcast(look), on, "left").select(*df.columns, *columns)
    return spread_join(df, look, on, counted_in=counted_in)


def first_event(df: DataFrame, key: str, time: str, alias: str) -> DataFrame:
    """Earliest ``time`` per non-NULL ``key``.

    ``min`` aggregates partially before the shuffle, so a key holding a large share of
    the rows costs one row per input partition, not one task holding all of them.
    """
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(time).alias(alias)))
