"""Equi-joins in which no key fills a task.

A shuffle join sends all rows of a key to one task, so a key with a fifth of the rows keeps
one executor busy while the others wait. Here such keys are found first, from counts that
are aggregated before they are shuffled. Their rows are then dealt over several slices, and
the other side's rows of these keys, and only these, are copied into each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.session import stored

#: Rows of one key that may go to one task.
SLICE_ROWS = 500_000

_KEY, _SLICE, _SLICES = "_key", "_slice", "_slices"


def heavy_keys(df: DataFrame, on: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(``on``, ``_slices``) for each non-NULL key with more than ``slice_rows`` rows. There is
    at most one such key per ``slice_rows`` rows of ``df``."""
    counts = df.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_rows"))
    return heavy_from(counts, on, "_rows", slice_rows)


def heavy_from(counts: DataFrame, on: str, rows: str, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``heavy_keys`` from counts that are known already. A key that stands in several rows of
    ``counts`` gets the slices of its largest."""
    return (counts.filter(F.col(rows) > slice_rows).groupBy(on)
            .agg(F.max(F.ceil(F.col(rows) / slice_rows)).cast("int").alias(_SLICES)))


def _dealt(columns: list[str], slices: Column) -> Column:
    """A slice number taken from the row itself, so a task that runs again deals alike."""
    return F.pmod(F.xxhash64(*columns), slices).cast("int")


def spread_join(df: DataFrame, other: DataFrame, on: str, how: str = "left",
                slice_rows: int = SLICE_ROWS, *, where: Column | None = None,
                counted_in: DataFrame | None = None, heavy: DataFrame | None = None) -> DataFrame:
    """``df`` joined to ``other`` on the column ``on`` of both, ``how`` being left or inner.
    ``where`` is a further condition on columns of either side.

    A key with more than ``slice_rows`` rows in ``df`` is dealt over as many tasks as it needs.
    These keys are ``heavy`` (see ``heavy_from``), or counted in ``counted_in``, or in ``df``, which
    is then computed twice. ``on`` holds
    whole numbers or text. Rows are dealt by a hash of all their columns, so exact copies of one
    row stay together; give rows that repeat a number of their own. NULL keys match nothing, and
    are dealt over all shuffle partitions. Other columns of the two sides must not share names.
    """
    if heavy is None:
        heavy = heavy_keys(df if counted_in is None else counted_in, on, slice_rows)
    heavy = stored(heavy, "heavy-keys")
    if how == "inner":
        df = df.filter(F.col(on).isNotNull())
    other = other.filter(F.col(on).isNotNull())
    if heavy.isEmpty():
        sliced, copied = df.withColumn(_SLICES, F.lit(None).cast("int")), other.withColumn(_SLICE, F.lit(0))
    else:  # few keys: each stands for slice_rows rows
        sliced = df.join(F.broadcast(heavy), on, "left")
        copied = (other.join(F.broadcast(heavy), on, "left")
                  .withColumn(_SLICE, F.explode(F.sequence(F.lit(0), F.coalesce(_SLICES, F.lit(1)) - 1)))
                  .drop(_SLICES))
    nulls = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = (F.when(F.col(on).isNull(), -1 - _dealt(df.columns, F.lit(nulls)))
           .when(F.col(_SLICES).isNotNull(), _dealt(df.columns, F.col(_SLICES))).otherwise(0))
    # With a value in place of NULL, such rows are placed by their slice.
    filler = F.lit("" if dict(df.dtypes)[on] == "string" else 0).cast(df.schema[on].dataType)
    left = sliced.withColumn(_SLICE, own).withColumn(_KEY, F.coalesce(on, filler)).drop(_SLICES)
    right = copied.withColumnsRenamed({on: "_other_key", _SLICE: "_other_slice"})
    same = (F.col(_KEY) == F.col("_other_key")) & (F.col(_SLICE) == F.col("_other_slice"))
    added = [c for c in other.columns if c != on]
    return left.join(right, same if where is None else same & where, how).select(*df.columns, *added)
