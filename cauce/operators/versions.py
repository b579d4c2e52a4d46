"""Operators over the versions of a key across extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH = "batch_time"


def _keys_present(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = BATCH) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Rows of one key in one extract are exact copies, so any of them may be kept.
    ``row_number() ... = 1`` lets Spark put a partial per-key limit before the shuffle
    (``WindowGroupLimit``): a key with many versions or copies sends one row per input
    partition through the exchange.

    Rows with a NULL key never match another row. Each gets a number of its own as a
    further key, so all of them pass, from one scan, and they spread over all partitions.
    """
    keys = list(keys)
    alone = F.when(~_keys_present(keys), F.monotonically_increasing_id())
    w = Window.partitionBy(*keys, "_alone").orderBy(F.col(order).desc_nulls_last())
    return (df.withColumn("_alone", alone)
            .withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank", "_alone"))


def version_starts(df: DataFrame, keys: Sequence[str], compare: Sequence[str],
                   order: str = BATCH) -> DataFrame:
    """Keep the rows that open a new version of their key.

    Rows are taken per key in ``order``; a row opens a version when it is the key's first
    or differs from the previous row in any ``compare`` column (NULL equals NULL). An
    exact copy, or an unchanged row sent again later, opens none, so no separate
    de-duplication pass is needed: one shuffle on the key does it all.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    return (df.withColumn("_opens", first | ~same)
            .filter(F.col("_opens")).drop("_opens"))
