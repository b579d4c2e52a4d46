"""Position and predecessor of each row within its group, in a total order, without
putting a whole group into one task.

A window ``PARTITION BY group ORDER BY ...`` sends every row of a group to one task, so
a group holding a large share of the rows (a house distributor) becomes one straggler.
Here the rows are range-partitioned on ``(group, order...)`` instead: Spark samples the
sort key, so a large group is cut across several partitions of similar size. The rows are
stored with their partition's number, so every later step sees the same cuts. Each
partition numbers its own slice of every group, and a small table with one row per
(partition, group) slice carries the count and the last row of each slice. A running
sum over that table (a handful of rows per group) gives each slice its offset and its
predecessor, which are joined back on (partition, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.transforms import fits_broadcast
from cauce.session import stored

SLICE = "_slice"


def sequence_within(df: DataFrame, group: str, order: Sequence[str], *,
                    carry: Sequence[str] = (), position: str = "position",
                    previous_prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Add ``position`` (1, 2, ... within ``group`` in ``order``) and, for each column in
    ``carry``, ``previous_prefix + column`` from the row just before it in its group
    (NULL for the first).

    ``order`` must be a total order within a group (end it with a unique column), so
    positions never tie and the result is deterministic. Rows whose group is NULL form one
    group.
    """
    spark = df.sparkSession
    order = list(order)
    carry = list(carry)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(n, group, *order)
                    .withColumn(SLICE, F.spark_partition_id()), "sequence")
    in_slice = Window.partitionBy(SLICE, group).orderBy(*order)
    local = ranged.withColumn("_local_pos", F.row_number().over(in_slice))
    for c in carry:
        local = local.withColumn("_local_prev_" + c, F.lag(c).over(in_slice))

    last_row = F.struct(*[F.col(c) for c in dict.fromkeys(order + carry)])
    slices = (local.groupBy(SLICE, group)
              .agg(F.count(F.lit(1)).alias("_slice_rows"),
                   F.max_by(last_row, F.struct(*order)).alias("_slice_last")))
    across = Window.partitionBy(group).orderBy(SLICE)
    slices = (slices
              .withColumn("_offset", F.coalesce(F.sum("_slice_rows").over(
                  across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_before", F.lag("_slice_last").over(across))
              .select(F.col(SLICE).alias("_in_slice"), F.col(group).alias("_in_group"),
                      "_offset", "_before"))
    if fits_broadcast(slices):
        slices = F.broadcast(slices)
    joined = local.join(slices, (F.col(SLICE) == F.col("_in_slice"))
                        & F.col(group).eqNullSafe(F.col("_in_group")), "left")
    out = joined.withColumn(position, (F.col("_offset") + F.col("_local_pos")).cast("bigint"))
    first_in_slice = F.col("_local_pos") == 1
    for c in carry:
        out = out.withColumn(previous_prefix + c, F.when(
            first_in_slice, F.col("_before")[c]).otherwise(F.col("_local_prev_" + c)))
    drop = [SLICE, "_in_slice", "_in_group", "_local_pos", "_offset", "_before"] + ["_local_prev_" + c for c in carry]
    return out.drop(*drop)
