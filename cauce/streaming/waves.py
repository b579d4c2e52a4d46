"""Staging extracts in arrival waves, for jobs that ingest them as a stream.

The extracts of a table are staged in two waves (the earlier half of the batch times,
then the rest), with the stream run after each wave on the same checkpoint: the second
run sees only the second wave's files. The result equals processing all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cauce.plans.refine import Layers
from cauce.plans.specs import SPECS
from cauce.sources.extracts import BATCH
from cauce.sources.staging import stage_batches


def in_waves(spark: SparkSession, layers: Layers, staging_root: str, table: str,
             run: Callable[[], None], waves: int = 2) -> None:
    """Stage ``table``'s extracts wave by wave, calling ``run`` after each wave."""
    extracts = layers.read_extracts(table)
    # One row per extract: the batch calendar is small and bounded by the number of days.
    times = [r[0] for r in extracts.select(BATCH).distinct().orderBy(BATCH).collect()]
    if not times:
        raise RuntimeError(f"table {table!r} has no staged extract")
    step = -(-len(times) // waves)
    for start in range(0, len(times), step):
        lo, hi = times[start], times[min(start + step, len(times)) - 1]
        wave = extracts.filter((F.col(BATCH) >= F.lit(lo)) & (F.col(BATCH) <= F.lit(hi)))
        stage_batches(wave, staging_root, table, SPECS[table].staging_schema)
        run()
