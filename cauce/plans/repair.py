"""Repair a stored table from the staged extracts, without loading it again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cauce.operators.compare import UNKNOWN, faults
from cauce.operators.transforms import fits_broadcast
from cauce.session import stored
from cauce.sources.changes import GroupTable


def repair(table: GroupTable, expected: DataFrame, run_id: int) -> DataFrame:
    """Bring every faulty key of ``table`` back to its row in ``expected``, and return the faults
    as (key, fault).

    The right rows are stored as run ``run_id`` and hide all that earlier runs hold of their keys;
    nothing else is written. Keys that ``expected`` does not know are reported and stay. A second
    comparison then has to find nothing else, or the job fails. ``expected`` is read several
    times, so it is computed once and stored.
    """
    key, expected = table.keys[0], stored(expected, "expected-rows")
    found = stored(faults(table.read(), expected, key), "table-faults")
    wrong = found.filter(found["fault"] != UNKNOWN).select(key)
    if wrong.isEmpty():
        return found
    right = expected.join(wrong.hint("broadcast") if fits_broadcast(wrong) else wrong, key, "left_semi")
    table.upsert(right, run_id)
    left = faults(table.read(), expected, key).filter(f"fault <> '{UNKNOWN}'").limit(1).collect()
    if left:
        raise RuntimeError(f"{table.layer}.{table.table} still differs after the repair: {left[0]}")
    return found
