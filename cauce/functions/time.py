"""Strict parsing of the staged date text, and UTC calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The report cutoff: sales, assignments and prospect updates must come strictly after it.
CUTOFF = "2024-01-01 00:00:00"

# Staged timestamps are UTC wall-clock text with exactly one fractional digit.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to a UTC timestamp, or NULL when the text does not match ``fmt`` exactly.

    ``yyyy-MM-dd HH:mm:ss.S`` accepts ``.0`` and ``.5`` but not a missing fraction, three
    digits, ``N/D`` or a zero date. An explicit ``+00:00`` offset is appended before
    parsing so the instant does not depend on the session time zone. ``try_to_timestamp``
    keeps ANSI mode from failing the job on bad text.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +00:00")), F.lit(fmt + " xxx"))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Text to a date, or NULL unless the text matches ``fmt`` (so dd/mm/yyyy is NULL)."""
    return F.try_to_date(_col(c), fmt)


def cutoff_instant(cutoff: str = CUTOFF) -> Column:
    """The cutoff as a UTC timestamp literal."""
    return F.to_timestamp(F.lit(cutoff + " +00:00"), "yyyy-MM-dd HH:mm:ss xxx")


def month_utc(c: Column | str) -> Column:
    """``yyyy-MM`` of a timestamp; the jobs pin the session zone to UTC."""
    return F.date_format(_col(c), "yyyy-MM")
