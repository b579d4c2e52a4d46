"""Text clean-up used by the silver rules and the report name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_breaks(c: Column | str) -> Column:
    """Delete every CR and LF anywhere in the value; spaces and case are kept.

    ``trim`` is no substitute: it leaves a trailing ``\\r`` in place.
    """
    return F.regexp_replace(_col(c), r"[\r\n]", "")


clean_status = strip_line_breaks


def empty_to_null(c: Column | str) -> Column:
    """``""`` becomes NULL; every other value, NULL included, is unchanged."""
    return F.nullif(_col(c), F.lit(""))


def full_name(first: Column | str, middle: Column | str, last1: Column | str,
              last2: Column | str) -> Column:
    """Join the name parts with single spaces.

    NULL parts and an empty middle name are skipped. Other empty parts stay, which leaves
    a stray space, and all-NULL parts give ``""``.
    """
    return F.concat_ws(" ", _col(first), empty_to_null(middle), _col(last1), _col(last2))
