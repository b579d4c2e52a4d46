"""Typing of money text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits, optionally followed by a dot and one or two decimals: no sign, symbol,
# thousands separator or space.
PRICE_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_is_valid(c: Column | str) -> Column:
    """True when the text is a plain price; NULL text gives false."""
    return F.coalesce(_col(c).rlike(PRICE_PATTERN), F.lit(False))


def price_to_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """The price as a decimal when the text is valid, else NULL."""
    return F.when(price_is_valid(c), _col(c).try_cast(f"decimal({precision},{scale})"))
