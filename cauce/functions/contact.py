"""Normalisation and validation of a prospect's CURP, phone and e-mail."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CURP: four letters, six digits (birth date), H or M, five letters, then two letters
# or digits.
CURP_PATTERN = r"^[A-Z]{4}[0-9]{6}[HM][A-Z]{5}[A-Z0-9]{2}$"
# E-mail: exactly one @, a non-empty part before it, and a dot after it that is neither
# the first nor the last character of that part. Spaces are checked separately.
EMAIL_PATTERN = r"(?s)^[^@]+@[^@]+\.[^@]+$"
PHONE_PATTERN = r"^[0-9]{10}$"
EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unless_blank_input(raw: Column, value: Column) -> Column:
    """NULL for NULL or empty input, else ``value``."""
    return F.when(raw != "", value)


def normalise_curp(c: Column | str) -> Column:
    """Surrounding white space removed, upper-cased; NULL or empty input gives NULL."""
    raw = _col(c)
    return _unless_blank_input(raw, F.upper(F.regexp_replace(raw, EDGE_SPACE, "")))


def curp_is_valid(norm: Column | str) -> Column:
    return F.coalesce(_col(norm).rlike(CURP_PATTERN), F.lit(False))


def normalise_phone(c: Column | str) -> Column:
    """Digits only, with a leading country code 52 dropped when 12 digits remain."""
    raw = _col(c)
    digits = F.regexp_replace(raw, r"[^0-9]", "")
    local = F.when((F.length(digits) == 12) & digits.startswith("52"),
                   F.substring(digits, 3, 10)).otherwise(digits)
    return _unless_blank_input(raw, local)


def phone_is_valid(norm: Column | str) -> Column:
    return F.coalesce(_col(norm).rlike(PHONE_PATTERN), F.lit(False))


def normalise_email(c: Column | str) -> Column:
    """Surrounding white space removed, lower-cased; NULL or empty input gives NULL."""
    raw = _col(c)
    return _unless_blank_input(raw, F.lower(F.regexp_replace(raw, EDGE_SPACE, "")))


def email_is_valid(norm: Column | str) -> Column:
    n = _col(norm)
    return F.coalesce(n.rlike(EMAIL_PATTERN) & ~n.contains(" "), F.lit(False))
