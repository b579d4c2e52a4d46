"""Column expressions. Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation; no Python runs per row."""

from cauce.functions.contact import (
    curp_is_valid,
    email_is_valid,
    normalise_curp,
    normalise_email,
    normalise_phone,
    phone_is_valid,
)
from cauce.functions.money import price_is_valid, price_to_decimal
from cauce.functions.text import clean_status, empty_to_null, full_name, strip_line_breaks
from cauce.functions.time import CUTOFF, month_utc, parse_date, parse_timestamp

__all__ = [
    "CUTOFF",
    "clean_status",
    "curp_is_valid",
    "email_is_valid",
    "empty_to_null",
    "full_name",
    "month_utc",
    "normalise_curp",
    "normalise_email",
    "normalise_phone",
    "parse_date",
    "parse_timestamp",
    "phone_is_valid",
    "price_is_valid",
    "price_to_decimal",
    "strip_line_breaks",
]
