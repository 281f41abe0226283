"""Column functions: each takes and returns a Spark Column built from built-in expressions."""

from retailkit.functions.numeric import clamp_non_negative, convert_currency, exact_sum, exact_avg, percent
from retailkit.functions.text import (
    ascii_trim,
    default_if_blank,
    default_if_null,
    normalize_text,
    sentinel_to_null,
    title_case,
)
from retailkit.functions.timestamps import (
    days_between,
    iso_date,
    iso_timestamp,
    ntz_micros,
    utc_date,
)

__all__ = [
    "ascii_trim",
    "clamp_non_negative",
    "convert_currency",
    "days_between",
    "default_if_blank",
    "default_if_null",
    "exact_avg",
    "exact_sum",
    "iso_date",
    "iso_timestamp",
    "normalize_text",
    "ntz_micros",
    "percent",
    "sentinel_to_null",
    "title_case",
    "utc_date",
]
