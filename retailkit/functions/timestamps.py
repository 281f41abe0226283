"""Date and time rules.

Landing data writes times in several ways. The pipeline accepts only ISO text:
``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm[:ss[.fraction]]``, and an
optional zone (``Z``, ``+05:30``), which is ignored so the wall clock is kept as written.
Anything else (``dd/MM/yyyy``, ``bad``, ``0000-00-00``, impossible dates) is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$"
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_timestamp(c: Column | str) -> Column:
    """Parse ISO text to a timestamp without zone; NULL when the text breaks the rule."""
    c = _col(c)
    day = F.regexp_extract(c, ISO_TIMESTAMP, 1)
    clock = F.regexp_extract(c, ISO_TIMESTAMP, 2)
    text = F.concat(day, F.lit(" "), F.when(clock == "", F.lit("00:00")).otherwise(clock))
    return F.when(c.rlike(ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def iso_date(c: Column | str) -> Column:
    """Date part of text that parses under the ISO timestamp rule, else NULL."""
    return F.to_date(iso_timestamp(c))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from the date of ``start`` to the date ``end``."""
    return F.datediff(_col(end), F.to_date(_col(start)))


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, read as UTC.

    Computed from the calendar fields, so it does not depend on the session time zone.
    """
    c = _col(c)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(c) * 3600 + F.minute(c) * 60
    fraction = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + seconds.cast("long") * 1_000_000 + fraction


def utc_date(c: Column | str) -> Column:
    """Calendar date in UTC of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / _MICROS_PER_DAY).cast("int"))
