"""Parse landing CSV lines into typed raw records, rejecting whole files with a bad record.

Lines are parsed by Spark's own CSV reader (``from_csv``): fields split on commas outside
double quotes, a doubled quote inside quotes is one quote, an empty unquoted field is NULL
and a quoted empty field is the empty string. Values are not trimmed. Every field is first
read as text; typing follows the pipeline's rules so that a value that does not fit marks
the record as malformed instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.functions.timestamps import iso_date, iso_timestamp
from retailkit.settings import CUSTOMER_FIELDS, CUSTOMER_HEADER, PRODUCT_FIELDS, PRODUCT_HEADER

_CORRUPT = "_corrupt_record"

# Reader options: quote and escape are both '"', so '""' inside quotes is one quote. The
# NULL marker is a character that never occurs in text, so only an unquoted empty field
# becomes NULL while '""' stays an empty string.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
}

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

CUSTOMER_COLUMNS = ["file_name", "received_at", *CUSTOMER_FIELDS]
PRODUCT_COLUMNS = ["file_name", "received_at", *PRODUCT_FIELDS]


def _split_fields(lines: DataFrame, header: str, fields: list[str]) -> DataFrame:
    """Drop header and empty lines, then split each line into text fields.

    Adds ``_wrong_count``: the line does not have exactly ``len(fields)`` fields.
    """
    ddl = ", ".join(f"`{f}` string" for f in [*fields, _CORRUPT])
    body = lines.where((F.col("line") != F.lit(header)) & (F.col("line") != F.lit("")))
    parsed = body.select(
        "file_name", "received_at", "line",
        F.from_csv(F.col("line"), ddl, CSV_OPTIONS).alias("r"),
    )
    return parsed.select(
        "file_name", "received_at", "line",
        *[F.col(f"r.{f}").alias(f) for f in fields],
        F.col(f"r.{_CORRUPT}").isNotNull().alias("_wrong_count"),
    )


def integer_or_null(c: Column) -> Column:
    """Integer value of strictly integer text, else NULL."""
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def decimal_or_null(c: Column) -> Column:
    """Double value of decimal text, else NULL."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Comma-separated names of the failed checks, NULL when all pass."""
    parts = [F.when(cond, F.lit(name)) for cond, name in checks]
    joined = F.concat_ws(",", *parts)
    return F.when(joined != "", joined)


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Typed customer records with ``line`` and ``bad_reason`` (NULL for a good record)."""
    raw = _split_fields(lines, CUSTOMER_HEADER, CUSTOMER_FIELDS)
    age = integer_or_null(F.col("age"))
    dob = iso_date(F.col("date_of_birth"))
    created = iso_timestamp(F.col("created_at"))
    reason = _reasons(
        (F.col("_wrong_count"), "field count"),
        (F.col("age").isNotNull() & age.isNull(), "age not an integer"),
        (F.col("date_of_birth").isNotNull() & dob.isNull(), "unreadable date_of_birth"),
        (F.col("created_at").isNotNull() & created.isNull(), "unreadable created_at"),
    )
    return raw.select(
        "file_name", "received_at",
        "customer_id", "name", "email", "phone", "gender",
        dob.alias("date_of_birth"), age.alias("age"), "country", created.alias("created_at"),
        "line", reason.alias("bad_reason"),
    )


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Typed product records with ``line`` and ``bad_reason`` (NULL for a good record)."""
    raw = _split_fields(lines, PRODUCT_HEADER, PRODUCT_FIELDS)
    price = decimal_or_null(F.col("price"))
    stock = integer_or_null(F.col("stock_quantity"))
    reason = _reasons(
        (F.col("_wrong_count"), "field count"),
        (F.col("price").isNotNull() & price.isNull(), "price not numeric"),
        (F.col("stock_quantity").isNotNull() & stock.isNull(), "stock_quantity not an integer"),
    )
    return raw.select(
        "file_name", "received_at",
        "product_id", "product_name", "category", price.alias("price"), "currency",
        stock.alias("stock_quantity"), "availability_status",
        "line", reason.alias("bad_reason"),
    )
