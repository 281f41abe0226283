"""Operators over semi-structured order documents (variant values)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_documents(df: DataFrame, column: str = "data", keep: list[str] | None = None) -> DataFrame:
    """One row per element of a top-level JSON array, with its 0-based ``position``.

    ``[]`` and documents that are not arrays (a lone object, a number, null) give no rows.
    The element is kept as a variant in ``element``. Each document is expanded inside its own
    task, so the work spreads with the number of documents.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != column]
    as_array = F.try_variant_get(F.col(column), "$", "array<variant>")
    return df.select(*keep, F.posexplode(as_array).alias("position", "element"))


def _path(key: str) -> str:
    return "$." + key


def has_key(v: Column, key: str) -> Column:
    """The key is present, even when it holds JSON null."""
    return F.variant_get(v, _path(key), "variant").isNotNull()


def require_json_keys(df: DataFrame, v: Column, keys: list[str]) -> DataFrame:
    """Rows whose variant has every key (a key holding JSON null counts as present)."""
    cond = None
    for key in keys:
        cond = has_key(v, key) if cond is None else cond & has_key(v, key)
    return df if cond is None else df.where(cond)


def is_json_null(v: Column, key: str) -> Column:
    """The key is present and holds JSON null."""
    return F.coalesce(F.is_variant_null(F.variant_get(v, _path(key), "variant")), F.lit(False))


def text(v: Column, key: str) -> Column:
    """Text of a key: a string as written, a number in JSON form; NULL if missing or null."""
    return F.try_variant_get(v, _path(key), "string")


def raw_text(v: Column, key: str) -> Column:
    """Text of a key as the document writes it: strings as they are, numbers in JSON form.

    Integers keep their digits. A number written with a fraction (``47741.0``) is held as a
    decimal whose text drops trailing zeros, so ``.0`` is put back when no fraction or
    exponent is left. NULL when the key is missing or JSON null.
    """
    sub = F.variant_get(v, _path(key), "variant")
    plain = F.try_variant_get(sub, "$", "string")
    lost_fraction = F.schema_of_variant(sub).startswith("DECIMAL") & ~plain.rlike("[.eE]")
    return F.when(lost_fraction, F.concat(plain, F.lit(".0"))).otherwise(plain)


def number(v: Column, key: str) -> Column:
    """A number, or numeric text, as double; NULL if missing, null or not numeric."""
    return F.try_variant_get(v, _path(key), "double")


def subdocument(v: Column, key: str) -> Column:
    """A nested value carried through uncast."""
    return F.variant_get(v, _path(key), "variant")
