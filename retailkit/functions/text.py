"""Text cleaning rules shared by the batch and incremental paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts in a product name: white space of any script and
# punctuation, except apostrophes (so "o'neil" stays one word).
WORD_DELIMITERS = r"[\p{IsWhite_Space}\p{P}&&[^'’]]"

# Marker inserted after delimiters so initcap sees a space; it never occurs in real names.
_MARK = "\u0001 "


def ascii_trim(c: Column | str) -> Column:
    """Remove leading and trailing ASCII spaces only; tabs and other blanks stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def normalize_text(c: Column | str, case: str | None = None) -> Column:
    """Trim ASCII spaces, then optionally map to upper or lower case (Unicode rules)."""
    out = ascii_trim(c)
    if case == "upper":
        return F.upper(out)
    if case == "lower":
        return F.lower(out)
    if case is None:
        return out
    raise ValueError(f"case must be 'upper', 'lower' or None, not {case!r}")


def default_if_null(c: Column, default: str) -> Column:
    """Replace NULL only; an empty or blank string stays as it is."""
    return F.coalesce(c, F.lit(default))


def sentinel_to_null(c: Column, sentinel: str) -> Column:
    """NULL where the text is exactly ``sentinel`` (untrimmed, case-sensitive); the row stays."""
    return F.when(c != F.lit(sentinel), c)


def default_if_blank(c: Column, default: str) -> Column:
    """Replace NULL or an empty string with a default; a blank string is empty once trimmed."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def title_case(c: Column | str) -> Column:
    """Trim, lower-case, then capitalize the first letter of each word.

    A word starts at the beginning or after whitespace or punctuation other than an
    apostrophe, so ``usb-c hUB`` becomes ``Usb-C Hub``. Spark's ``initcap`` only starts words
    after a space, so a marker ending in a space is put after every other delimiter first and
    removed afterwards. The result is idempotent.
    """
    lowered = F.lower(ascii_trim(c))
    marked = F.regexp_replace(lowered, f"({WORD_DELIMITERS})", "$1" + _MARK)
    return F.regexp_replace(F.initcap(marked), _MARK, "")
