"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import re
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailkit.functions import (
    clamp_non_negative,
    convert_currency,
    days_between,
    default_if_blank,
    iso_date,
    iso_timestamp,
    normalize_text,
    ntz_micros,
    title_case,
)


def python_title_case(s: str) -> str:
    """Word starts after whitespace or punctuation other than an apostrophe."""
    import unicodedata

    s = s.strip(" ").lower()
    out, start = [], True
    for ch in s:
        out.append(ch.upper() if start and len(ch.upper()) == 1 else ch)
        cat = unicodedata.category(ch)
        start = ch.isspace() or (cat.startswith("P") and ch not in "'’")
    return "".join(out)


def test_title_case_examples(spark):
    cases = {
        "usb-c hUB": "Usb-C Hub",
        "o'neil bath towel": "O'neil Bath Towel",
        "  deluxe hair oil, pack of 2  ": "Deluxe Hair Oil, Pack Of 2",
        "SOFT CAFÉ MUG SA": "Soft Café Mug Sa",
        "(new) item/box": "(New) Item/Box",
        "classic basmati rice 500ml": "Classic Basmati Rice 500ml",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", title_case("s").alias("t")).collect())
    assert got == cases


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZé -,.'()/&\t", max_size=20), min_size=1, max_size=20))
def test_title_case_matches_python_rule_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = df.select("s", title_case("s").alias("t"), title_case(title_case("s")).alias("tt")).collect()
    for s, t, tt in got:
        assert t == python_title_case(s), s
        assert tt == t


ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def test_iso_timestamp_rule(spark):
    cases = {
        "2024-03-01T10:15:30": datetime(2024, 3, 1, 10, 15, 30),
        "2024-03-01 10:15:30.123456": datetime(2024, 3, 1, 10, 15, 30, 123456),
        "2024-03-01T10:15:30Z": datetime(2024, 3, 1, 10, 15, 30),
        "2024-03-01T10:15:30+05:30": datetime(2024, 3, 1, 10, 15, 30),
        "2024-03-01 10:15": datetime(2024, 3, 1, 10, 15),
        "2024-03-01": datetime(2024, 3, 1),
        "01/03/2024 10:15": None,
        "bad": None,
        "": None,
        "0000-00-00 00:00:00": None,
        "2024-02-30": None,
        "2024": None,
        "2024-01-01 junk": None,
        " 2024-03-01": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", iso_timestamp("s")).collect())
    assert got == cases
    dates = dict(df.select("s", iso_date("s")).collect())
    assert dates == {k: (v.date() if v else None) for k, v in cases.items()}


def test_days_between_ignores_time_of_day(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 23, 59), date(2024, 1, 2)),
                                (datetime(2024, 1, 5, 0, 0), date(2024, 1, 2))],
                               "ts timestamp_ntz, d date")
    assert [r[0] for r in df.select(days_between("ts", "d")).collect()] == [1, -3]


def test_ntz_micros(spark):
    df = spark.createDataFrame([(datetime(1970, 1, 2, 0, 0, 1, 5),)], "ts timestamp_ntz")
    assert df.select(ntz_micros("ts")).first()[0] == 86_400_000_000 + 1_000_005


def test_text_defaults(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), (None,), ("\tx",)], "s string")
    got = df.select(default_if_blank(normalize_text("s", "upper"), "UNKNOWN")).collect()
    # ASCII spaces are trimmed, tabs stay.
    assert [r[0] for r in got] == ["A", "UNKNOWN", "UNKNOWN", "\tX"]


def test_clamp_and_currency_rule(spark):
    df = spark.createDataFrame(
        [(10.0, "USD", True), (-10.0, "USD", True), (None, "USD", False), (-10.0, "INR", True),
         (10.0, "EUR", True), (None, "INR", False), (None, "INR", True), (5.0, "usd", True)],
        "amount double, currency string, present boolean")
    out = df.select(
        convert_currency(F.col("amount"), F.col("currency"), F.col("present"), {"USD": 83.0}),
        clamp_non_negative("amount")).collect()
    assert [r[0] for r in out] == [830.0, -830.0, None, 0.0, 10.0, 0.0, None, 5.0]
    assert [r[1] for r in out] == [10.0, 0.0, 0.0, 0.0, 10.0, 0.0, 0.0, 5.0]
