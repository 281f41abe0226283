"""Each job against its DuckDB reference SQL over the same landing tables.

Run over sf0.01 and over the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from retailkit import catalog
from retailkit.plans.sql import reference_queries

QUERIES = reference_queries()
LANDING = ("customer_csv", "product_csv", "order_docs")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, duck, folder, name):
    expected_rel = duck.sql(QUERIES[name])
    expected = sorted((tuple(norm(v) for v in r) for r in expected_rel.fetchall()), key=sort_key)
    got_df = getattr(catalog, name)(spark, folder)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in expected_rel.columns]
    got = sorted((tuple(norm(v) for v in r) for r in got_df.collect()), key=sort_key)
    assert len(got) == len(expected), f"{name}: {len(got)} rows, reference {len(expected)}"
    for g, e in zip(got, expected):
        assert all(same(x, y) for x, y in zip(g, e)), f"{name}: {g} != {e}"
