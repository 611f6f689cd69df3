"""Each job that has equivalent SQL beside it must return the same rows as DuckDB does
over the same tables."""

import glob
import math
import os

import duckdb
import pytest

from tablekit.jobs import films, orders, people, staff

MODULES = [orders, films, people, staff]


def cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL"):
                job = name[: -len("_SQL")].lower()
                if callable(getattr(module, job, None)):
                    yield pytest.param(module, job, getattr(module, name), id=job)


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def ordered(data):
    return sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


@pytest.fixture(scope="module")
def duck(tables):
    return connect(tables)


@pytest.fixture(scope="module")
def odd_tables(data_root):
    """A small copy of the tables with extra NULLs, repeated rows and repeated keys."""
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder, connect(folder)


@pytest.mark.parametrize("module, job, sql", list(cases()))
def test_job_matches_equivalent_sql(spark, tables, duck, module, job, sql):
    got = [tuple(norm(x) for x in r) for r in getattr(module, job)(spark, tables).collect()]
    expected = [tuple(norm(x) for x in r) for r in duck.execute(sql).fetchall()]
    assert ordered(got) == ordered(expected)


@pytest.mark.parametrize("module, job, sql", list(cases()))
def test_job_matches_equivalent_sql_on_odd_tables(spark, odd_tables, module, job, sql):
    folder, con = odd_tables
    got = [tuple(norm(x) for x in r) for r in getattr(module, job)(spark, folder).collect()]
    expected = [tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()]
    assert ordered(got) == ordered(expected)


def test_sorted_reports_keep_their_order(spark, tables, duck):
    monthly = [r["revenue"] for r in orders.monthly_revenue(spark, tables).collect()]
    assert monthly == sorted(monthly, reverse=True)
    hours = [r["hour"] for r in orders.lines_per_hour(spark, tables).collect()]
    assert hours == sorted(hours)
    years = [r["year"] for r in films.film_max_rating(spark, tables).collect()]
    assert years == sorted(years, key=lambda y: (y is not None, y))
