# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablekit.functions.bands import band_units, register_band_function
from tablekit.functions.text import (
    address_parts,
    parse_decimal_text,
    parse_int_text,
    parse_order_time,
    parse_year_text,
    split_item,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_int_text(spark):
    got = one_column(spark, ["12", "+3", "-4", " 5", "one", "12.0", None, "99999999999", "Quantity Ordered"], parse_int_text)
    assert got == [12, 3, -4, None, None, None, None, None, None]


def test_decimal_text(spark):
    got = one_column(spark, ["12.49", "1649", "579.0", "N/A", ".5", "7.", "1e3", None, "Price Each"], parse_decimal_text)
    assert got == [12.49, 1649.0, 579.0, None, 0.5, 7.0, None, None, None]


def test_year_text(spark):
    got = one_column(spark, [" 1999 ", "1999.0", "2001", "unknown", None, "19x9", "\t2005\t"], parse_year_text)
    assert got == [1999, 1999, 2001, None, None, None, 2005]


def test_split_item_out_of_range_is_null(spark):
    got = one_column(spark, ["a, b", "a", None], lambda c: split_item(c, ", ", 1))
    assert got == ["b", None, None]


def test_address_parts(spark):
    df = spark.createDataFrame(
        [("12 Oak St, Port Alder, CA 94012",), ("12 Oak St, Port Alder",), ("no separator",),
         ("751 Pine St, Westbrook, OR",), ("1 MAIN ST, NEW CARROW, NY 10001",)],
        "address string",
    )
    parts = address_parts("address")
    got = [tuple(r) for r in df.select(parts["city"], parts["state"], parts["zip"]).collect()]
    assert got == [
        ("Port Alder", "CA", "94012"),
        ("Port Alder", None, None),
        (None, None, None),
        ("Westbrook", "OR", None),
        ("NEW CARROW", "NY", "10001"),
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/07/19 08:05", dt.datetime(2019, 3, 7, 8, 5)),
        ("3/7/19 8:05", dt.datetime(2019, 3, 7, 8, 5)),
        ("12/20/2019 21:12", dt.datetime(2019, 12, 20, 21, 12)),
        ("11/22/19 13:26:07", dt.datetime(2019, 11, 22, 13, 26, 7)),
        ("1/1/95 0:00", dt.datetime(1995, 1, 1, 0, 0)),
        ("1/1/68 0:00", dt.datetime(2068, 1, 1, 0, 0)),
        ("1/1/69 0:00", dt.datetime(1969, 1, 1, 0, 0)),
        ("02/29/72 10:00", dt.datetime(1972, 2, 29, 10, 0)),
        ("02/30/19 08:05", None),
        ("13/01/19 08:05", None),
        ("01/01/19 24:00", None),
        ("01/01/19 10:60", None),
        ("01/01/19 10:00:60", None),
        ("01/01/19 8:5", None),
        ("001/01/19 08:05", None),
        ("TBD", None),
        ("Order Date", None),
        (None, None),
    ],
)
def test_order_time(spark, text, expected):
    assert one_column(spark, [text], parse_order_time) == [expected]


def test_order_time_keeps_wall_clock_in_other_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("07/04/19 13:45",)], "v string")
        got = df.select(parse_order_time("v").cast("string")).first()[0]
        assert got == "2019-07-04 13:45:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_band_dataframe_and_sql_agree(spark):
    values = [None, -1, 0, 3, 4, 7, 8, 100]
    df = spark.createDataFrame([(v,) for v in values], "units int")
    name = register_band_function(spark, "units_band_test")
    got = df.select(band_units("units").alias("a"), spark_sql_band(name)).collect()
    assert [r["a"] for r in got] == ["Desconocido", "Bajo", "Bajo", "Bajo", "Medio", "Medio", "Alto", "Alto"]
    assert all(r["a"] == r["b"] for r in got)


def spark_sql_band(name):
    from pyspark.sql import functions as F

    return F.expr(f"{name}(units)").alias("b")


def python_order_time(text):
    """Plain-Python statement of the order-time rule, for comparison."""
    import re

    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?", text)
    if not m:
        return None
    month, day, year, hour, minute = (int(g) for g in m.groups()[:5])
    if len(m.group(3)) == 2:
        year += 2000 if year < 69 else 1900
    try:
        return dt.datetime(year, month, day, hour, minute, int(m.group(6) or 0))
    except ValueError:
        return None


def test_order_time_matches_plain_python(spark):
    import random

    rnd = random.Random(5)

    def num(lo, hi, pad):
        v = rnd.randint(lo, hi)
        return f"{v:02d}" if pad and rnd.random() < 0.5 else str(v)

    texts = []
    for _ in range(3000):
        year = rnd.choice([f"{rnd.randint(0, 99):02d}", str(rnd.randint(1900, 2100)), str(rnd.randint(0, 999))])
        secs = rnd.choice(["", f":{rnd.randint(0, 61):02d}", f":{rnd.randint(0, 9)}"])
        texts.append(f"{num(0, 13, True)}/{num(0, 32, True)}/{year} {num(0, 25, True)}:{rnd.randint(0, 61):02d}{secs}")
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_order_time("v")).collect()]
    expected = [python_order_time(t) for t in texts]
    assert got == expected
    assert sum(v is not None for v in expected) > 500


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=["a", "B", " ", ",", "1", "é"], max_size=24), min_size=1, max_size=20))
def test_address_parts_match_plain_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "address string")
    parts = address_parts("address")
    got = [tuple(r) for r in df.select(parts["city"], parts["state"], parts["zip"]).collect()]

    def item(items, i):
        return items[i] if i < len(items) else None

    expected = []
    for t in texts:
        items = t.split(", ")
        region = item(items, 2)
        region_items = region.split(" ") if region is not None else []
        expected.append((item(items, 1), item(region_items, 0), item(region_items, 1)))
    assert got == expected
