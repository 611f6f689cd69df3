# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.operators.cleaning import (
    drop_header_rows,
    drop_incomplete,
    drop_sparse_rows,
    impute_from_aggregates,
    normalize_names,
    rounded_mean,
    row_null_count,
)
from tablekit.plans.staff import clean_staff_sales, null_count_profile, units_band_counts

from .conftest import rows

STAFF = "name string, units int, amount int, city string, code string"


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Order ID` int, `Price Each` int")
    assert normalize_names(df).columns == ["OrderID", "PriceEach"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, ab int")
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_row_null_count_ignores_nan(spark):
    df = spark.createDataFrame([(None, float("nan"), None)], "a int, b double, c string")
    assert df.select(row_null_count(["a", "b", "c"])).first()[0] == 2


def test_drop_incomplete_counts_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, None)], "a int, b double")
    assert rows(drop_incomplete(df), "a") == [(1,)]


def test_drop_header_rows(spark):
    df = spark.createDataFrame([("Order ID",), ("17",), (None,)], "order_id string")
    assert rows(drop_header_rows(df, "order_id", "Order ID")) == [("17",)]


def test_sparse_rows_boundary(spark):
    # rows with exactly 3, 4 and 5 NULLs
    df = spark.createDataFrame(
        [("a", None, None, None, "x"), (None, None, None, None, "x"), (None, None, None, None, None)], STAFF
    )
    kept = drop_sparse_rows(df, 3)
    assert kept.count() == 1


@pytest.mark.parametrize("units, expected", [([2, 3], 2), ([3, 4], 4), ([1, 2, 4], 2), ([5], 5)])
def test_rounded_mean_half_to_even(spark, units, expected):
    df = spark.createDataFrame([(u,) for u in units] + [(None,)], "units int")
    filled = impute_from_aggregates(df, {"units": rounded_mean("units")})
    assert sorted(r[0] for r in filled.collect()) == sorted(units + [expected])


def test_clean_staff_sales_drops_before_imputing(spark):
    data = [
        ("Ana", 2, 100, "Ashby", "A01"),
        ("Luis", 3, 40, None, None),
        (None, None, None, None, "Z99"),   # four NULLs: dropped, its values never count
        (None, None, 500, "Bellmoor", "B02"),
        ("Eva", 8, None, "Ashby", None),
    ]
    got = rows(clean_staff_sales(spark.createDataFrame(data, STAFF)))
    # mean of 2, 3, 8 is 4.33 -> 4; minimum amount of survivors is 40
    assert got == sorted(
        [
            ("Ana", 2, 100, "Ashby", "A01"),
            ("Luis", 3, 40, "C.V.", "XYZ"),
            ("Empleado", 4, 500, "Bellmoor", "B02"),
            ("Eva", 8, 40, "Ashby", "XYZ"),
        ],
        key=lambda t: tuple((v is not None, v) for v in t),
    )


def test_clean_staff_sales_without_values_falls_back_to_zero(spark):
    data = [("Ana", None, None, "Ashby", "A01")]
    assert rows(clean_staff_sales(spark.createDataFrame(data, STAFF))) == [("Ana", 0, 0, "Ashby", "A01")]


def test_clean_staff_sales_empty_input(spark):
    assert clean_staff_sales(spark.createDataFrame([], STAFF)).count() == 0


def test_null_count_profile_has_all_counts(spark):
    data = [("a", 1, 1, "c", "d"), (None, None, None, None, None), (None, 1, 1, "c", "d")]
    got = rows(null_count_profile(spark.createDataFrame(data, STAFF)))
    assert got == [(0, 1), (1, 1), (2, 0), (3, 0), (4, 0), (5, 1)]
    assert sum(r[1] for r in got) == 3


def test_units_band_counts_keeps_unknown(spark):
    data = [("a", None, 1, "c", "d"), ("a", 3, 1, "c", "d"), ("a", 9, 1, "c", "d")]
    got = dict(rows(units_band_counts(spark.createDataFrame(data, STAFF))))
    assert got == {"Alto": 1, "Bajo": 1, "Desconocido": 1, "Medio": 0}


def test_replace_when_and_rename(spark):
    from tablekit.operators.cleaning import rename_columns, replace_when

    df = spark.createDataFrame([(None, 1), ("b", 2)], "name string, v int")
    got = replace_when(df, "name", F.col("name").isNull(), F.lit("Empleado"))
    assert rows(got) == [("Empleado", 1), ("b", 2)]
    assert rename_columns(df, ["n", "w"]).columns == ["n", "w"]
    assert rename_columns(df, {"v": "value"}).columns == ["name", "value"]


def python_clean_staff(data):
    """Plain-Python statement of the staff-sales cleaning rule, for comparison."""
    survivors = [r for r in data if sum(v is None for v in r) < 4]
    units = [r[1] for r in survivors if r[1] is not None]
    amounts = [r[2] for r in survivors if r[2] is not None]
    mean_units = round(sum(units) / len(units)) if units else 0
    min_amount = min(amounts) if amounts else 0
    return [
        (r[0] if r[0] is not None else "Empleado", r[1] if r[1] is not None else mean_units,
         r[2] if r[2] is not None else min_amount, r[3] if r[3] is not None else "C.V.",
         r[4] if r[4] is not None else "XYZ")
        for r in survivors
    ]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from([None, "Ana", "Bo"]), st.sampled_from([None, 0, 1, 2, 3, 5]), st.sampled_from([None, 0, 30, 125]),
    st.sampled_from([None, "Ashby"]), st.sampled_from([None, "K07"])), max_size=25))
def test_clean_staff_sales_matches_plain_python(spark, data):
    got = rows(clean_staff_sales(spark.createDataFrame(data, STAFF)))
    assert got == sorted(python_clean_staff(data), key=lambda t: tuple((v is not None, v) for v in t))
