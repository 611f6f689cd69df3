# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import pytest

from tablekit.plans.staff import classify_staff_sales, profile_staff_sales, staff_sales_by_city, clean_staff_sales, units_histogram



STAFF = "name string, units int, amount int, city string, code string"
DATA = [("Ana", 10, 2300, "Ashby", "A01"), ("Bo", None, None, None, None), ("Cy", 3, 30, "Ashby", "C03"),
        (None, 4, 100, None, "D04"), ("Eva", 7, None, "Bellmoor", None), ("Fe", 8, 0, "Ashby", "F06")]


def test_classify_bands_after_zero_fill(spark):
    got = classify_staff_sales(spark, spark.createDataFrame(DATA, STAFF), verify=True)
    assert got.columns == ["name", "units", "amount", "city", "code", "units_band"]
    bands = {r["name"]: r["units_band"] for r in got.collect()}
    assert bands == {"Ana": "Alto", "Bo": "Bajo", "Cy": "Bajo", "Empleado": "Medio", "Eva": "Medio", "Fe": "Alto"}


def test_profile_counts_zeros(spark):
    profile = profile_staff_sales(spark.createDataFrame(DATA, STAFF))
    stats = {r["statistic"]: (r["units"], r["amount"]) for r in profile.statistics.collect()}
    assert stats["count"] == (6.0, 6.0)
    assert stats["min"] == (0.0, 0.0)
    assert stats["mean"][0] == pytest.approx(32 / 6)
    assert sum(r["count"] for r in profile.units_histogram.collect()) == 6


def test_units_histogram_edges(spark):
    got = units_histogram(spark.createDataFrame(DATA, STAFF)).orderBy("bin").collect()
    assert [r["lower"] for r in got][:2] == [0.0, 1.25]
    assert [r["count"] for r in got] == [1, 0, 1, 1, 0, 1, 1, 1]


def test_sales_by_city(spark):
    clean = clean_staff_sales(spark.createDataFrame(DATA, STAFF))
    got = {r["city"]: tuple(r)[1:] for r in staff_sales_by_city(clean).collect()}
    # Bo has four NULLs and is dropped; the row without a town is filled with C.V.
    assert got["C.V."] == (1, 4, 100)
    assert "Bo" not in {r["name"] for r in clean.collect()}


def test_code_conflicts(spark):
    from tablekit.plans.staff import code_conflicts

    data = [("Ana", 1, 1, "x", "K07"), ("Bo", 1, 1, "x", "K07"), ("Ana", 2, 2, "y", "K07"), ("Cy", 1, 1, "x", "Z01"), (None, 1, 1, "x", "Z01")]
    got = [tuple(r) for r in code_conflicts(spark.createDataFrame(data, STAFF)).collect()]
    assert got == [("K07", 2, ["Ana", "Bo"])]
