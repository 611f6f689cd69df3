# Every row in this module is made up for the tests.
import pytest

from tablekit.functions.bands import band_units
from tablekit.operators.udfs import udf_scalar, udf_sql

from .conftest import rows


def initials(name):
    return None if name is None else "".join(word[0] for word in name.split())


def test_python_function_on_columns_and_in_sql(spark):
    df = spark.createDataFrame([("Ana Bo",), ("Élan",), ("",), (None,)], "name string")
    expected = [(None, None), ("", ""), ("Ana Bo", "AB"), ("Élan", "É")]
    assert rows(df.select("name", udf_scalar(initials, "string")("name"))) == expected
    udf_sql(spark, "initials_of", initials, "string")
    assert rows(spark.sql("SELECT name, initials_of(name) FROM {people}", people=df)) == expected


@pytest.mark.parametrize("units, label", [(None, "Desconocido"), (-1, "Bajo"), (3, "Bajo"), (4, "Medio"), (7, "Medio"), (8, "Alto")])
def test_bands(spark, units, label):
    assert rows(spark.createDataFrame([(units,)], "units int").select(band_units("units"))) == [(label,)]
