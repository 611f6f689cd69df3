# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).

import numpy as np
import pandas as pd
import pytest

from tablekit.operators.profiling import approx_quantiles, describe_numeric, equal_width_histogram, exact_quantiles, fixed_bin_histogram


def described(df, cols):
    return {r["statistic"]: tuple(r[c] for c in cols) for r in describe_numeric(df, cols).collect()}


def test_describe_matches_pandas(spark):
    values = [1, 2, 4, 9, 9, 0, 3]
    df = spark.createDataFrame([(float(v), v * 10) for v in values], "x double, y int")
    got = described(df, ["x", "y"])
    expected = pd.DataFrame({"x": values, "y": [v * 10 for v in values]}).astype(float).describe()
    for stat in ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]:
        for i, c in enumerate(["x", "y"]):
            assert got[stat][i] == pytest.approx(expected.loc[stat, c])


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 4.0, 9.0]], "x double")
    got = described(df, ["x"])
    assert (got["25%"][0], got["50%"][0], got["75%"][0]) == (1.75, 3.0, 5.25)


def test_quantiles_across_many_ranges_match_numpy(spark):
    rng = np.random.default_rng(1)
    numbers = np.r_[rng.normal(size=700), np.full(300, 0.25), -5.0]
    df = spark.createDataFrame([(float(x), int(10 * x), None) for x in numbers], "x double, y int, z double").repartition(5)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.637, 1.0]
    got = exact_quantiles(df, ["x", "y", "z"], probabilities)
    assert got["x"] == pytest.approx(np.quantile(numbers, probabilities).tolist())
    assert got["y"] == pytest.approx(np.quantile((10 * numbers).astype(int), probabilities).tolist())
    assert got["z"] == [None] * 6


def test_describe_single_row_and_empty(spark):
    one = described(spark.createDataFrame([(5.0,)], "x double"), ["x"])
    assert one["count"] == (1.0,) and one["std"] == (None,) and one["50%"] == (5.0,)
    empty = described(spark.createDataFrame([], "x double"), ["x"])
    assert empty["count"] == (0.0,) and all(empty[s] == (None,) for s in ["mean", "std", "min", "25%", "max"])


def test_describe_ignores_nan_and_null(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (3.0,)], "x double")
    assert described(df, ["x"])["mean"] == (2.0,)


@pytest.mark.parametrize("values", [[0, 0, 1, 3, 5, 5, 8, 10, 10, 2.5], [4, 4, 4], [1.5], [0, 10]])
def test_equal_width_histogram_matches_numpy(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double")
    got = equal_width_histogram(df, "x", 8).orderBy("bin").collect()
    counts, edges = np.histogram(np.array(values, dtype=float), bins=8)
    assert [r["count"] for r in got] == list(counts)
    assert [r["lower"] for r in got] == pytest.approx(list(edges[:-1]))
    assert [r["upper"] for r in got] == pytest.approx(list(edges[1:]))
    assert sum(r["count"] for r in got) == len(values)


def test_equal_width_histogram_empty_input(spark):
    assert equal_width_histogram(spark.createDataFrame([], "x double"), "x").count() == 0


def test_fixed_bins_edges(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.0, 1.99, 2.0, 9.99, 10.0, 10.5, float("nan"), None]], "r double")
    got = {r["bin"]: r["n"] for r in fixed_bin_histogram(df, "r", 1.0, 10.0, 9, "n").collect()}
    assert got == {0: 2, 1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 2}


def test_approx_quantiles_within_rank_error(spark):
    values = list(range(1000))
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    for r in approx_quantiles(df, "x", [0.01, 0.5, 0.99]).collect():
        assert abs(r["value"] - r["p"] * 1000) <= 0.01 * 1000
