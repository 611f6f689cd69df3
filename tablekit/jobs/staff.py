"""Staff-sales jobs over the ``staff_sales`` table."""

from __future__ import annotations

from tablekit.jobs.outputs import deliver
from tablekit.plans import staff
from tablekit.sources.tables import read_table


def _staff(spark, tables_dir):
    return read_table(spark, tables_dir, "staff_sales")


def clean_staff_sales(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.clean_staff_sales` over the stored tables."""
    return staff.clean_staff_sales(_staff(spark, tables_dir))


def classify_staff_sales(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.classify_staff_sales` over the stored tables."""
    return staff.classify_staff_sales(spark, _staff(spark, tables_dir), verify=True)


def profile_staff_sales(spark, tables_dir, output_dir=None):
    """Stores the ``statistics`` and the ``units_histogram`` under ``output_dir``; returns the statistics."""
    return deliver(spark, "staff-profile", vars(staff.profile_staff_sales(_staff(spark, tables_dir))), folder=output_dir)["statistics"]


def units_histogram(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.units_histogram` over the stored tables."""
    return staff.units_histogram(_staff(spark, tables_dir))


def staff_null_count_profile(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.null_count_profile` over the stored tables."""
    return staff.null_count_profile(_staff(spark, tables_dir))


def units_band_counts(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.units_band_counts` over the stored tables."""
    return staff.units_band_counts(_staff(spark, tables_dir))


def staff_sales_by_city(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.staff_sales_by_city` over the stored tables."""
    return staff.staff_sales_by_city(staff.clean_staff_sales(_staff(spark, tables_dir)))


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

NULLS = "(CAST(name IS NULL AS INTEGER) + CAST(units IS NULL AS INTEGER) + CAST(amount IS NULL AS INTEGER) " \
        "+ CAST(city IS NULL AS INTEGER) + CAST(code IS NULL AS INTEGER))"

CLEAN_STAFF_CTE = f"""
WITH survivors AS (SELECT * FROM staff_sales WHERE {NULLS} <= 3),
stats AS (SELECT CAST(coalesce(round_even(AVG(units), 0), 0) AS INTEGER) AS mean_units,
                 CAST(coalesce(MIN(amount), 0) AS INTEGER) AS min_amount FROM survivors),
clean_staff AS (
  SELECT coalesce(name, 'Empleado') AS name, coalesce(units, mean_units) AS units,
         coalesce(amount, min_amount) AS amount, coalesce(city, 'C.V.') AS city, coalesce(code, 'XYZ') AS code
  FROM survivors, stats)
"""

CLEAN_STAFF_SALES_SQL = CLEAN_STAFF_CTE + "SELECT name, units, amount, city, code FROM clean_staff"

STAFF_SALES_BY_CITY_SQL = CLEAN_STAFF_CTE + """
SELECT city, COUNT(*) AS rows, CAST(SUM(units) AS BIGINT) AS units, CAST(SUM(amount) AS BIGINT) AS amount
FROM clean_staff GROUP BY city"""

BAND = ("CASE WHEN units IS NULL THEN 'Desconocido' WHEN units < 4 THEN 'Bajo' "
        "WHEN units < 8 THEN 'Medio' ELSE 'Alto' END")

CLASSIFY_STAFF_SALES_SQL = f"""
SELECT name, units, amount, city, code, {BAND} AS units_band FROM (
  SELECT coalesce(name, 'Empleado') AS name, coalesce(units, 0) AS units, coalesce(amount, 0) AS amount,
         coalesce(city, 'C.V.') AS city, coalesce(code, 'XYZ') AS code FROM staff_sales) f"""

UNITS_BAND_COUNTS_SQL = f"""
SELECT b.band, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (VALUES ('Bajo'), ('Medio'), ('Alto'), ('Desconocido')) b(band)
LEFT JOIN (SELECT {BAND} AS band, COUNT(*) AS rows FROM staff_sales GROUP BY 1) c ON c.band = b.band"""

STAFF_NULL_COUNT_PROFILE_SQL = f"""
SELECT CAST(n.range AS INTEGER) AS nulls, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM range(6) n LEFT JOIN (SELECT {NULLS} AS nulls, COUNT(*) AS rows FROM staff_sales GROUP BY 1) c
ON c.nulls = n.range"""

UNITS_HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(coalesce(units, 0) AS DOUBLE) AS x FROM staff_sales),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(8)),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 8)), 7) AS INTEGER) AS bin, COUNT(*) AS n FROM v, r GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 8) AS lower, lo + b.bin * ((hi - lo) / 8) + (hi - lo) / 8 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin WHERE r.lo IS NOT NULL"""

PROFILE_STAFF_SALES_SQL = """
WITH f AS (SELECT CAST(coalesce(units, 0) AS DOUBLE) AS u, CAST(coalesce(amount, 0) AS DOUBLE) AS a FROM staff_sales),
s AS (SELECT COUNT(u) AS cu, AVG(u) AS mu, stddev_samp(u) AS su, MIN(u) AS lu,
             quantile_cont(u, [0.25, 0.5, 0.75]) AS qu, MAX(u) AS hu,
             COUNT(a) AS ca, AVG(a) AS ma, stddev_samp(a) AS sa, MIN(a) AS la,
             quantile_cont(a, [0.25, 0.5, 0.75]) AS qa, MAX(a) AS ha FROM f)
SELECT 'count' AS statistic, CAST(cu AS DOUBLE) AS units, CAST(ca AS DOUBLE) AS amount FROM s
UNION ALL SELECT 'mean', mu, ma FROM s
UNION ALL SELECT 'std', su, sa FROM s
UNION ALL SELECT 'min', lu, la FROM s
UNION ALL SELECT '25%', qu[1], qa[1] FROM s
UNION ALL SELECT '50%', qu[2], qa[2] FROM s
UNION ALL SELECT '75%', qu[3], qa[3] FROM s
UNION ALL SELECT 'max', hu, ha FROM s"""


def staff_code_conflicts(spark, tables_dir):
    """Runs :func:`tablekit.plans.staff.code_conflicts` over the stored tables."""
    return staff.code_conflicts(_staff(spark, tables_dir))


STAFF_CODE_CONFLICTS_SQL = """
SELECT code, COUNT(*) AS names, list_sort(list(name)) AS name_list FROM (
  SELECT DISTINCT code, name FROM staff_sales WHERE code IS NOT NULL AND name IS NOT NULL) d
GROUP BY code HAVING COUNT(*) > 1"""
