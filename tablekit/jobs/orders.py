"""Order-line jobs over the ``order_lines`` table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.jobs.outputs import deliver
from tablekit.plans import current, erasure, orders, store
from tablekit.session import application_dir, work_dir
from tablekit.sources.tables import read_table, table_path


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of all years, from the raw table as it is now."""
    return orders.clean_order_lines(raw_lines(spark, tables_dir))


def report_lines(spark: SparkSession, tables_dir: str, year: int = orders.REPORT_YEAR) -> DataFrame:
    """Clean lines of ``year``, from the raw table as it is now.

    The first report of an application cleans the table into a store; later ones compare the size
    and time of the table's files with it and clean only what changed since."""
    table = table_path(tables_dir, "order_lines")
    store = application_dir(spark, f"clean-lines-{hashlib.sha256(table.encode()).hexdigest()[:16]}")
    kept = current.refresh_lines(spark, table, store, lambda session, files: session.read.parquet(*files))
    return kept.lines.where(F.col("year") == year)


def clean_order_lines(spark, tables_dir):
    """Typed, filtered and enriched order lines (all years, repeats kept), cleaned from
    the raw table."""
    return orders.clean_order_lines(raw_lines(spark, tables_dir))


def dedup_order_lines(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.dedup_order_lines` over the stored tables."""
    return orders.dedup_order_lines(raw_lines(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.monthly_revenue` over the stored tables."""
    return orders.monthly_revenue(report_lines(spark, tables_dir))


def top_cities_by_units(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.top_cities_by_units` over the stored tables."""
    return orders.top_cities_by_units(report_lines(spark, tables_dir))


def lines_per_hour(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.lines_per_hour` over the stored tables."""
    return orders.lines_per_hour(report_lines(spark, tables_dir))


def multi_product_orders_per_hour(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.multi_product_orders_per_hour` over the stored tables."""
    return orders.multi_product_orders_per_hour(report_lines(spark, tables_dir))


def ny_multi_product_baskets(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.multi_product_baskets` over the stored tables."""
    return orders.multi_product_baskets(report_lines(spark, tables_dir), "NY")


def address_parts(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.address_parts_report` over the stored tables."""
    return orders.address_parts_report(raw_lines(spark, tables_dir))


def order_time_parse(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.order_time_parse_report` over the stored tables."""
    return orders.order_time_parse_report(raw_lines(spark, tables_dir))


def revenue_by_state_month(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.revenue_by_state_month` over the stored tables."""
    return orders.revenue_by_state_month(report_lines(spark, tables_dir))


def revenue_by_city_state(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.revenue_by_city_state` over the stored tables."""
    return orders.revenue_by_city_state(report_lines(spark, tables_dir))


def product_revenue_2019(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.product_revenue` over the stored tables."""
    return orders.product_revenue(report_lines(spark, tables_dir))


def top_products_per_month(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.top_products_per_month` over the stored tables."""
    return orders.top_products_per_month(report_lines(spark, tables_dir))


def basket_size_distribution(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.basket_size_distribution` over the stored tables."""
    return orders.basket_size_distribution(report_lines(spark, tables_dir))


def product_pair_counts(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.product_pair_counts` over the stored tables."""
    return orders.product_pair_counts(report_lines(spark, tables_dir))


def product_pair_rules(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.product_pair_rules` over the stored tables."""
    return orders.product_pair_rules(report_lines(spark, tables_dir))


def orders_by_weekday_hour(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.orders_by_weekday_hour` over the stored tables."""
    return orders.orders_by_weekday_hour(report_lines(spark, tables_dir))


def repeat_customer_addresses(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.repeat_customer_addresses` over the stored tables."""
    return orders.repeat_customer_addresses(report_lines(spark, tables_dir))


def order_totals(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.order_totals` over the stored tables."""
    return orders.order_totals(report_lines(spark, tables_dir))


def daily_revenue(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.daily_revenue` over the stored tables."""
    return orders.daily_revenue(report_lines(spark, tables_dir))


def describe_order_lines(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.describe_order_lines` over the stored tables."""
    return orders.describe_order_lines(report_lines(spark, tables_dir))


def approx_line_value_quantiles(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.approx_line_value_quantiles` over the stored tables."""
    return orders.approx_line_value_quantiles(report_lines(spark, tables_dir))


def approx_distinct_orders_per_city(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.approx_distinct_orders_per_city` over the stored tables."""
    return orders.approx_distinct_orders_per_city(report_lines(spark, tables_dir))


def number_order_lines(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.number_order_lines` over the stored tables, with at most about
    a million lines to a sorted part."""
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), raw_lines(spark, tables_dir).count() // 1_000_000)
    return orders.number_order_lines(clean_lines(spark, tables_dir), parts)


def order_lines_quality_by_file(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.quality_by_file` over the stored tables."""
    return orders.quality_by_file(raw_lines(spark, tables_dir))


def late_lines_by_file(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.late_lines_by_file` over the stored tables."""
    return orders.late_lines_by_file(raw_lines(spark, tables_dir))


def quarantine_order_lines(spark, tables_dir, output_dir=None):
    """Stores ``accepted`` (as clean lines) and ``rejected`` (with their reason) with their counts
    under ``output_dir``, checks that together they account for every input line, and returns
    the rejected lines."""
    raw = raw_lines(spark, tables_dir)
    accepted, rejected = orders.split_valid_lines(raw)
    made = deliver(spark, "quarantine", {"accepted": accepted, "rejected": rejected}, folder=output_dir)
    if sum(made[name].count() for name in ("accepted", "rejected")) != raw.count():
        raise AssertionError("accepted and rejected lines do not add up to the input lines")
    return made["rejected"]


def recover_order_lines(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.recover_order_lines` over the stored tables."""
    return orders.recover_order_lines(raw_lines(spark, tables_dir))


def address_retention(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.address_retention` over the stored tables."""
    return orders.address_retention(report_lines(spark, tables_dir))


def erase_addresses(spark, tables_dir, addresses=None, output_dir=None):
    """Publishes the order store under ``output_dir``, erases ``addresses`` from it (by default those
    of orders whose number ends in 00) and returns what was erased per month."""
    folder = output_dir or work_dir(spark, "erasure")
    path = store.publish_order_lines(spark, raw_lines(spark, tables_dir), f"{folder}/store").store
    return erasure.erase_addresses(spark, path, erasure.addresses_of_orders(spark, path) if addresses is None else addresses)


def publish_order_lines(spark, tables_dir, output_dir=None):
    """Replaces the year-month store ``output_dir/store`` by the clean lines, reports their number
    as the table ``output_dir/counts`` and returns the store read back from its root."""
    folder = output_dir or work_dir(spark, "order-store")
    published = store.publish_order_lines(spark, raw_lines(spark, tables_dir), f"{folder}/store")
    deliver(spark, "order-store", {}, {"cleaned_rows": published.cleaned_rows}, folder)
    return store.read_store(spark, published.store)


def sales_reports(spark, tables_dir, output_dir=None):
    """Runs the whole sales job: the store, the cleaned row count and every report are kept under
    ``output_dir``, each by its name; returns monthly revenue."""
    folder = output_dir or work_dir(spark, "sales-reports")
    made = store.sales_reports(spark, raw_lines(spark, tables_dir), f"{folder}/store")
    reports = {name: table for name, table in vars(made).items() if isinstance(table, DataFrame)}
    return deliver(spark, "sales-reports", reports, {"cleaned_rows": made.cleaned_rows}, folder)["monthly_revenue"]


def refresh_late_partitions(spark, tables_dir):
    """Loads files up to December 2019 into a new store, merges the later files, checks
    that merging them again is a no-op, and returns the final store."""
    target = work_dir(spark, "order-store")
    raw = raw_lines(spark, tables_dir)
    final = store.refresh_late_partitions(spark, raw, target)
    if store.merge_late_files(spark, raw.where(raw.file_name > "orders_2019_12.csv"), target) != 0:
        raise AssertionError("merging the same files again changed the store")
    return final


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

# Clean order lines, as a CTE named clean_lines over the order_lines table.
CLEAN_LINES_CTE = r"""
WITH typed AS (
  SELECT order_id, product,
         CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS quantity,
         CASE WHEN regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(price AS DOUBLE) END AS price,
         order_date, address, received_at, file_name
  FROM order_lines
), complete AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    AND order_date IS NOT NULL AND address IS NOT NULL AND order_id <> 'Order ID'
), parts AS (
  SELECT *, string_split(address, ', ') AS addr,
         regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$',
                        ['m', 'd', 'y', 'h', 'mi', 's']) AS t
  FROM complete
), stamped AS (
  SELECT *,
         CASE WHEN regexp_full_match(order_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?')
              THEN try(make_timestamp(
                     CASE WHEN length(t.y) = 4 THEN CAST(t.y AS INTEGER)
                          WHEN CAST(t.y AS INTEGER) < 69 THEN 2000 + CAST(t.y AS INTEGER)
                          ELSE 1900 + CAST(t.y AS INTEGER) END,
                     CAST(t.m AS INTEGER), CAST(t.d AS INTEGER), CAST(t.h AS INTEGER), CAST(t.mi AS INTEGER),
                     CAST(CASE WHEN t.s = '' THEN '0' ELSE t.s END AS INTEGER))) END AS ts0
  FROM parts
), clean_lines AS (
  SELECT order_id, product, quantity, price, order_date, address,
         addr[2] AS city, string_split(addr[3], ' ')[1] AS state, string_split(addr[3], ' ')[2] AS zip,
         CASE WHEN CAST(CASE WHEN t.s = '' THEN '0' ELSE t.s END AS INTEGER) < 60 THEN ts0 END AS order_ts,
         CAST(year(CASE WHEN CAST(CASE WHEN t.s = '' THEN '0' ELSE t.s END AS INTEGER) < 60 THEN ts0 END) AS INTEGER) AS year,
         CAST(month(CASE WHEN CAST(CASE WHEN t.s = '' THEN '0' ELSE t.s END AS INTEGER) < 60 THEN ts0 END) AS INTEGER) AS month,
         received_at, file_name
  FROM stamped
), report_lines AS (
  SELECT * FROM clean_lines WHERE year = 2019
)
"""

CLEAN_COLUMN_LIST = "order_id, product, quantity, price, order_date, address, city, state, zip, order_ts, year, month"
REVENUE = "CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(20,6))) AS DOUBLE)"

CLEAN_ORDER_LINES_SQL = CLEAN_LINES_CTE + f"SELECT {CLEAN_COLUMN_LIST} FROM clean_lines"

MONTHLY_REVENUE_SQL = CLEAN_LINES_CTE + f"""
SELECT month, {REVENUE} AS revenue FROM report_lines GROUP BY month ORDER BY revenue DESC"""

TOP_CITIES_BY_UNITS_SQL = CLEAN_LINES_CTE + """
SELECT city, CAST(SUM(quantity) AS BIGINT) AS units FROM report_lines GROUP BY city
ORDER BY units DESC, city ASC NULLS FIRST LIMIT 10"""

LINES_PER_HOUR_SQL = CLEAN_LINES_CTE + """
SELECT CAST(hour(order_ts) AS INTEGER) AS hour, COUNT(*) AS lines FROM report_lines
WHERE product IS NOT NULL GROUP BY 1 ORDER BY 1"""

MULTI_PRODUCT_ORDERS_PER_HOUR_SQL = CLEAN_LINES_CTE + """
SELECT hour, COUNT(*) AS orders FROM (
  SELECT order_id, CAST(hour(order_ts) AS INTEGER) AS hour FROM report_lines
  GROUP BY 1, 2 HAVING COUNT(DISTINCT product) >= 2) g
GROUP BY hour ORDER BY hour"""

NY_MULTI_PRODUCT_BASKETS_SQL = CLEAN_LINES_CTE + """
SELECT order_id, list_sort(list(DISTINCT product)) AS products FROM report_lines
WHERE state = 'NY' GROUP BY order_id HAVING COUNT(DISTINCT product) >= 2"""

ADDRESS_PARTS_SQL = """
SELECT address, string_split(address, ', ')[2] AS city,
       string_split(string_split(address, ', ')[3], ' ')[1] AS state,
       string_split(string_split(address, ', ')[3], ' ')[2] AS zip
FROM (SELECT DISTINCT address FROM order_lines WHERE address IS NOT NULL) a"""

REVENUE_BY_STATE_MONTH_SQL = CLEAN_LINES_CTE + f"""
SELECT state, month, {REVENUE} AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(DISTINCT order_id) AS orders
FROM report_lines GROUP BY state, month"""

REVENUE_BY_CITY_STATE_SQL = CLEAN_LINES_CTE + f"""
SELECT city, state, CAST(SUM(quantity) AS BIGINT) AS units, {REVENUE} AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM report_lines GROUP BY city, state"""

PRODUCT_REVENUE_2019_SQL = CLEAN_LINES_CTE + f"""
SELECT product, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, {REVENUE} AS revenue,
       COUNT(DISTINCT order_id) AS orders
FROM report_lines GROUP BY product"""

TOP_PRODUCTS_PER_MONTH_SQL = CLEAN_LINES_CTE + """
SELECT month, rank, product, units FROM (
  SELECT month, product, units,
         CAST(row_number() OVER (PARTITION BY month ORDER BY units DESC, product) AS INTEGER) AS rank
  FROM (SELECT month, product, CAST(SUM(quantity) AS BIGINT) AS units FROM report_lines GROUP BY 1, 2) u) r
WHERE rank <= 3"""

BASKET_SIZE_DISTRIBUTION_SQL = CLEAN_LINES_CTE + """
SELECT CAST(products AS INTEGER) AS products, COUNT(*) AS orders FROM (
  SELECT order_id, COUNT(DISTINCT product) AS products FROM report_lines GROUP BY order_id) o
GROUP BY 1"""

PRODUCT_PAIR_COUNTS_SQL = CLEAN_LINES_CTE + """
, members AS (SELECT DISTINCT order_id, product FROM report_lines)
SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS orders
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY 1, 2"""

PRODUCT_PAIR_RULES_SQL = CLEAN_LINES_CTE + """
, members AS (SELECT DISTINCT order_id, product FROM report_lines),
  total AS (SELECT CAST(COUNT(DISTINCT order_id) AS DOUBLE) AS t FROM members),
  holding AS (SELECT product, COUNT(*) AS n FROM members GROUP BY product),
  together AS (
    SELECT a.product AS antecedent, b.product AS consequent, COUNT(*) AS orders
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.product <> b.product
    GROUP BY 1, 2)
SELECT antecedent, consequent, orders, orders / t AS support, orders / ha.n AS confidence,
       (orders / ha.n) / (hc.n / t) AS lift
FROM together JOIN holding ha ON ha.product = antecedent JOIN holding hc ON hc.product = consequent, total"""

ORDERS_BY_WEEKDAY_HOUR_SQL = CLEAN_LINES_CTE + """
SELECT CAST(isodow(order_ts) AS INTEGER) AS weekday, CAST(hour(order_ts) AS INTEGER) AS hour,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders
FROM report_lines GROUP BY 1, 2"""

REPEAT_CUSTOMER_ADDRESSES_SQL = CLEAN_LINES_CTE + f"""
SELECT address, COUNT(DISTINCT order_id) AS orders, {REVENUE} AS revenue
FROM report_lines GROUP BY address HAVING COUNT(DISTINCT order_id) >= 2"""

SCORE_CUSTOMERS_SQL = CLEAN_LINES_CTE + f"""
, customers AS (
  SELECT address, MAX(order_ts) AS last_order, COUNT(DISTINCT order_id) AS orders, {REVENUE} AS revenue
  FROM report_lines GROUP BY address)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM customers"""

ORDER_TOTALS_SQL = CLEAN_LINES_CTE + f"""
, firsts AS (
  SELECT order_id, city, state FROM (
    SELECT order_id, city, state,
           row_number() OVER (PARTITION BY order_id ORDER BY order_ts, city ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM report_lines) r WHERE rn = 1)
SELECT t.order_id, lines, products, units, value, first_ts, f.city, f.state FROM (
  SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product) AS products, CAST(SUM(quantity) AS BIGINT) AS units,
         {REVENUE} AS value, MIN(order_ts) AS first_ts
  FROM report_lines GROUP BY order_id) t JOIN firsts f ON f.order_id = t.order_id"""

DAILY_REVENUE_SQL = CLEAN_LINES_CTE + f"""
SELECT CAST(order_ts AS DATE) AS day, {REVENUE} AS revenue, COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders
FROM report_lines GROUP BY 1"""

DEDUP_ORDER_LINES_SQL = CLEAN_LINES_CTE.replace("FROM order_lines", "FROM (SELECT DISTINCT * FROM order_lines) d") + (
    f"SELECT {CLEAN_COLUMN_LIST} FROM clean_lines"
)

LATE_LINES_BY_FILE_SQL = CLEAN_LINES_CTE + """
, flagged AS (
  SELECT file_name, received_at, order_ts,
         order_ts IS NOT NULL AND year * 12 + month <
           CAST(regexp_extract(file_name, '^orders_([0-9]{4})_([0-9]{2})\\.csv$', 1) AS INTEGER) * 12
           + CAST(regexp_extract(file_name, '^orders_([0-9]{4})_([0-9]{2})\\.csv$', 2) AS INTEGER) AS late
  FROM clean_lines)
SELECT file_name, COUNT(*) AS lines, CAST(SUM(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       MAX(CASE WHEN late THEN epoch_us(received_at - order_ts) / 86400000000.0 END) AS max_delay_days
FROM flagged GROUP BY file_name"""

ORDER_TIME_PARSE_SQL = r"""
WITH d AS (SELECT DISTINCT order_date FROM order_lines WHERE order_date IS NOT NULL),
t AS (
  SELECT order_date,
         regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$',
                        ['m', 'd', 'y', 'h', 'mi', 's']) AS tp
  FROM d)
SELECT order_date,
       CASE WHEN regexp_full_match(order_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?')
                 AND CAST(CASE WHEN tp.s = '' THEN '0' ELSE tp.s END AS INTEGER) < 60
            THEN try(make_timestamp(
                   CASE WHEN length(tp.y) = 4 THEN CAST(tp.y AS INTEGER)
                        WHEN CAST(tp.y AS INTEGER) < 69 THEN 2000 + CAST(tp.y AS INTEGER)
                        ELSE 1900 + CAST(tp.y AS INTEGER) END,
                   CAST(tp.m AS INTEGER), CAST(tp.d AS INTEGER), CAST(tp.h AS INTEGER), CAST(tp.mi AS INTEGER),
                   CAST(CASE WHEN tp.s = '' THEN '0' ELSE tp.s END AS INTEGER))) END AS order_ts
FROM t"""

PUBLISH_ORDER_LINES_SQL = CLEAN_ORDER_LINES_SQL
SALES_REPORTS_SQL = MONTHLY_REVENUE_SQL
REFRESH_LATE_PARTITIONS_SQL = CLEAN_ORDER_LINES_SQL

# Raw lines with their first rejection reason (NULL when accepted).
QUARANTINE_ORDER_LINES_SQL = r"""
WITH t AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(price AS DOUBLE) END AS p,
    regexp_extract(order_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?$',
                   ['m', 'd', 'y', 'h', 'mi', 's']) AS tp
  FROM order_lines
), d AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_date, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})(:[0-9]{2})?')
              AND CAST(CASE WHEN tp.s = '' THEN '0' ELSE tp.s END AS INTEGER) < 60
         THEN try(make_timestamp(
                CASE WHEN length(tp.y) = 4 THEN CAST(tp.y AS INTEGER)
                     WHEN CAST(tp.y AS INTEGER) < 69 THEN 2000 + CAST(tp.y AS INTEGER)
                     ELSE 1900 + CAST(tp.y AS INTEGER) END,
                CAST(tp.m AS INTEGER), CAST(tp.d AS INTEGER), CAST(tp.h AS INTEGER), CAST(tp.mi AS INTEGER),
                CAST(CASE WHEN tp.s = '' THEN '0' ELSE tp.s END AS INTEGER))) END AS ts
  FROM t
), r AS (
  SELECT order_id, product, quantity, price, order_date, address, received_at, file_name,
    CASE WHEN order_id IS NULL AND product IS NULL AND quantity IS NULL AND price IS NULL AND order_date IS NULL AND address IS NULL THEN 'blank'
         WHEN order_id = 'Order ID' THEN 'header'
         WHEN order_id IS NULL OR product IS NULL OR quantity IS NULL OR price IS NULL OR order_date IS NULL OR address IS NULL THEN 'missing_field'
         WHEN q IS NULL THEN 'bad_quantity'
         WHEN p IS NULL THEN 'bad_price'
         WHEN ts IS NULL THEN 'bad_date' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL"""

ORDER_LINES_QUALITY_BY_FILE_SQL = QUARANTINE_ORDER_LINES_SQL.replace(
    "SELECT * FROM r WHERE reason IS NOT NULL", ""
).replace("         WHEN ts IS NULL THEN 'bad_date' END AS reason", "         END AS reason, ts") + """
, k AS (
  SELECT *, CASE WHEN reason = 'blank' THEN 'blank' WHEN reason = 'header' THEN 'header'
                 WHEN reason = 'missing_field' THEN 'incomplete' WHEN reason IS NOT NULL THEN 'bad_number' ELSE 'clean' END AS k
  FROM r),
  rep AS (SELECT file_name, SUM(n - 1) AS repeated FROM (
    SELECT file_name, COUNT(*) AS n FROM order_lines
    GROUP BY order_id, product, quantity, price, order_date, address, received_at, file_name) g GROUP BY file_name)
SELECT k.file_name, COUNT(*) AS lines,
  COUNT(*) FILTER (WHERE k = 'header') AS header_lines, COUNT(*) FILTER (WHERE k = 'blank') AS blank_lines,
  COUNT(*) FILTER (WHERE k = 'incomplete') AS incomplete_lines, COUNT(*) FILTER (WHERE k = 'bad_number') AS bad_number_lines,
  COUNT(*) FILTER (WHERE k = 'clean') AS clean_lines, COUNT(*) FILTER (WHERE k = 'clean' AND ts IS NULL) AS bad_date_lines,
  CAST(MAX(rep.repeated) AS BIGINT) AS repeated_lines
FROM k JOIN rep ON rep.file_name = k.file_name GROUP BY k.file_name"""

STREAM_CLEAN_ORDER_LINES_SQL = CLEAN_ORDER_LINES_SQL
STREAM_DEDUP_ORDER_LINES_SQL = DEDUP_ORDER_LINES_SQL

STREAM_PRODUCT_TOTALS_SQL = CLEAN_LINES_CTE + f"""
SELECT product, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units, {REVENUE} AS revenue
FROM clean_lines GROUP BY product"""

STREAM_LATE_LINES_SQL = CLEAN_LINES_CTE + """
SELECT order_id, product, order_ts, received_at, file_name, epoch_us(received_at - order_ts) / 86400000000.0 AS delay_days
FROM clean_lines WHERE order_ts IS NOT NULL AND epoch_us(received_at - order_ts) / 86400000000.0 > 7"""

# Files arrive in name order; a file's lines ordered before (latest time of all earlier
# files minus 24 hours) are dropped.
STREAM_HOURLY_REVENUE_SQL = CLEAN_LINES_CTE + f"""
, per_file AS (
  SELECT file_name, MAX(order_ts) AS mx FROM (SELECT DISTINCT file_name FROM order_lines) f
  LEFT JOIN clean_lines USING (file_name) GROUP BY file_name),
  marks AS (
  SELECT file_name, MAX(mx) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 24 HOUR AS wm
  FROM per_file)
SELECT date_trunc('hour', order_ts) AS window_start, date_trunc('hour', order_ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS lines, {REVENUE} AS revenue
FROM clean_lines JOIN marks USING (file_name)
WHERE order_ts IS NOT NULL AND (wm IS NULL OR order_ts >= wm)
GROUP BY 1, 2"""


def order_value_histogram(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.order_value_histogram` over the stored tables."""
    return orders.order_value_histogram(report_lines(spark, tables_dir))


def city_month_units(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.city_month_units` over the stored tables."""
    return orders.city_month_units(report_lines(spark, tables_dir))


CITY_MONTH_UNITS_SQL = CLEAN_LINES_CTE + "SELECT city, state, " + ", ".join(
    f"CAST(coalesce(SUM(quantity) FILTER (WHERE month = {m}), 0) AS BIGINT) AS m{m:02d}" for m in range(1, 13)
) + " FROM report_lines GROUP BY city, state"

ORDER_VALUE_HISTOGRAM_SQL = CLEAN_LINES_CTE + f"""
, v AS (SELECT order_id, {REVENUE} AS x FROM report_lines GROUP BY order_id),
r AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20)),
c AS (SELECT CAST(least(floor((x - lo) / ((hi - lo) / 20)), 19) AS INTEGER) AS bin, COUNT(*) AS n FROM v, r GROUP BY 1)
SELECT b.bin, lo + b.bin * ((hi - lo) / 20) AS lower, lo + b.bin * ((hi - lo) / 20) + (hi - lo) / 20 AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM b CROSS JOIN r LEFT JOIN c ON c.bin = b.bin WHERE r.lo IS NOT NULL"""

DESCRIBE_ORDER_LINES_SQL = CLEAN_LINES_CTE + """
, f AS (SELECT CAST(quantity AS DOUBLE) AS q, price AS p, quantity * price AS v FROM report_lines),
s AS (SELECT COUNT(q) AS cq, AVG(q) AS mq, stddev_samp(q) AS sq, MIN(q) AS lq, quantile_cont(q, [0.25, 0.5, 0.75]) AS qq, MAX(q) AS hq,
             COUNT(p) AS cp, AVG(p) AS mp, stddev_samp(p) AS sp, MIN(p) AS lp, quantile_cont(p, [0.25, 0.5, 0.75]) AS qp, MAX(p) AS hp,
             COUNT(v) AS cv, AVG(v) AS mv, stddev_samp(v) AS sv, MIN(v) AS lv, quantile_cont(v, [0.25, 0.5, 0.75]) AS qv, MAX(v) AS hv
      FROM f)
SELECT 'count' AS statistic, CAST(cq AS DOUBLE) AS quantity, CAST(cp AS DOUBLE) AS price, CAST(cv AS DOUBLE) AS line_value FROM s
UNION ALL SELECT 'mean', mq, mp, mv FROM s
UNION ALL SELECT 'std', sq, sp, sv FROM s
UNION ALL SELECT 'min', lq, lp, lv FROM s
UNION ALL SELECT '25%', qq[1], qp[1], qv[1] FROM s
UNION ALL SELECT '50%', qq[2], qp[2], qv[2] FROM s
UNION ALL SELECT '75%', qq[3], qp[3], qv[3] FROM s
UNION ALL SELECT 'max', hq, hp, hv FROM s"""


def product_month_revenue_share(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.product_month_revenue_share` over the stored tables."""
    return orders.product_month_revenue_share(report_lines(spark, tables_dir))


PRODUCT_MONTH_REVENUE_SHARE_SQL = CLEAN_LINES_CTE + """
, p AS (SELECT month, product, SUM(CAST(quantity AS DECIMAL(10,0)) * CAST(price AS DECIMAL(20,6))) AS v
        FROM report_lines GROUP BY month, product),
  t AS (SELECT month, SUM(v) AS total FROM p GROUP BY month)
SELECT p.month, p.product, CAST(v AS DOUBLE) AS revenue, CAST(v AS DOUBLE) / CAST(total AS DOUBLE) AS share
FROM p JOIN t ON t.month = p.month"""


def score_customers(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.score_customers` over the stored tables."""
    return orders.score_customers(report_lines(spark, tables_dir))


def forecast_product_units(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.forecast_product_units` over the stored tables."""
    return orders.forecast_product_units(report_lines(spark, tables_dir))


def monthly_new_addresses(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.monthly_new_addresses` over the stored tables."""
    return orders.monthly_new_addresses(report_lines(spark, tables_dir))


def repeat_buyer_interval(spark, tables_dir):
    """Runs :func:`tablekit.plans.orders.repeat_buyer_interval` over the stored tables."""
    return orders.repeat_buyer_interval(report_lines(spark, tables_dir))

ADDRESS_RETENTION_SQL = CLEAN_LINES_CTE + """, active AS (SELECT DISTINCT address, month FROM report_lines
), firsts AS (SELECT address, MIN(month) AS first_month FROM active GROUP BY address
), grid AS (SELECT *, CAST(UNNEST(range(13 - first_month)) AS INTEGER) AS months_later FROM firsts)
SELECT first_month, months_later, COUNT(a.month) AS addresses, COUNT(a.month) / COUNT(*) AS share
FROM grid g LEFT JOIN active a ON a.address = g.address AND a.month = first_month + months_later
GROUP BY first_month, months_later"""

ERASE_ADDRESSES_SQL = CLEAN_LINES_CTE + r""", folded AS (
  SELECT year, month, order_id, trim(regexp_replace(lower(address), '\s+', ' ', 'g')) AS place FROM clean_lines
), marked AS (SELECT *, place IN (SELECT place FROM folded WHERE order_id LIKE '%00') AS gone FROM folded)
SELECT year, month, COUNT(*) FILTER (gone) AS lines_erased, COUNT(*) FILTER (NOT gone) AS lines_left FROM marked GROUP BY year, month"""


def _usual(key: str, field: str) -> str:
    return (
        f"usual_{field} AS (SELECT {key}, {field} AS u_{field} FROM complete GROUP BY {key}, {field} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY COUNT(*) DESC, {field}) = 1)"
    )


# The steps from the address to the month are those of clean lines, over recovered ones.
RECOVER_ORDER_LINES_SQL = CLEAN_LINES_CTE.replace("FROM complete", "FROM recovered").replace("received_at, file_name\n  FROM stamped", "filled\n  FROM stamped").replace(
    "), parts AS (", f"""), {_usual("product", "price")}, {_usual("order_id", "order_date")}, {_usual("order_id", "address")}, recovered AS (
  SELECT order_id, product, quantity, COALESCE(price, u_price) AS price, COALESCE(order_date, u_order_date) AS order_date,
         COALESCE(address, u_address) AS address,
         list_filter([CASE WHEN address IS NULL THEN 'address' END, CASE WHEN order_date IS NULL THEN 'order_date' END,
                      CASE WHEN price IS NULL THEN 'price' END], lambda x: x IS NOT NULL) AS filled
  FROM typed LEFT JOIN usual_price USING (product) LEFT JOIN usual_order_date USING (order_id) LEFT JOIN usual_address USING (order_id)
  WHERE order_id <> 'Order ID' AND product IS NOT NULL AND quantity IS NOT NULL
    AND (price IS NULL OR order_date IS NULL OR address IS NULL)
    AND COALESCE(price, u_price) IS NOT NULL AND COALESCE(order_date, u_order_date) IS NOT NULL AND COALESCE(address, u_address) IS NOT NULL
), parts AS (""") + f"SELECT {CLEAN_COLUMN_LIST}, filled FROM clean_lines"
