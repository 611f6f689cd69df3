"""Retail order lines: typing, cleaning, validation and the sales reports.

Raw lines arrive as monthly CSV exports with six text fields. Cleaning types quantity and
price, drops incomplete lines and header lines repeated inside the files, splits the
address and parses the order time. Reports run over the cleaned lines of one year.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tablekit.functions.text import (
    address_parts,
    parse_decimal_text,
    parse_int_text,
    parse_order_time,
)
from tablekit.operators.cleaning import drop_header_rows, drop_incomplete, normalize_names
from tablekit.operators.columns import exact_sum, line_value
from tablekit.operators.pairs import GROUP, group_members, group_pairs, pair_counts
from tablekit.operators.profiling import approx_quantiles, describe_numeric
from tablekit.operators.ranking import dense_row_id, top_k, top_per_group
from tablekit.session import checkpoint_root
from tablekit.sources.files import scan_csv_typed

# Header line of the CSV exports, in file order.
EXPORT_HEADER = ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address")
# Our names for the six exported fields, in the same order.
RAW_COLUMNS = ("order_id", "product", "quantity", "price", "order_date", "address")
# Export names once spaces are removed, mapped to our names.
EXPORT_NAMES = dict(zip((h.replace(" ", "") for h in EXPORT_HEADER), RAW_COLUMNS))
# Value of the order id field on a repeated header line.
HEADER_ORDER_ID = EXPORT_HEADER[0]
# Every field is declared as text: the typing rules below decide what a value means.
EXPORT_SCHEMA = StructType([StructField(h, StringType(), True) for h in EXPORT_HEADER])
# Raw lines as stored: the six fields plus arrival metadata.
RAW_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in RAW_COLUMNS]
    + [StructField("received_at", TimestampNTZType(), True), StructField("file_name", StringType(), True)]
)
CLEAN_COLUMNS = (
    "order_id", "product", "quantity", "price", "order_date", "address",
    "city", "state", "zip", "order_ts", "year", "month",
)
CLEAN_SCHEMA_DDL = (
    "order_id string, product string, quantity int, price double, order_date string, "
    "address string, city string, state string, zip string, order_ts timestamp, "
    "year int, month int"
)
REPORT_YEAR = 2019


# ---------------------------------------------------------------- reading and cleaning

def read_order_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder (or glob) of CSV exports with the declared schema; each file's header
    line is skipped, names lose their spaces and are mapped to ours."""
    raw = normalize_names(scan_csv_typed(spark, path, EXPORT_SCHEMA, header=True))
    return raw.withColumnsRenamed(EXPORT_NAMES)


def type_order_lines(raw: DataFrame) -> DataFrame:
    """Quantity as the integer its text is written as, price as its decimal number; any
    other text (``one``, ``N/A``, a header word) becomes NULL."""
    return raw.withColumns({"quantity": parse_int_text("quantity"), "price": parse_decimal_text("price")})


def enrich_order_lines(typed: DataFrame) -> DataFrame:
    """Add city, state and ZIP from the address, and the order time with its year and month."""
    parts = address_parts("address")
    ts = parse_order_time("order_date")
    return typed.withColumns(
        {
            "city": parts["city"],
            "state": parts["state"],
            "zip": parts["zip"],
            "order_ts": ts,
        }
    ).withColumns({"year": F.year("order_ts"), "month": F.month("order_ts")})


def clean_order_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed, filtered and enriched order lines.

    Lines with a NULL in any of the six fields are dropped (after typing, so unreadable
    numbers count as missing), then header lines repeated in the data. Lines whose date
    does not parse stay, with NULL time, year and month. Repeats stay. ``keep`` names
    extra raw columns to carry along, such as ``received_at`` and ``file_name``.
    """
    typed = type_order_lines(raw.select(*RAW_COLUMNS, *keep))
    complete = drop_header_rows(drop_incomplete(typed, RAW_COLUMNS), "order_id", HEADER_ORDER_ID)
    return enrich_order_lines(complete).select(*CLEAN_COLUMNS, *keep)


def recover_order_lines(raw: DataFrame) -> DataFrame:
    """Lines that cleaning drops for a missing field, with the gap filled from clean lines.

    A missing price becomes the usual one of the product; a missing date or address becomes the
    usual one of the order (the most frequent value, ties to the smallest). Order number, product
    and quantity are never guessed, and lines that stay incomplete are left out. ``filled``
    names the fields that were filled, in alphabetical order; the other columns are those of
    :func:`clean_order_lines`.
    """
    typed = type_order_lines(raw.select(*RAW_COLUMNS))
    named = typed.where("order_id IS NOT NULL AND product IS NOT NULL AND quantity IS NOT NULL").where(F.col("order_id") != HEADER_ORDER_ID)
    complete = F.col("price").isNotNull() & F.col("order_date").isNotNull() & F.col("address").isNotNull()
    good, gaps = named.where(complete), named.where(~complete)
    # Few orders have a gap; only their lines are counted.
    siblings = good.join(gaps.where("order_date IS NULL OR address IS NULL").select("order_id").distinct(), "order_id", "left_semi")
    sources = {"price": (good, "product"), "order_date": (siblings, "order_id"), "address": (siblings, "order_id")}
    filled = gaps
    for field, (lines, key) in sources.items():
        filled = filled.join(_usual_value(lines, key, field), key, "left")
    names = [F.when(F.col(field).isNull(), F.lit(field)) for field in sorted(sources)]
    filled = filled.withColumn("filled", F.array_compact(F.array(*names)))
    filled = filled.withColumns({field: F.coalesce(field, f"usual_{field}") for field in sources}).where(complete)
    return enrich_order_lines(filled).select(*CLEAN_COLUMNS, "filled")


def _usual_value(lines: DataFrame, key: str, field: str) -> DataFrame:
    counts = lines.groupBy(key, field).agg(F.count("*").alias("lines"))
    return counts.groupBy(key).agg(F.min_by(field, F.struct(-F.col("lines"), F.col(field))).alias(f"usual_{field}"))


def lines_of_year(clean: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Clean lines ordered in ``year``; lines without a parsed time are out."""
    return clean.where(F.col("year") == year)


def dedup_order_lines(raw: DataFrame) -> DataFrame:
    """Clean lines after removing exact repeats of raw lines (all columns, NULLs equal)."""
    return clean_order_lines(raw.distinct())


# ---------------------------------------------------------------- the four sales reports

def monthly_revenue(lines: DataFrame) -> DataFrame:
    """(month, revenue): the sum of quantity times price per month, highest first."""
    return (
        lines.groupBy("month")
        .agg(exact_sum(line_value()).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("month"))
    )


def top_cities_by_units(lines: DataFrame, k: int = 10, extra_keys: Sequence[str] = ()) -> DataFrame:
    """(city, units) for the ``k`` cities selling most units; towns are grouped by name
    alone unless ``extra_keys`` (such as ``state``) are given; ties go to the smaller name."""
    totals = lines.groupBy("city", *extra_keys).agg(F.sum("quantity").cast("long").alias("units"))
    return top_k(totals, [F.col("units").desc(), F.col("city").asc_nulls_first()], k)


def lines_per_hour(lines: DataFrame) -> DataFrame:
    """(hour, lines) for lines with a product, per hour of day; empty hours are omitted."""
    return (
        lines.where(F.col("product").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy(F.hour("order_ts").alias("hour"))
        .agg(F.count("*").alias("lines"))
        .orderBy("hour")
    )


def multi_product_orders_per_hour(lines: DataFrame) -> DataFrame:
    """(hour, orders): per hour of day, the orders holding at least two distinct products."""
    per_order = (
        lines.where(F.col("order_ts").isNotNull())
        .select("order_id", F.hour("order_ts").alias("hour"), "product")
        .distinct()
        .groupBy("order_id", "hour")
        .agg(F.count("*").alias("products"))
    )
    return (
        per_order.where(F.col("products") >= 2)
        .groupBy("hour")
        .agg(F.count("*").alias("orders"))
        .orderBy("hour")
    )


def multi_product_baskets(lines: DataFrame, state: str | None = "NY") -> DataFrame:
    """(order_id, products): orders in ``state`` with at least two distinct products, the
    products as a sorted array. Products are de-duplicated before grouping, so repeated
    lines never enlarge a group."""
    scoped = lines if state is None else lines.where(F.col("state") == state)
    return (
        scoped.select("order_id", "product")
        .distinct()
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .where(F.size("products") >= 2)
    )


# ---------------------------------------------------------------- further reports

def revenue_by_state_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy("state", "month").agg(
        exact_sum(line_value()).alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count_distinct("order_id").alias("orders"),
    )


def revenue_by_city_state(lines: DataFrame) -> DataFrame:
    return lines.groupBy("city", "state").agg(
        F.sum("quantity").cast("long").alias("units"),
        exact_sum(line_value()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product").agg(
        F.count("*").alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        exact_sum(line_value()).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_products_per_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """(month, rank, product, units): the ``n`` best-selling products of each month."""
    units = lines.groupBy("month", "product").agg(F.sum("quantity").cast("long").alias("units"))
    ranked = top_per_group(units, ["month"], [F.col("units").desc(), F.col("product").asc()], n)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "product", "units")


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """(products, orders): how many orders hold each number of distinct products."""
    sizes = lines.select("order_id", "product").distinct().groupBy("order_id").agg(F.count("*").alias("products"))
    return sizes.groupBy(F.col("products").cast("int").alias("products")).agg(F.count("*").alias("orders"))


def product_pair_counts(lines: DataFrame, max_group_items: int = 2048) -> DataFrame:
    """(product_a, product_b, orders): orders containing both products, product_a < product_b."""
    return pair_counts(lines, ["order_id"], "product", "product_a", "product_b", "orders", max_group_items)


def product_pair_rules(lines: DataFrame, min_orders: int = 1, max_group_items: int = 2048) -> DataFrame:
    """Association rules between two products: orders, support, confidence and lift of
    every ordered pair (antecedent, consequent) bought together in at least
    ``min_orders`` orders."""
    members = group_members(lines, ["order_id"], "product")
    together = (
        group_pairs(members, "a", "b", max_group_items)
        .groupBy("a", "b")
        .agg(F.count("*").alias("orders"))
        .where(F.col("orders") >= min_orders)
    )
    both_ways = together.select(F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "orders").unionByName(
        together.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "orders")
    )
    holding = members.groupBy("item").agg(F.count("*").alias("n"))
    total = members.select(F.count_distinct(GROUP)).scalar().cast("double")
    ante = holding.select(F.col("item").alias("antecedent"), F.col("n").alias("n_ante"))
    cons = holding.select(F.col("item").alias("consequent"), F.col("n").alias("n_cons"))
    return (
        both_ways.join(ante, "antecedent")
        .join(cons, "consequent")
        .select(
            "antecedent",
            "consequent",
            "orders",
            (F.col("orders") / total).alias("support"),
            (F.col("orders") / F.col("n_ante")).alias("confidence"),
            ((F.col("orders") / F.col("n_ante")) / (F.col("n_cons") / total)).alias("lift"),
        )
    )


def orders_by_weekday_hour(lines: DataFrame) -> DataFrame:
    """(weekday, hour, lines, orders) with weekday 1 for Monday to 7 for Sunday."""
    return (
        lines.where(F.col("order_ts").isNotNull())
        .groupBy(
            (F.weekday("order_ts") + 1).cast("int").alias("weekday"),
            F.hour("order_ts").cast("int").alias("hour"),
        )
        .agg(F.count("*").alias("lines"), F.count_distinct("order_id").alias("orders"))
    )


def repeat_customer_addresses(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """(address, orders, revenue) for addresses with at least ``min_orders`` distinct orders."""
    return (
        lines.groupBy("address")
        .agg(F.count_distinct("order_id").alias("orders"), exact_sum(line_value()).alias("revenue"))
        .where(F.col("orders") >= min_orders)
    )


def score_customers(lines: DataFrame, scores: int = 5) -> DataFrame:
    """One row per address: last_order, orders and revenue, and a score from 1 to ``scores`` for
    how recent, how frequent and how valuable its orders are beside those of the others.

    With N addresses, k of which have a strictly smaller value, the score is
    1 + floor(scores * k / N), so equal values score alike. A score therefore only depends on
    ``scores - 1`` order statistics, which are looked up after a distributed sort.
    """
    checkpoint_root(lines.sparkSession)
    customers = lines.groupBy("address").agg(
        F.max("order_ts").alias("last_order"), F.count_distinct("order_id").alias("orders"), exact_sum(line_value()).alias("revenue")
    ).checkpoint()
    n = customers.count()
    places = [-(-i * n // scores) - 1 for i in range(1, scores)]
    measures = {"recency_score": F.unix_micros("last_order"), "frequency_score": F.col("orders"), "monetary_score": F.col("revenue")}

    def score(value: Column) -> Column:
        ordered = dense_row_id(customers.select(value.alias("value")), [F.col("value")], "place")
        below = {r["place"]: r["value"] for r in ordered.where(F.col("place").isin(places)).collect()}
        steps = [F.coalesce((value > below[p]).cast("int"), F.lit(0)) for p in places if n]
        return sum(steps, F.lit(1)).cast("int")

    return customers.select("*", *[score(value).alias(name) for name, value in measures.items()])


def forecast_product_units(lines: DataFrame, days: int = 28) -> DataFrame:
    """(day, product, units, forecast) for the last ``days`` days, forecast from those before.

    A product's forecast is its mean units per day over the whole past, scaled by how the
    sales of all products in the latest ``days`` days of the past compare with the whole past.
    The long past gives steady shares, the recent one the level of the season. Products not
    sold in the past have no rows, and without a past the result is empty.
    """
    checkpoint_root(lines.sparkSession)
    # At most one row per product and day of the year.
    sold = (
        lines.groupBy(F.to_date("order_ts").alias("day"), "product")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
        .where("day IS NOT NULL")
        .checkpoint()
    )
    first, last = sold.agg(F.min("day"), F.max("day")).first()
    start = last - timedelta(days - 1) if last else None
    past = sold.where(F.col("day") < F.lit(start).cast("date"))
    n_past = max((start - first).days, 1) if last else 1
    n_recent = min(days, n_past)
    recent = F.when(F.col("day") >= F.lit(start).cast("date") - F.lit(n_recent), F.col("units"))
    whole, latest = past.agg(F.sum("units"), F.sum(recent)).first()
    level = (latest or 0) / n_recent / (whole / n_past) if whole and whole > 0 else 1.0
    held_out = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(last).cast("date")))
    expected = (
        past.where("product IS NOT NULL")
        .groupBy("product")
        .agg(F.greatest(F.sum("units") / n_past * max(level, 0.0), F.lit(0.0)).alias("forecast"))
        .select(held_out.alias("day"), "product", "forecast")
    )
    return expected.join(sold, ["day", "product"], "left").select("day", "product", F.coalesce("units", F.lit(0).cast("long")).alias("units"), "forecast")


def monthly_new_addresses(lines: DataFrame) -> DataFrame:
    """(month, new_addresses) for months 1 to 12: addresses whose first order of the year is in it."""
    first = lines.groupBy("address").agg(F.month(F.min("order_ts")).alias("month"))
    counted = first.groupBy("month").agg(F.count("*").alias("new"))
    months = lines.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(counted, "month", "left").select("month", F.coalesce("new", F.lit(0)).alias("new_addresses"))


def address_retention(lines: DataFrame) -> DataFrame:
    """(first_month, months_later, addresses, share): of the addresses whose first order of the year
    is in a month, how many ordered in each month from then to December, and their share.

    An address is reduced to its set of months before anything is compared, so its number of
    orders does not matter.
    """
    active = lines.select("address", "month").distinct().groupBy("address").agg(F.collect_set("month").alias("months"))
    active = active.groupBy("months").agg(F.count("*").alias("addresses")).withColumn("first_month", F.array_min("months"))
    later = F.explode(F.sequence(F.lit(0), 12 - F.col("first_month"))).alias("months_later")
    held = F.when(F.array_contains("months", F.col("first_month") + F.col("months_later")), F.col("addresses")).otherwise(0)
    return (
        active.select("first_month", "months", "addresses", later)
        .groupBy("first_month", "months_later")
        .agg(F.sum(held).alias("held"), F.sum("addresses").alias("new"))
        .select("first_month", "months_later", F.col("held").alias("addresses"), (F.col("held") / F.col("new")).alias("share"))
    )


def repeat_buyer_interval(lines: DataFrame) -> DataFrame:
    """(address, orders, median_days): the median time between an address's consecutive orders.

    Orders at the same time are counted before the times are put in order, so an address has at
    most as many rows as a year has minutes, however much it buys.
    """
    first = lines.groupBy("address", "order_id").agg(F.min("order_ts").alias("ts"))
    # Seconds as the clock shows them, so that a change to summer time moves nothing.
    clock = F.unix_date(F.to_date("ts")).cast("long") * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    times = first.groupBy("address", clock.alias("at")).agg(F.count("*").alias("orders"))
    before = F.lag("at").over(Window.partitionBy("address").orderBy("at"))
    times = times.withColumn("days", (F.col("at") - before) / 86400)
    gaps = F.array(
        F.struct("days", F.col("days").isNotNull().cast("long").alias("times")),
        F.struct(F.lit(0.0).alias("days"), (F.col("orders") - 1).alias("times")),
    )
    return (
        times.select("address", F.inline(gaps))
        .groupBy("address")
        .agg((F.sum("times") + 1).alias("orders"), F.percentile("days", 0.5, F.col("times")).alias("median_days"))
        .where("orders > 1")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: lines, distinct products, units, value, first time, and the city
    and state of its earliest line (ties to the smaller city then state, NULL last)."""
    earliest = F.min(
        F.struct(
            F.col("order_ts").alias("ts"),
            F.col("city").isNull().alias("city_missing"),
            F.col("city").alias("city"),
            F.col("state").isNull().alias("state_missing"),
            F.col("state").alias("state"),
        )
    )
    return (
        lines.groupBy("order_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("product").alias("products"),
            F.sum("quantity").cast("long").alias("units"),
            exact_sum(line_value()).alias("value"),
            F.min("order_ts").alias("first_ts"),
            earliest.alias("first"),
        )
        .select("order_id", "lines", "products", "units", "value", "first_ts",
                F.col("first.city").alias("city"), F.col("first.state").alias("state"))
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """(day, revenue, lines, orders) per calendar day of the order time."""
    return (
        lines.where(F.col("order_ts").isNotNull())
        .groupBy(F.to_date("order_ts").alias("day"))
        .agg(
            exact_sum(line_value()).alias("revenue"),
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def with_line_value(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_value", F.col("quantity") * F.col("price"))


def describe_order_lines(lines: DataFrame) -> DataFrame:
    """Summary statistics of quantity, price and line value, one row per statistic."""
    return describe_numeric(with_line_value(lines), ["quantity", "price", "line_value"])


DEFAULT_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_line_value_quantiles(lines: DataFrame, probabilities: Sequence[float] = DEFAULT_PROBABILITIES) -> DataFrame:
    return approx_quantiles(lines, F.col("quantity") * F.col("price"), probabilities)


def approx_distinct_orders_per_city(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per (city, state) from HyperLogLog sketches merged across
    tasks; ``rsd`` is the relative standard deviation of the estimate."""
    return lines.groupBy("city", "state").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_est")
    )


def number_order_lines(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Dense ``line_no`` from 0 in order of time (NULL first), order id, product and address. ``partitions``
    is the number of parts the lines are sorted in, by default that of the session's shuffles."""
    order = [
        F.col("order_ts").asc_nulls_first(),
        F.col("order_id").asc_nulls_first(),
        F.col("product").asc_nulls_first(),
        F.col("address").asc_nulls_first(),
    ]
    # The columns that follow from the others are left out while the lines are grouped and sorted; ties
    # go by a hash of the whole line.
    lines = clean.select(*RAW_COLUMNS, "order_ts", F.xxhash64(*CLEAN_COLUMNS).alias("tie"))
    numbered = dense_row_id(lines, [*order, F.col("tie")], "line_no", partitions)
    return enrich_order_lines(numbered).select("line_no", *CLEAN_COLUMNS)


# ---------------------------------------------------------------- per-value reports

def address_parts_report(raw: DataFrame) -> DataFrame:
    """(address, city, state, zip) for each distinct non-NULL address text."""
    parts = address_parts("address")
    return (
        raw.where(F.col("address").isNotNull())
        .select("address")
        .distinct()
        .select("address", parts["city"].alias("city"), parts["state"].alias("state"), parts["zip"].alias("zip"))
    )


def order_time_parse_report(raw: DataFrame) -> DataFrame:
    """(order_date, order_ts) for each distinct non-NULL order-date text."""
    return (
        raw.where(F.col("order_date").isNotNull())
        .select("order_date")
        .distinct()
        .select("order_date", parse_order_time("order_date").alias("order_ts"))
    )


# ---------------------------------------------------------------- data quality

def _line_flags(raw: DataFrame) -> dict:
    fields = [F.col(c) for c in RAW_COLUMNS]
    any_null = F.lit(False)
    all_null = F.lit(True)
    for c in fields:
        any_null = any_null | c.isNull()
        all_null = all_null & c.isNull()
    return {
        "header": F.coalesce(F.col("order_id") == HEADER_ORDER_ID, F.lit(False)),
        "blank": all_null,
        "missing": any_null,
        "bad_quantity": parse_int_text("quantity").isNull(),
        "bad_price": parse_decimal_text("price").isNull(),
        "bad_date": parse_order_time("order_date").isNull(),
    }


def quality_by_file(raw: DataFrame) -> DataFrame:
    """Per export file, every line classified as header, blank, incomplete, bad number or
    clean (first match in that order), plus clean lines with unreadable dates and repeats.

    Identical raw lines are first collapsed with their multiplicity, so classification
    runs once per distinct line and repeats fall out of the same pass.
    """
    counted = raw.groupBy(*RAW_SCHEMA.fieldNames()).agg(F.count("*").alias("n"))
    f = _line_flags(counted)
    klass = (
        F.when(f["header"], "header")
        .when(f["blank"], "blank")
        .when(f["missing"], "incomplete")
        .when(f["bad_quantity"] | f["bad_price"], "bad_number")
        .otherwise("clean")
    )
    tagged = counted.select("file_name", "n", klass.alias("k"), f["bad_date"].alias("bad_date"))

    def total(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("long")

    k = F.col("k")
    return tagged.groupBy("file_name").agg(
        F.sum("n").cast("long").alias("lines"),
        total(k == "header").alias("header_lines"),
        total(k == "blank").alias("blank_lines"),
        total(k == "incomplete").alias("incomplete_lines"),
        total(k == "bad_number").alias("bad_number_lines"),
        total(k == "clean").alias("clean_lines"),
        total((k == "clean") & F.col("bad_date")).alias("bad_date_lines"),
        F.sum(F.col("n") - 1).cast("long").alias("repeated_lines"),
    )


def rejection_reason(raw: DataFrame):
    """Column holding the first reason a raw line is rejected, NULL for accepted lines."""
    f = _line_flags(raw)
    return (
        F.when(f["blank"], "blank")
        .when(f["header"], "header")
        .when(f["missing"], "missing_field")
        .when(f["bad_quantity"], "bad_quantity")
        .when(f["bad_price"], "bad_price")
        .when(f["bad_date"], "bad_date")
    )


def split_valid_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted lines cleaned as clean lines, rejected lines with all
    raw columns unchanged plus ``reason``. Together they account for every input line."""
    tagged = raw.withColumn("reason", rejection_reason(raw))
    accepted = clean_order_lines(tagged.where(F.col("reason").isNull()))
    rejected = tagged.where(F.col("reason").isNotNull()).select(*RAW_SCHEMA.fieldNames(), "reason")
    return accepted, rejected


FILE_MONTH = r"^orders_([0-9]{4})_([0-9]{2})\.csv$"


def late_lines_by_file(raw: DataFrame) -> DataFrame:
    """Per export file: clean lines, lines ordered in an earlier month than the file's,
    and the largest delay in days between order and arrival among those late lines."""
    clean = clean_order_lines(raw, keep=("received_at", "file_name"))
    file_month = (
        F.regexp_extract("file_name", FILE_MONTH, 1).try_cast("int") * 12
        + F.regexp_extract("file_name", FILE_MONTH, 2).try_cast("int")
    )
    order_month = F.col("year") * 12 + F.col("month")
    late = F.col("order_ts").isNotNull() & (order_month < file_month)
    delay = F.timestamp_diff("MICROSECOND", F.col("order_ts").cast("timestamp_ntz"), F.col("received_at")) / 86_400_000_000
    return clean.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.sum(late.cast("long")).alias("late_lines"),
        F.max(F.when(late, delay)).cast("double").alias("max_delay_days"),
    )


def order_value_histogram(lines: DataFrame, bins: int = 20) -> DataFrame:
    """(bin, lower, upper, count): equal-width histogram of order values (the sum of
    quantity times price over an order's lines), the last bin holding the maximum."""
    from tablekit.operators.profiling import equal_width_histogram

    values = lines.groupBy("order_id").agg(exact_sum(line_value()).alias("value"))
    return equal_width_histogram(values, "value", bins)


MONTHS = tuple(range(1, 13))


def city_month_units(lines: DataFrame) -> DataFrame:
    """One row per (city, state) with the units sold in each month as columns m01 to m12.

    The month list is fixed, so the pivot needs no pass to discover its values and runs
    as one aggregation combined map-side.
    """
    wide = lines.groupBy("city", "state").pivot("month", list(MONTHS)).agg(F.sum("quantity").cast("long"))
    return wide.select(
        "city", "state", *[F.coalesce(F.col(str(m)), F.lit(0)).cast("long").alias(f"m{m:02d}") for m in MONTHS]
    )


def product_month_revenue_share(lines: DataFrame) -> DataFrame:
    """(month, product, revenue, share): each product's revenue in a month and its share of
    that month's revenue. Month totals come from the per-product totals (one row per
    month), so no window gathers a month's lines."""
    per_product = lines.groupBy("month", "product").agg(F.sum(line_value()).alias("value"))
    totals = per_product.groupBy("month").agg(F.sum("value").alias("total"))
    return per_product.join(totals, "month").select(
        "month",
        "product",
        F.col("value").cast("double").alias("revenue"),
        (F.col("value").cast("double") / F.col("total").cast("double")).alias("share"),
    )
