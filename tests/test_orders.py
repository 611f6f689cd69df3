# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablekit.plans import orders, store

from .conftest import rows

RAW = "order_id string, product string, quantity string, price string, order_date string, address string, received_at timestamp_ntz, file_name string"
T = dt.datetime(2019, 3, 1, 12, 0)


def raw_lines(spark, data):
    return spark.createDataFrame(data, RAW)


def line(order_id, product, quantity="1", price="10", date="03/01/19 10:00", address="1 Oak St, Ashby, NY 10001", received=T, file="orders_2019_03.csv"):
    return (order_id, product, quantity, price, date, address, received, file)


def test_clean_order_lines(spark):
    data = [
        line("1", "A"),
        line("1", "A"),                       # exact repeat is kept
        line("2", "B", quantity="one"),        # unreadable quantity counts as missing
        line("3", "C", price="N/A"),
        line("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address"),
        (None, None, None, None, None, None, T, "orders_2019_03.csv"),
        line("4", "D", date="TBD"),            # kept with NULL time
        line("5", "E ", address="2 Elm St, Bellmoor"),
    ]
    clean = orders.clean_order_lines(raw_lines(spark, data))
    assert clean.columns == list(orders.CLEAN_COLUMNS)
    got = rows(clean, "order_id", "product", "state", "zip", "year", "month")
    assert got == [("1", "A", "NY", "10001", 2019, 3), ("1", "A", "NY", "10001", 2019, 3),
                   ("4", "D", "NY", "10001", None, None), ("5", "E ", None, None, 2019, 3)]


def test_reports_on_invented_lines(spark):
    data = [
        line("1", "A", "2", "1.10", "01/05/19 09:30"),
        line("1", "B", "1", "2.25", "01/05/19 09:30"),
        line("1", "B", "1", "2.25", "01/05/19 09:30"),   # repeated line: counts for revenue, not products
        line("2", "A", "3", "1.10", "02/05/19 23:10", address="5 Pine St, Ashby, CA 94000"),
        line("3", "C", "1", "5", "01/01/20 00:30"),      # outside 2019
    ]
    lines = orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data)))
    assert [tuple(r) for r in orders.monthly_revenue(lines).collect()] == [(1, 6.7), (2, 3.3)]
    assert rows(orders.top_cities_by_units(lines)) == [("Ashby", 7)]
    assert rows(orders.top_cities_by_units(lines, extra_keys=["state"]), "city", "state", "units") == [("Ashby", "CA", 3), ("Ashby", "NY", 4)]
    assert rows(orders.lines_per_hour(lines)) == [(9, 3), (23, 1)]
    assert rows(orders.multi_product_orders_per_hour(lines)) == [(9, 1)]
    assert rows(orders.multi_product_baskets(lines, "NY")) == [("1", ["A", "B"])]
    assert rows(orders.basket_size_distribution(lines)) == [(1, 1), (2, 1)]
    assert rows(orders.product_pair_counts(lines)) == [("A", "B", 1)]
    rules = {(r["antecedent"], r["consequent"]): (r["support"], r["confidence"], r["lift"]) for r in orders.product_pair_rules(lines).collect()}
    assert rules == {("A", "B"): (0.5, 0.5, 1.0), ("B", "A"): (0.5, 1.0, 1.0)}
    totals = {r["order_id"]: r for r in orders.order_totals(lines).collect()}
    assert (totals["1"]["lines"], totals["1"]["products"], totals["1"]["units"], totals["1"]["value"]) == (3, 2, 4, 6.7)
    weekday = rows(orders.orders_by_weekday_hour(lines))
    assert weekday == [(2, 23, 1, 1), (6, 9, 3, 1)]


def test_top_cities_ties_and_null_city(spark):
    data = [line(str(i), "A", "2", address=a) for i, a in enumerate(["1 St, Zed, NY 1", "1 St, Amy, NY 1", "no parts"])]
    lines = orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data)))
    assert [tuple(r) for r in orders.top_cities_by_units(lines, k=2).collect()] == [(None, 2), ("Amy", 2)]


def test_quarantine_reasons_and_law(spark):
    data = [
        (None, None, None, None, None, None, T, "f.csv"),
        line("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address", file="f.csv"),
        line("1", None, file="f.csv"),
        line("2", "A", quantity="one", file="f.csv"),
        line("3", "A", price="N/A", file="f.csv"),
        line("4", "A", date="02/30/19 08:05", file="f.csv"),
        line("5", "A", file="f.csv"),
    ]
    raw = raw_lines(spark, data)
    accepted, rejected = orders.split_valid_lines(raw)
    assert [r["reason"] for r in rejected.orderBy("order_id").collect()] == ["blank", "missing_field", "bad_quantity", "bad_price", "bad_date", "header"]
    assert accepted.count() + rejected.count() == raw.count()
    q = orders.quality_by_file(raw_lines(spark, data + [line("5", "A", file="f.csv")])).first()
    assert (q["lines"], q["header_lines"], q["blank_lines"], q["incomplete_lines"], q["bad_number_lines"], q["clean_lines"], q["bad_date_lines"], q["repeated_lines"]) == (8, 1, 1, 1, 2, 3, 1, 1)


def test_late_lines_by_file(spark):
    data = [
        line("1", "A", date="01/30/19 10:00", received=dt.datetime(2019, 2, 2, 10, 0), file="orders_2019_02.csv"),
        line("2", "A", date="02/01/19 10:00", received=dt.datetime(2019, 2, 2, 10, 0), file="orders_2019_02.csv"),
    ]
    r = orders.late_lines_by_file(raw_lines(spark, data)).first()
    assert (r["lines"], r["late_lines"], r["max_delay_days"]) == (2, 1, 3.0)


def test_number_order_lines_dense(spark):
    data = [line(str(i % 5), "A", date="TBD" if i % 7 == 0 else "03/01/19 10:00") for i in range(40)]
    clean = orders.clean_order_lines(raw_lines(spark, data))
    numbered = orders.number_order_lines(clean.repartition(3)).orderBy("line_no").collect()
    assert [r["line_no"] for r in numbered] == list(range(clean.count()))
    assert numbered[0]["order_ts"] is None


def test_lines_are_numbered_in_as_many_parts_as_asked_for(spark):
    clean = orders.clean_order_lines(raw_lines(spark, [line(str(i), "A") for i in range(100)]))
    numbered = orders.number_order_lines(clean, 9)
    assert numbered.rdd.getNumPartitions() == 9
    assert numbered.columns == ["line_no", *clean.columns]
    assert sorted(numbered.drop("line_no").collect()) == sorted(clean.collect())


def test_lines_are_not_dealt_by_file_name_to_leave_files_out(spark, capsys):
    raw = raw_lines(spark, [line("1", "A", file="a.csv"), line("2", "A", file="b.csv"), line("3", "A", file="b.csv")])
    left = store.without_files(raw, spark.createDataFrame([("b.csv",)], "file_name string").checkpoint())
    assert [r.order_id for r in left.collect()] == ["1"]
    left.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_publish_and_merge_late_files(spark, scratch):
    data = [
        line("1", "A", date="12/30/19 10:00", file="orders_2019_12.csv"),
        line("2", "A", date="11/30/19 10:00", file="orders_2019_12.csv"),
        line("3", "B", date="TBD", file="orders_2019_12.csv"),
        line("4", "C", date="12/29/19 10:00", file="orders_2020_01.csv"),  # late line for December
        line("5", "C", date="01/01/20 01:00", file="orders_2020_01.csv"),
    ]
    raw = raw_lines(spark, data)
    target = f"{scratch}/store"
    final = store.refresh_late_partitions(spark, raw, target, cutoff="orders_2019_12.csv")
    expected = rows(orders.clean_order_lines(raw))
    assert rows(final) == expected
    november = os.path.join(target, "year=2019", "month=11")
    before = sorted(os.listdir(november))
    assert store.merge_late_files(spark, raw.where(F.col("file_name") > "orders_2019_12.csv"), target) == 0
    assert rows(store.read_store(spark, target)) == expected
    assert sorted(os.listdir(november)) == before
    assert os.path.isdir(os.path.join(target, "year=__HIVE_DEFAULT_PARTITION__"))


def test_sales_reports_read_one_year(spark, scratch):
    data = [line("1", "A", date="01/05/19 09:30"), line("2", "A", date="01/01/20 00:30")]
    reports = store.sales_reports(spark, raw_lines(spark, data), f"{scratch}/store")
    assert reports.cleaned_rows == 2
    assert [tuple(r) for r in reports.monthly_revenue.collect()] == [(1, 10.0)]



def test_product_month_revenue_share(spark):
    data = [line("1", "A", "1", "3"), line("2", "B", "1", "1"), line("3", "A", "1", "2", date="04/01/19 10:00")]
    lines = orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data)))
    got = rows(orders.product_month_revenue_share(lines))
    assert got == [(3, "A", 3.0, 0.75), (3, "B", 1.0, 0.25), (4, "A", 2.0, 1.0)]


def test_merge_interrupted_before_recording_files_is_repeatable(spark, scratch):
    data = [
        line("1", "A", date="12/30/19 10:00", file="orders_2019_12.csv"),
        line("4", "C", date="12/29/19 10:00", file="orders_2020_01.csv"),
        line("5", "C", date="01/01/20 01:00", file="orders_2020_01.csv"),
    ]
    raw = raw_lines(spark, data)
    target = f"{scratch}/store"
    store.publish_order_lines(spark, raw.where(F.col("file_name") <= "orders_2019_12.csv"), target)
    manifest = os.path.join(target, store.MANIFEST)
    recorded = set(os.listdir(manifest))
    late = raw.where(F.col("file_name") > "orders_2019_12.csv")
    assert store.merge_late_files(spark, late, target) == 1
    expected = rows(store.read_store(spark, target))
    # simulate a crash after the partitions were rewritten but before the files were recorded
    for name in set(os.listdir(manifest)) - recorded:
        os.remove(os.path.join(manifest, name))
    assert store.merge_late_files(spark, late, target) == 1
    assert rows(store.read_store(spark, target)) == expected == rows(orders.clean_order_lines(raw))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(
    st.sampled_from(["1", "2", "Order ID", None]), st.sampled_from(["A", "B ", "Product", None]),
    st.sampled_from(["1", "one", "Quantity Ordered", None]), st.sampled_from(["9.99", "N/A", None]),
    st.sampled_from(["03/01/19 10:00", "02/30/19 08:05", "TBD", None]), st.sampled_from(["1 Oak St, Ashby, NY 10001", None]),
    st.sampled_from(["f1.csv", "f2.csv"])), max_size=30))
def test_validation_laws(spark, data):
    raw = raw_lines(spark, [(*d[:6], T, d[6]) for d in data])
    accepted, rejected = orders.split_valid_lines(raw)
    assert accepted.count() + rejected.count() == len(data)
    per_file = orders.quality_by_file(raw).collect()
    assert sum(r["lines"] for r in per_file) == len(data)
    for r in per_file:
        assert r["header_lines"] + r["blank_lines"] + r["incomplete_lines"] + r["bad_number_lines"] + r["clean_lines"] == r["lines"]
    assert sum(r["repeated_lines"] for r in per_file) == len(data) - len(set(data))
    assert sum(r["clean_lines"] for r in per_file) == orders.clean_order_lines(raw).count()


def test_merge_reads_only_touched_partitions(spark, scratch):
    from tablekit.plans.store import STORE_SCHEMA_DDL, partition_predicate
    from tablekit.sources.files import scan_partitioned

    data = [line("1", "A", date="03/01/19 10:00", file="orders_2019_03.csv"),
            line("2", "A", date="TBD", file="orders_2019_03.csv"),
            line("3", "A", date="05/01/19 10:00", file="orders_2019_05.csv")]
    target = f"{scratch}/store"
    store.publish_order_lines(spark, raw_lines(spark, data), target)
    pruned = scan_partitioned(spark, target, STORE_SCHEMA_DDL).where(partition_predicate([(2019, 5), (None, None)]))
    assert sorted(r["order_id"] for r in pruned.collect()) == ["2", "3"]
    pruned.collect()
    text = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in text and "month#" in text


def test_addresses_over_the_year(spark):
    data = [
        line("1", "A", date="01/05/19 10:00", address="a"), line("1", "A", date="01/05/19 10:00", address="a"),
        line("2", "A", date="01/06/19 22:00", address="a"), line("3", "A", date="01/06/19 22:00", address="a"),
        line("4", "A", date="03/01/19 08:00", address="b"), line("5", "A", date="03/03/19 20:00", address="b"),
        line("6", "A", date="03/03/19 08:00", address="c"), line("7", "A", date="01/01/20 08:00", address="c"),
    ]
    lines = orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data)))
    assert rows(orders.monthly_new_addresses(lines)) == [(m, {1: 1, 3: 2}.get(m, 0)) for m in range(1, 13)]
    assert rows(orders.repeat_buyer_interval(lines)) == [("a", 3, 0.75), ("b", 2, 2.5)]


def test_grouped_reports_on_invented_lines(spark):
    data = [
        line("1", "A", "2", "1.10", "01/05/19 09:30"), line("1", "A", "2", "1.10", "01/05/19 09:30"),
        line("2", "B", "1", "5", "01/05/19 23:59"), line("3", "A", "1", "1.10", "02/01/19 00:00", address="2 Elm St, Ashby, CA 94000"),
    ]
    raw = raw_lines(spark, data)
    lines = orders.lines_of_year(orders.clean_order_lines(raw))
    days = [(dt.date(2019, 1, 5), 9.4, 3, 2), (dt.date(2019, 2, 1), 1.1, 1, 1)]
    assert rows(orders.daily_revenue(lines)) == days
    assert rows(orders.revenue_by_state_month(lines), "state", "month", "revenue", "units", "orders") == [("CA", 2, 1.1, 1, 1), ("NY", 1, 9.4, 5, 2)]
    assert rows(orders.revenue_by_city_state(lines), "city", "state", "revenue") == [("Ashby", "CA", 1.1), ("Ashby", "NY", 9.4)]
    assert rows(orders.product_revenue(lines), "product", "lines", "units", "revenue", "orders") == [("A", 3, 5, 5.5, 2), ("B", 1, 1, 5.0, 1)]
    assert rows(orders.repeat_customer_addresses(lines)) == [("1 Oak St, Ashby, NY 10001", 2, 9.4)]
    assert orders.dedup_order_lines(raw).count() == 3


def test_reports_see_new_lines_and_jobs_keep_every_output(spark, scratch):
    from tablekit.jobs import orders as jobs

    def store_lines(*data):
        raw_lines(spark, data).write.mode("append").parquet(f"{scratch}/order_lines.parquet")

    store_lines(line("1", "A"), line("2", "B", quantity="one"))
    assert rows(jobs.monthly_revenue(spark, scratch)) == [(3, 10.0)]
    store_lines(line("3", "A"))
    assert rows(jobs.monthly_revenue(spark, scratch)) == [(3, 20.0)]
    out = f"{scratch}/out"
    for _ in range(2):
        assert rows(jobs.sales_reports(spark, scratch, out)) == [(3, 20.0)]
    assert rows(spark.read.parquet(f"{out}/counts")) == [("cleaned_rows", 2)]
    assert {"monthly_revenue", "store", "counts"} < set(os.listdir(out)) and len(os.listdir(out)) >= 6
    assert jobs.quarantine_order_lines(spark, scratch, f"{scratch}/q").count() == 1
    assert spark.read.parquet(f"{scratch}/q/accepted").count() == 2


def test_customer_scores(spark):
    # made-up addresses: the first five orders are alike but for the value of two
    data = [line(str(i), "A", "1", price, "01/05/19 09:30", address=f"{i} Elm St, Ashby, NY 1") for i, price in enumerate(["1", "1", "1", "2", "9"])]
    scored = orders.score_customers(orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data))))
    assert [r["monetary_score"] for r in scored.orderBy("address").collect()] == [1, 1, 1, 4, 5]
    assert {(r["recency_score"], r["frequency_score"]) for r in scored.collect()} == {(1, 1)}
    assert orders.score_customers(orders.clean_order_lines(raw_lines(spark, []))).count() == 0


def test_forecast_of_products_sold_before(spark):
    data = [line("1", "A", "4", date="01/01/19 10:00"), line("2", "A", "2", date="01/03/19 10:00"), line("3", "B", "6", date="01/04/19 10:00"),
            line("4", "A", "5", date="01/05/19 10:00"), line("5", "New", "5", date="01/06/19 10:00")]
    lines = orders.clean_order_lines(raw_lines(spark, data))
    got = {(r["day"].day, r["product"]): (r["units"], r["forecast"]) for r in orders.forecast_product_units(lines, days=2).collect()}
    # Four days of past with 3 units a day, the last two with 4.
    assert got == {(5, "A"): (5, 2.0), (6, "A"): (0, 2.0), (5, "B"): (0, 2.0), (6, "B"): (0, 2.0)}
    assert orders.forecast_product_units(lines, days=6).count() == 0
    assert orders.forecast_product_units(lines.where("false")).count() == 0


def test_forecast_beats_the_plain_mean(spark, tables):
    lines = orders.lines_of_year(orders.clean_order_lines(spark.read.parquet(f"{tables}/order_lines.parquet")))
    found = orders.forecast_product_units(lines).toPandas()
    past = lines.where(F.to_date("order_ts") < F.lit(found["day"].min()))
    days = past.agg(F.datediff(F.lit(found["day"].min()), F.min(F.to_date("order_ts")))).first()[0]
    mean = {r[0]: r[1] / days for r in past.groupBy("product").agg(F.sum("quantity")).collect()}
    found["plain"] = found["product"].map(mean)
    daily = found.groupby("day")[["units", "forecast", "plain"]].sum()
    assert ((daily["units"] - daily["forecast"]) ** 2).sum() < ((daily["units"] - daily["plain"]) ** 2).sum()
    assert ((found["units"] - found["forecast"]) ** 2).sum() <= 1.1 * ((found["units"] - found["plain"]) ** 2).sum()


def test_recovered_lines_take_the_usual_value(spark):
    near, far = "1 Oak St, Ashby, NY 10001", "2 Elm St, Ashby, CA 94000"
    data = [
        line("1", "A", price="5"), line("2", "A", price="5"), line("3", "A", price="4"),
        line("4", "B", address=near), line("4", "C", address=far),       # a tie: the smaller address
        line("4", "D", address=None, date=None),
        line("5", "A", price="N/A"), line("5", "A", price="N/A"),        # repeats are kept
        line("6", "Z", price=None),                                      # nothing known about the product
        line("7", "A", quantity="one"), line(None, "A", price=None), line("8", None),
        line("Order ID", "Product", "1", None, address=None),
        (None,) * 6 + (T, "orders_2019_03.csv"),
    ]
    found = orders.recover_order_lines(raw_lines(spark, data))
    assert found.columns == [*orders.CLEAN_COLUMNS, "filled"]
    assert rows(found, "order_id", "product", "price", "state", "month", "filled") == [
        ("4", "D", 10.0, "NY", 3, ["address", "order_date"]), ("5", "A", 5.0, "NY", 3, ["price"]), ("5", "A", 5.0, "NY", 3, ["price"]),
    ]


def test_address_retention(spark):
    data = [
        line("1", "A", date="11/05/19 10:00", address="a"), line("2", "A", date="12/05/19 10:00", address="a"),
        line("2", "A", date="12/05/19 10:00", address="a"), line("3", "A", date="11/09/19 10:00", address="b"),
        line("4", "A", date="12/31/19 10:00", address="c"),
    ]
    lines = orders.lines_of_year(orders.clean_order_lines(raw_lines(spark, data)))
    assert rows(orders.address_retention(lines)) == [(11, 0, 2, 1.0), (11, 1, 1, 0.5), (12, 0, 1, 1.0)]
