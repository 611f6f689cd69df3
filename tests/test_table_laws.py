"""Laws that hold on the stored tables for jobs whose results are estimates or whose exact
row values are open (ties), checked against exact brute-force answers."""

import bisect

from pyspark.sql import functions as F

from tablekit.jobs import films, orders


def test_approx_distinct_actors_within_five_percent(spark, tables):
    est = {r["year"]: r["actors_est"] for r in films.approx_distinct_actors_per_year(spark, tables).collect()}
    credits = films.typed_credits(spark, tables).where("year IS NOT NULL AND actor IS NOT NULL")
    exact = {r["year"]: r["n"] for r in credits.groupBy("year").agg(F.count_distinct("actor").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_approx_distinct_orders_within_five_percent(spark, tables):
    got = {(r["city"], r["state"]): r["orders_est"] for r in orders.approx_distinct_orders_per_city(spark, tables).collect()}
    lines = orders.report_lines(spark, tables)
    exact = {(r["city"], r["state"]): r["n"] for r in lines.groupBy("city", "state").agg(F.count_distinct("order_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_rank_error(spark, tables):
    values = sorted(r[0] for r in orders.report_lines(spark, tables).select(F.col("quantity") * F.col("price")).collect())
    n = len(values)
    for r in orders.approx_line_value_quantiles(spark, tables).collect():
        lo, hi = bisect.bisect_left(values, r["value"]), bisect.bisect_right(values, r["value"])
        # some rank r' in [lo + 1, hi] held by this value lies within 0.01 n of p n
        assert lo + 1 - 0.01 * n <= r["p"] * n <= hi + 0.01 * n


def test_number_order_lines_laws(spark, tables):
    numbered = orders.number_order_lines(spark, tables)
    got = numbered.orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(len(got)))
    keys = [((r["order_ts"] is not None, r["order_ts"]), r["order_id"], r["product"], r["address"]) for r in got]
    assert keys == sorted(keys)
    assert len(got) == orders.clean_lines(spark, tables).count()


def test_costar_components_laws(spark, tables):
    comp = {r["actor"]: r["component"] for r in films.costar_components(spark, tables).collect()}
    for r in films.costar_pair_counts(spark, tables).collect():
        assert comp[r["actor_a"]] == comp[r["actor_b"]]
    assert all(c <= a for a, c in comp.items())


def test_pagerank_sums_to_one(spark, tables):
    ranks = [r["rank"] for r in films.actor_pagerank(spark, tables).collect()]
    assert abs(sum(ranks) - 1.0) < 1e-9 and min(ranks) > 0
