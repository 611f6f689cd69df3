"""Results do not depend on how many shuffle partitions the session uses."""

import pytest

from tablekit.jobs import films, orders, people, staff

JOBS = [orders.monthly_revenue, orders.order_totals, orders.product_pair_counts, orders.top_products_per_month,
        films.best_film_per_year, films.costar_pair_counts, films.top_actors_by_avg_rating, people.enrich_people,
        staff.clean_staff_sales, orders.number_order_lines]


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, small_tables, job):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(collected(job(spark, small_tables)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if job is orders.number_order_lines:
        # rows tied on the numbering order are interchangeable; the ids and their order keys are not
        results = [[(r[0], r[10], r[1], r[2], r[5]) for r in res] for res in results]
    assert results[0] == results[1]
