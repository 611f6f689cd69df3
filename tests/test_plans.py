"""Physical plans: work stays in the JVM, scans read only what they need, filters reach
the Parquet reader."""

import pytest

from tablekit.jobs import films, orders, people, staff
from tablekit.plans.orders import monthly_revenue
from tablekit.plans.store import read_store


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [orders.monthly_revenue, orders.product_pair_rules, orders.order_lines_quality_by_file, films.best_film_per_year,
     films.costar_pair_counts, films.film_data_quality, people.people_city_summary, staff.clean_staff_sales,
     staff.classify_staff_sales, staff.profile_staff_sales],
)
def test_no_python_evaluation(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_cleaning_scan_is_pruned_and_filtered(spark, small_tables):
    text = plan(orders.clean_order_lines(spark, small_tables))
    assert "received_at" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "IsNotNull(order_id)" in text and "Not(EqualTo(order_id,Order ID))" in text


def test_published_reports_read_one_year_of_the_store(spark, small_tables, scratch):
    orders.publish_order_lines(spark, small_tables, scratch)
    text = plan(monthly_revenue(read_store(spark, f"{scratch}/store", year=2019)))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PartitionFilters: [isnotnull(year" in scan and "(year" in scan and "= 2019)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    assert "quantity" in read_schema and "order_date" not in read_schema and "file_name" not in read_schema


def test_best_film_is_an_aggregate_not_a_window(spark, small_tables):
    text = plan(films.best_film_per_year(spark, small_tables))
    assert "Window" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_top_per_group_limits_before_shuffle(spark, small_tables):
    text = plan(orders.top_products_per_month(spark, small_tables))
    assert "WindowGroupLimit" in text


def test_top_pairs_use_top_k(spark, small_tables):
    assert "TakeOrderedAndProject" in plan(films.top_costar_pairs(spark, small_tables))


def all_jobs():
    import inspect

    for module in (orders, films, people, staff):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) [:2] == ["spark", "tables_dir"]:
                yield pytest.param(fn, id=f"{module.__name__.rsplit('.', 1)[1]}.{name}")


UNPARTITIONED_WINDOW = "Window ["
# Jobs that apply a user's Python function, or number rows over Arrow batches.
IN_PYTHON = ("resolve_actor_names", "actor_career_spells", "number_order_lines", "enrich_people")
# Jobs that compare text by Unicode case folding, which Spark has no function for.
FOLDING = ("repair_film_ratings", "film_catalogue", "complete_people")


@pytest.mark.parametrize("job", list(all_jobs()))
def test_every_job_stays_in_the_jvm_and_never_windows_the_whole_table(spark, small_tables, job):
    text = plan(job(spark, small_tables))
    assert any(node in text for node in ("EvalPython", "MapInArrow")) == (job.__name__ in IN_PYTHON + FOLDING)
    for line in text.splitlines():
        if UNPARTITIONED_WINDOW in line:
            assert "], [], [" not in line, line
