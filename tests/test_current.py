"""A store that follows a folder of export files. Order lines are made up for the tests."""

import os

import pytest

from tablekit.jobs import orders as jobs
from tablekit.plans import current, orders

from .conftest import rows


def write(folder, name, products):
    os.makedirs(folder, exist_ok=True)
    lines = [f'{i},{p},1,2.5,01/05/19 10:00,"1 Oak St, Port Alder, CA 94012"' for i, p in enumerate(products)]
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join([",".join(orders.EXPORT_HEADER), *lines]) + "\n")


def products(kept):
    return [r[0] for r in rows(kept.lines, "product")]


def test_only_changed_files_are_read(spark, scratch):
    exports, store = f"{scratch}/exports", f"{scratch}/store"
    write(exports, "a b.csv", ["Pen", "Pen"])
    write(exports, "c.csv", ["Ink"])
    first = current.refresh_lines(spark, exports, store)
    assert (products(first), first.files_read) == (["Ink", "Pen", "Pen"], 2)
    again = current.refresh_lines(spark, exports, store, read=lambda *_: pytest.fail("nothing has changed"))
    assert (products(again), again.files_read) == (["Ink", "Pen", "Pen"], 0)

    write(exports, "c.csv", ["Ink", "Cup"])
    write(exports, "d.csv", ["Map"])
    grown = current.refresh_lines(spark, exports, store)
    assert (products(grown), grown.files_read) == (["Cup", "Ink", "Map", "Pen", "Pen"], 2)
    os.remove(f"{exports}/a b.csv")
    less = current.refresh_lines(spark, exports, store)
    assert (products(less), less.files_read) == (["Cup", "Ink", "Map"], 0)
    assert products(first) == ["Ink", "Pen", "Pen"]  # what was read before stays as it was


def test_a_stopped_refresh_can_be_repeated(spark, scratch, monkeypatch):
    exports, store = f"{scratch}/exports", f"{scratch}/store"
    write(exports, "a.csv", ["Pen"])
    current.refresh_lines(spark, exports, store)
    write(exports, "b.csv", ["Ink"])
    with monkeypatch.context() as patched:
        patched.setattr(current, "replace_text", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            current.refresh_lines(spark, exports, store)
    repeated = current.refresh_lines(spark, exports, store)
    assert (products(repeated), repeated.files_read) == (["Ink", "Pen"], 1)


def test_reports_count_a_line_added_a_moment_ago(spark, scratch):
    line = ("1", "Pen", "1", "2.5", "01/05/19 10:00", "1 Oak St, Port Alder, CA 94012", None, "f")
    table = f"{scratch}/order_lines.parquet"
    for revenue in (2.5, 5.0, 7.5):
        spark.createDataFrame([line], orders.RAW_SCHEMA).write.mode("append").parquet(table)
        assert rows(jobs.monthly_revenue(spark, scratch)) == rows(jobs.monthly_revenue(spark, scratch)) == [(1, revenue)]
