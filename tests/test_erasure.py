# Every order line here is made up for the tests.
import datetime as dt
import glob

import pytest

from tablekit.plans import erasure, store

from .conftest import rows
from .test_orders import line, raw_lines

HERE, THERE = "1 Oak St, Ashby, NY 10001", "2 Elm St, Ashby, NY 10001"
LINES = [
    line("1", "A", address=HERE),
    line("1", "A", address=HERE),
    line("2", "B", address="1  OAK st, Ashby, NY 10001 "),   # the same address, written differently
    line("3", "C", address=THERE),
    line("3", "C", address=THERE),
    line("4", "D", date="04/01/19 10:00", address=HERE),      # alone in its month
    line("5", "E", date="05/01/19 10:00", address=THERE),
    line("6", "F", date="TBD", address=HERE),                 # alone among lines without a time
]


@pytest.fixture()
def order_store(spark, scratch):
    return store.publish_order_lines(spark, raw_lines(spark, LINES), f"{scratch}/store").store


def asked(spark, *addresses):
    return spark.createDataFrame([(a,) for a in addresses], "address string")


def test_lines_go_and_other_months_keep_their_files(spark, order_store):
    may = glob.glob(f"{order_store}/year=2019/month=5/*.parquet")
    report = erasure.erase_addresses(spark, order_store, asked(spark, HERE.upper(), None))
    assert rows(report) == [(None, None, 1, 0), (2019, 3, 3, 2), (2019, 4, 1, 0), (2019, 5, 0, 1)]
    assert rows(store.read_store(spark, order_store), "order_id") == [("3",), ("3",), ("5",)]
    assert glob.glob(f"{order_store}/year=2019/month=5/*.parquet") == may
    assert spark.read.parquet(f"{order_store}/{erasure.STAGED}").count() == 0
    again = erasure.erase_addresses(spark, order_store, asked(spark, HERE))
    assert {r.lines_erased for r in again.collect()} == {0}


@pytest.mark.parametrize("few", [0, 1, 100])
def test_many_addresses_go_like_few(spark, order_store, few):
    report = erasure.erase_addresses(spark, order_store, asked(spark, HERE), few=few)
    assert rows(report) == [(None, None, 1, 0), (2019, 3, 3, 2), (2019, 4, 1, 0), (2019, 5, 0, 1)]
    assert rows(store.read_store(spark, order_store), "order_id") == [("3",), ("3",), ("5",)]


def test_store_takes_new_files_afterwards(spark, order_store):
    erasure.erase_addresses(spark, order_store, asked(spark, HERE))
    late = raw_lines(spark, [line("7", "G", date="04/02/19 10:00", address=THERE, received=dt.datetime(2019, 5, 2), file="orders_2019_05.csv")])
    assert store.merge_late_files(spark, late, order_store) == 1
    assert rows(store.read_store(spark, order_store), "order_id") == [("3",), ("3",), ("5",), ("7",)]


@pytest.mark.parametrize("stopped_at", ["replace_text", "overwrite_partitions"])
def test_stopped_run_loses_nothing_and_can_be_repeated(spark, order_store, monkeypatch, stopped_at):
    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(erasure, stopped_at, stop)
        with pytest.raises(KeyboardInterrupt):
            erasure.erase_addresses(spark, order_store, asked(spark, HERE))
    erasure.erase_addresses(spark, order_store, asked(spark, HERE))
    assert rows(store.read_store(spark, order_store), "order_id") == [("3",), ("3",), ("5",)]


def test_addresses_of_orders(spark, scratch):
    data = [line("100", "A", address=HERE), line("101", "A", address=THERE), line("200", "B", address=HERE)]
    folder = store.publish_order_lines(spark, raw_lines(spark, data), f"{scratch}/store").store
    assert rows(erasure.addresses_of_orders(spark, folder)) == [(HERE,)]
