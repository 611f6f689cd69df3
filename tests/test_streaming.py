# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablekit.plans import orders
from tablekit.streaming import orders as streaming

from .conftest import rows

FIELDS = ["order_id", "product", "quantity", "price", "order_date", "address", "received_at", "file_name"]
SCHEMA = pa.schema([(f, pa.string()) for f in FIELDS[:6]] + [("received_at", pa.timestamp("us")), ("file_name", pa.string())])


def land(folder, index, lines):
    """Write one export file into the landing folder with an increasing modification time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    table = pa.Table.from_pylist([dict(zip(FIELDS, line)) for line in lines], schema=SCHEMA)
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def line(order_id, product="A", quantity="1", price="10", date="03/01/19 10:00", received=dt.datetime(2019, 3, 2), file="orders_2019_03.csv"):
    return (order_id, product, quantity, price, date, "1 Oak St, Ashby, NY 10001", received, file)


def batch_clean(spark, lines):
    return orders.clean_order_lines(spark.createDataFrame(lines, orders.RAW_SCHEMA))


def test_clean_stream_restart_writes_each_line_once(spark, scratch):
    landing, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    first = [[line("1"), line("2", quantity="one")], [line("3", date="TBD")]]
    later = [[line("4"), line("4")], [line("5", date="01/01/20 00:10")]]
    for i, f in enumerate(first):
        land(landing, i, f)
    streaming.clean_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    assert streaming.read_clean_store(spark, store).count() == 2
    for i, f in enumerate(later, start=len(first)):
        land(landing, i, f)
    # a restart with the same checkpoint resumes after the files already processed
    streaming.clean_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    streaming.clean_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    everything = [l for f in first + later for l in f]
    assert rows(streaming.read_clean_store(spark, store)) == rows(batch_clean(spark, everything))
    assert os.path.isdir(os.path.join(store, "year=2020", "month=1"))


def test_dedup_stream_across_files_and_restart(spark, scratch):
    landing, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    repeat = line("7")
    land(landing, 0, [repeat, line("8"), repeat])
    streaming.dedup_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    land(landing, 1, [repeat, line("9")])
    streaming.dedup_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    assert sorted(r["order_id"] for r in streaming.read_dedup_store(spark, store).collect()) == ["7", "8", "9"]
    # the same line under another export file name is a different raw line
    land(landing, 2, [line("7", file="orders_2019_04.csv")])
    streaming.dedup_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    assert sorted(r["order_id"] for r in streaming.read_dedup_store(spark, store).collect()) == ["7", "7", "8", "9"]


def export(month):
    return f"orders_2019_{month:02d}.csv"


@pytest.mark.parametrize("files_per_trigger", [1, 2, 4])
def test_hourly_revenue_drops_lines_behind_watermark(spark, scratch, files_per_trigger):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, 0, [line("1", date="03/10/19 12:30", price="1", file=export(3))])
    # watermark for the next export: 03/10/19 12:30 minus 24 hours = 03/09/19 12:30
    land(landing, 1, [
        line("2", date="03/09/19 12:29", price="2", file=export(4)),   # before the watermark: dropped
        line("3", date="03/09/19 12:30", price="4", file=export(4)),   # exactly at the watermark: kept
    ])
    land(landing, 2, [line("4", date="03/11/19 09:00", price="8", file=export(4))])   # the same export's second part
    land(landing, 3, [line("5", date="03/10/19 09:59", price="16", file=export(5))])  # watermark now 03/10/19 09:00
    streaming.hourly_revenue_to_store(streaming.read_line_stream(spark, landing, files_per_trigger=files_per_trigger), out, ckpt)
    got = {r["window_start"]: (r["lines"], r["revenue"]) for r in streaming.read_hourly_revenue(spark, out).collect()}
    assert got == {
        dt.datetime(2019, 3, 10, 12): (1, 1.0),
        dt.datetime(2019, 3, 9, 12): (1, 4.0),
        dt.datetime(2019, 3, 11, 9): (1, 8.0),
        dt.datetime(2019, 3, 10, 9): (1, 16.0),
    }


def test_hourly_revenue_fails_without_the_previous_mark(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, 0, [line("1")])
    streaming.hourly_revenue_to_store(streaming.read_line_stream(spark, landing), out, ckpt)
    os.rename(f"{out}/batch_id=0", f"{out}/_away")
    land(landing, 1, [line("2")])
    with pytest.raises(Exception, match="watermark is not known"):
        streaming.hourly_revenue_to_store(streaming.read_line_stream(spark, landing), out, ckpt)


def test_files_much_older_than_the_newest_are_read(spark, scratch):
    landing = f"{scratch}/in"
    for i in range(3):
        land(landing, i * 3_000_000, [line(str(i))])
    streaming.clean_lines_to_store(streaming.read_line_stream(spark, landing), f"{scratch}/store", f"{scratch}/ckpt")
    assert streaming.read_clean_store(spark, f"{scratch}/store").count() == 3


def test_product_totals_stream_with_restart(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    files = [[line("1", "A", "2", "1.5"), line("2", "B")], [line("3", "A", "1", "1.5", date="TBD")], [line("4", "B", "3", "10")]]
    land(landing, 0, files[0])
    streaming.product_totals_to_store(streaming.read_line_stream(spark, landing), out, ckpt)
    land(landing, 1, files[1])
    land(landing, 2, files[2])
    streaming.product_totals_to_store(streaming.read_line_stream(spark, landing), out, ckpt)
    got = rows(streaming.read_product_totals(spark, out))
    assert got == [("A", 2, 3, 4.5), ("B", 2, 4, 40.0)]


def test_late_lines_stream(spark, scratch):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, 0, [
        line("1", date="03/01/19 00:00", received=dt.datetime(2019, 3, 8, 0, 0)),      # exactly 7 days: not late
        line("2", date="03/01/19 00:00", received=dt.datetime(2019, 3, 9, 12, 0)),     # 8.5 days
        line("3", date="TBD", received=dt.datetime(2019, 5, 1)),
    ])
    streaming.late_lines_to_store(streaming.read_line_stream(spark, landing), out, ckpt)
    got = streaming.read_stream_output(spark, out, streaming.LATE_LINES_SCHEMA).collect()
    assert [(r["order_id"], r["delay_days"]) for r in got] == [("2", pytest.approx(8.5))]


def forget_last_commit(ckpt):
    """Simulate a crash after the last batch wrote its output but before it was committed."""
    commits = os.path.join(ckpt, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    return int(last)


@pytest.mark.parametrize("job", ["hourly", "dedup", "totals"])
def test_replayed_batch_after_crash_counts_once(spark, scratch, job):
    landing, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(landing, 0, [line("1", date="03/10/19 12:30", price="1"), line("1", date="03/10/19 12:30", price="1")])
    land(landing, 1, [line("2", date="03/09/19 12:29", price="2"), line("3", date="03/11/19 09:00", price="8"),
                      line("1", date="03/10/19 12:30", price="1")])
    run, read = {
        "hourly": (streaming.hourly_revenue_to_store, streaming.read_hourly_revenue),
        "dedup": (streaming.dedup_lines_to_store, streaming.read_dedup_store),
        "totals": (streaming.product_totals_to_store, streaming.read_product_totals),
    }[job]
    run(streaming.read_line_stream(spark, landing), out, ckpt)
    before = rows(read(spark, out))
    assert forget_last_commit(ckpt) == 1
    run(streaming.read_line_stream(spark, landing), out, ckpt)
    assert rows(read(spark, out)) == before


def test_dedup_stream_with_missing_file_name(spark, scratch):
    landing, store, ckpt = f"{scratch}/in", f"{scratch}/store", f"{scratch}/ckpt"
    orphan = line("6", file=None)
    land(landing, 0, [orphan, orphan])
    streaming.dedup_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    land(landing, 1, [orphan])
    streaming.dedup_lines_to_store(streaming.read_line_stream(spark, landing), store, ckpt)
    assert [r["order_id"] for r in streaming.read_dedup_store(spark, store).collect()] == ["6"]
