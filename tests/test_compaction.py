"""Merging the small files of a streamed store. Order lines are made up for the tests."""

import glob
import json
import os

import pytest

from tablekit.plans import orders
from tablekit.streaming import compaction
from tablekit.streaming import orders as streaming

from .conftest import rows


def land(spark, folder, numbers):
    """One export file per number, with lines of two months, one without a date, and repeats."""
    for n in numbers:
        dates = ["01/05/19 10:00", "01/05/19 10:00", "02/07/19 11:30", "TBD"]
        lines = [(f"{n}{i // 2}", "Pen", "1", "2.5", date, "1 Oak St, Port Alder, CA 94012", None, f"f{n}") for i, date in enumerate(dates)]
        spark.createDataFrame(lines, orders.RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/{n:03d}")


def ingest(spark, scratch):
    streaming.clean_lines_to_store(streaming.read_line_stream(spark, f"{scratch}/in/*"), f"{scratch}/store", f"{scratch}/progress")
    return rows(streaming.read_clean_store(spark, f"{scratch}/store"))


def data_files(scratch):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{scratch}/store/year=*/month=*/*.parquet")}


def test_months_get_one_file_and_the_stream_goes_on(spark, scratch):
    land(spark, f"{scratch}/in", range(4))
    stored = ingest(spark, scratch)
    assert len(stored) == 16
    got = rows(compaction.compact_store(spark, f"{scratch}/store"))
    assert got == [(None, None, 4, 4, 1), (2019, 1, 8, 4, 1), (2019, 2, 4, 4, 1)]
    assert rows(streaming.read_clean_store(spark, f"{scratch}/store")) == stored

    files = data_files(scratch)
    again = rows(compaction.compact_store(spark, f"{scratch}/store"))
    assert again == [(None, None, 4, 1, 1), (2019, 1, 8, 1, 1), (2019, 2, 4, 1, 1)] and data_files(scratch) == files

    # Enough further batches that the sink summarises its log, compacted entries included.
    land(spark, f"{scratch}/in", range(4, 12))
    assert len(ingest(spark, scratch)) == 48
    assert os.path.exists(f"{scratch}/store/_spark_metadata/9.compact")
    assert {r[3:] for r in rows(compaction.compact_store(spark, f"{scratch}/store"))} == {(9, 1)}
    land(spark, f"{scratch}/in", [12])
    assert len(ingest(spark, scratch)) == 52


def test_large_months_keep_several_files(spark, scratch):
    land(spark, f"{scratch}/in", range(5))
    stored = ingest(spark, scratch)
    size = max(m.bytes for m in compaction.months_of_store(spark, f"{scratch}/store").collect())
    got = rows(compaction.compact_store(spark, f"{scratch}/store", target_bytes=size // 2 + 1))
    assert all(1 <= after <= 2 < before for *_, before, after in got)
    assert rows(streaming.read_clean_store(spark, f"{scratch}/store")) == stored


@pytest.mark.parametrize("stop_at", range(6))
def test_a_stopped_run_loses_and_doubles_nothing(spark, scratch, monkeypatch, stop_at):
    land(spark, f"{scratch}/in", range(3))
    stored = ingest(spark, scratch)
    replace, calls = compaction.replace_text, []

    def failing(*args):
        if len(calls) == stop_at:
            raise KeyboardInterrupt
        calls.append(args)
        replace(*args)

    with monkeypatch.context() as patched:
        patched.setattr(compaction, "replace_text", failing)
        try:
            compaction.compact_store(spark, f"{scratch}/store")
        except KeyboardInterrupt:
            pass
        else:
            assert stop_at == 5  # the whole run takes five steps: the plan, three logs, the end
    if stop_at % 2:
        land(spark, f"{scratch}/in", [3])
        assert len(ingest(spark, scratch)) == len(stored) + 4
    else:
        assert rows(streaming.read_clean_store(spark, f"{scratch}/store")) == stored
    assert {after for *_, after in rows(compaction.compact_store(spark, f"{scratch}/store"))} == {1}
    assert json.loads(compaction.read_text(spark, f"{scratch}/store/{compaction.PENDING}")) == {}


def test_each_part_of_a_month_is_a_file(spark, scratch):
    for n in range(10):
        lines = [(f"{n}-{i}", "Pen", "1", "2.5", "01/05/19 10:00", "1 Oak St, Port Alder, CA 94012", None, f"f{n}") for i in range(30)]
        spark.createDataFrame(lines, orders.RAW_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{n:03d}")
    stored = ingest(spark, scratch)
    [month] = compaction.months_of_store(spark, f"{scratch}/store").collect()
    got = rows(compaction.compact_store(spark, f"{scratch}/store", target_bytes=-(-month.bytes // 8)))
    assert got == [(2019, 1, 300, 10, 8)]
    assert rows(streaming.read_clean_store(spark, f"{scratch}/store")) == stored
