# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tablekit.plans.films import read_credit_export, type_credits
from tablekit.plans.orders import EXPORT_HEADER, read_order_exports
from tablekit.plans.people import read_people_export
from tablekit.plans.staff import read_staff_export
from tablekit.sources.files import (
    infer_csv_types,
    overwrite_partitions,
    pieces_for,
    scan_partitioned,
    scan_tsv,
    write_csv,
    write_partitioned,
)

from .conftest import rows

HEADER = ",".join(EXPORT_HEADER)


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_order_exports_folder(spark, scratch):
    # invented export files: a repeated header, a blank line of empty fields, a quoted comma
    write(f"{scratch}/in/orders_2019_01.csv", HEADER + "\n1,Widget ,2,3.5,01/02/19 10:00,\"9 Elm St, Ashby, NY 10001\"\n" + HEADER + "\n,,,,,\n")
    write(f"{scratch}/in/orders_2019_02.csv", HEADER + "\n2,Gizmo,one,N/A,TBD,\"1 Oak St, Bellmoor, CA 94000\"\n")
    raw = read_order_exports(spark, f"{scratch}/in/*.csv")
    assert raw.columns == ["order_id", "product", "quantity", "price", "order_date", "address"]
    got = rows(raw)
    assert len(got) == 4
    assert ("1", "Widget ", "2", "3.5", "01/02/19 10:00", "9 Elm St, Ashby, NY 10001") in got
    assert (None, None, None, None, None, None) in got
    assert ("Order ID", "Product", "Quantity Ordered", "Price Each", "Order Date", "Purchase Address") in got


def test_infer_csv_types(spark, scratch):
    write(f"{scratch}/a.csv", "i,b,d,s\n1,3000000000,1.5,x\n2,4,2,y\n")
    write(f"{scratch}/b.csv", "i,b,d,s\n,5,3,\n")
    write(f"{scratch}/c.csv", "i,b,d,s\n,,,\n")
    got = rows(infer_csv_types(spark, scratch))
    assert got == [(1, "i", "int"), (2, "b", "bigint"), (3, "d", "double"), (4, "s", "string")]


def test_repeated_headers_have_no_say_in_the_types(spark, scratch):
    write(f"{scratch}/a.csv", "n,m\n1,2\nn,m\n3,4\n")
    write(f"{scratch}/b.csv", "n,m\n5,\n7,m\n")
    assert rows(infer_csv_types(spark, scratch)) == [(1, "n", "int"), (2, "m", "string")]


def test_tsv_positional_and_unclosed_quote(spark, scratch):
    write(f"{scratch}/c.tsv", "Zoë Ann\tThe \"Long Night\t 1999 \nBob\tPlain\t1999.0\n")
    quoted = rows(scan_tsv(spark, f"{scratch}/c.tsv", ["actor", "title", "year"], quote=""))
    assert ("Zoë Ann", "The \"Long Night", " 1999 ") in quoted
    typed = rows(type_credits(read_credit_export(spark, f"{scratch}/c.tsv")), "actor", "year")
    assert ("Bob", 1999) in typed


def test_tsv_round_trip_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([("Ana ", "T", " 2001 "), (None, "U", None)], "actor string, title string, year string")
    write_csv(df, f"{scratch}/t", header=False, sep="\t")
    back = read_credit_export(spark, f"{scratch}/t")
    assert rows(back) == rows(df)


def test_json_array_and_lines(spark, scratch):
    # invented person records
    records = [{"name": "Ana", "age": 31, "city": "Ashby", "over_30": True}, {"name": "Bo", "age": 30}]
    write(f"{scratch}/array/p.json", "[\n" + ",\n".join(json.dumps(r) for r in records) + "\n]\n")
    write(f"{scratch}/lines/p.json", "\n".join(json.dumps(r) for r in records) + "\n")
    expected = [("Ana", 31, "Ashby", True), ("Bo", 30, None, None)]
    assert rows(read_people_export(spark, f"{scratch}/array", multiline=True)) == expected
    assert rows(read_people_export(spark, f"{scratch}/lines", multiline=False)) == expected


def test_staff_csv_inferred(spark, scratch):
    write(f"{scratch}/s.csv", "name,units,amount,city,code\nJosé,3,120,Ashby,K07\n,,,,\nAna,,50,,X01\n")
    got = rows(read_staff_export(spark, f"{scratch}/s.csv"))
    assert got == sorted([("José", 3, 120, "Ashby", "K07"), (None, None, None, None, None), ("Ana", None, 50, None, "X01")],
                         key=lambda t: tuple((v is not None, v) for v in t))


def test_partitioned_store_overwrite_and_pruning(spark, scratch):
    store = f"{scratch}/store"
    first = spark.createDataFrame([(1, 2018, 1), (2, 2019, 1), (3, None, None)], "v int, year int, month int")
    write_partitioned(first, store)
    second = spark.createDataFrame([(4, 2019, 2)], "v int, year int, month int")
    write_partitioned(second, store)
    assert not os.path.exists(f"{store}/year=2018")
    assert rows(scan_partitioned(spark, store, "v int, year int, month int")) == [(4, 2019, 2)]
    write_partitioned(first, store)
    overwrite_partitions(spark.createDataFrame([(9, 2019, 1)], "v int, year int, month int"), store)
    assert rows(scan_partitioned(spark, store, "v int, year int, month int")) == [(1, 2018, 1), (3, None, None), (9, 2019, 1)]
    pruned = scan_partitioned(spark, store, "v int, year int, month int", year=2019)
    assert rows(pruned) == [(9, 2019, 1)]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_tsv_with_header(spark, scratch):
    from tablekit.sources.files import scan_tsv_header

    write(f"{scratch}/h.tsv", "movieId\ttitle\n1\tDawn\n2\tEcho\n")
    movies = scan_tsv_header(spark, f"{scratch}/h.tsv")
    assert dict(movies.dtypes) == {"movieId": "int", "title": "string"}
    assert rows(movies) == [(1, "Dawn"), (2, "Echo")]


def test_film_exports_keep_quotes(spark, scratch):
    write(f"{scratch}/c.tsv", 'Ana\t"Echo"\t1999\nBo\t"Open\t2001\nCy\tDawn\t1999\n')
    assert rows(read_credit_export(spark, f"{scratch}/c.tsv")) == [("Ana", '"Echo"', "1999"), ("Bo", '"Open', "2001"), ("Cy", "Dawn", "1999")]


def test_numeric_staff_codes_keep_their_zeros(spark, scratch):
    write(f"{scratch}/s.csv", "name,units,amount,city,code\nAna,3,x,Ashby,007\n")
    assert rows(read_staff_export(spark, f"{scratch}/s.csv")) == [("Ana", 3, None, "Ashby", "007")]


def test_overwrite_replaces_the_store_under_dynamic_mode(spark, scratch):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for year in (2018, 2019):
            write_partitioned(spark.createDataFrame([(1, year, 1)], "v int, year int, month int"), f"{scratch}/store")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [f for f in os.listdir(f"{scratch}/store") if f.startswith("year=")] == ["year=2019"]


def test_json_layout_detected_per_file(spark, scratch):
    # invented person records in both layouts inside one folder
    records = [{"name": "Ana", "age": 31, "city": "Ashby", "over_30": True}, {"name": "Bo", "age": 30}]
    write(f"{scratch}/mixed/a.json", "\ufeff\n  [\n" + ",\n".join(json.dumps(r) for r in records) + "\n]\n")
    write(f"{scratch}/mixed/b.json", json.dumps({"name": "Cy", "age": 5, "city": None, "over_30": False}) + "\n")
    got = rows(read_people_export(spark, f"{scratch}/mixed"))
    assert got == [("Ana", 31, "Ashby", True), ("Bo", 30, None, None), ("Cy", 5, None, False)]


def test_json_layout_behind_blanks_and_in_folders(spark, scratch):
    people = [{"name": "Ana", "age": 31, "city": "Ashby", "over_30": True}, {"name": "Bo", "age": 30, "city": None, "over_30": False}]
    write(f"{scratch}/in/day=1/a.json", "\n" * 3000 + " " * 5000 + "[\n" + ",\n".join(map(json.dumps, people)) + "\n]\n")
    write(f"{scratch}/in/day=2/b.json", json.dumps(people[0]))
    got = rows(read_people_export(spark, f"{scratch}/in"), "name", "age")
    assert got == [("Ana", 31), ("Ana", 31), ("Bo", 30)]


def test_sorted_files_let_a_filter_skip_row_groups(spark, scratch):
    states = ["CA", "GA", "MA", "NY", "OR", "TX", "WA", None]
    lines = spark.range(40_000).select(
        F.get(F.array(*map(F.lit, states)), F.pmod(F.xxhash64("id"), F.lit(8)).cast("int")).alias("state"), F.sha2(F.col("id").cast("string"), 256).alias("line"), F.lit(2019).alias("year")
    )
    read = {}
    for sort in ((), ("state",)):
        path = f"{scratch}/{len(sort)}"
        write_partitioned(lines, path, ["year"], sort=sort, **{"parquet.block.size": 100_000})
        ranges = []
        for file in glob.glob(f"{path}/year=2019/*.parquet"):
            meta = pq.ParquetFile(file).metadata
            ranges += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
        read[sort] = sum(r.has_min_max and r.min <= "NY" <= r.max for r in ranges) / len(ranges)
        assert spark.read.parquet(path).where("state = 'NY'").count() == lines.where("state = 'NY'").count()
    assert read[()] == 1 and read[("state",)] < 0.35


def test_lines_of_one_folder_that_one_task_reads_are_written_by_several(spark, scratch):
    lines = spark.range(100_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(2019).alias("year")).coalesce(1)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        write_partitioned(lines, f"{scratch}/store", ["year"], pieces=pieces_for(50_000_000))
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{scratch}/store/year=2019/*.parquet")) > 1
    assert rows(spark.read.parquet(f"{scratch}/store")) == rows(lines)
