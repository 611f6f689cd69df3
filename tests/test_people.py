# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
from datetime import datetime

from tablekit.plans.people import complete_people, enrich_people, merge_sends, people_city_summary, people_flag_mismatch, people_history, read_history

from .conftest import rows

PEOPLE = "name string, age bigint, city string, over_30 boolean"
# invented person records, including a repeat and a changed age
DATA = [
    ("Ana", 30, "Ashby", True), ("Ana", 30, "Ashby", True), ("Ana", 41, None, True),
    (" Bo", None, "Ashby", None), ("Cy", 70, "Bellmoor", True), ("Di", -1, None, False),
]


def test_enrich_people(spark):
    df = spark.createDataFrame(DATA, PEOPLE)
    got = [tuple(r) for r in enrich_people(df.repartition(3)).orderBy("id").collect()]
    assert [r[0] for r in got] == list(range(6))
    assert got[0] == (0, " Bo", None, None, None, "Ashby")
    assert got[1][1:] == ("Ana", 30, 1995, 37, "Ashby")
    assert got[3][1:] == ("Ana", 41, 1984, 26, None)
    assert got[4][1:] == ("Cy", 70, 1955, -3, "Bellmoor")


def test_city_summary_and_mismatch(spark):
    df = spark.createDataFrame(DATA, PEOPLE)
    summary = {r["city"]: tuple(r)[1:] for r in people_city_summary(df).collect()}
    assert summary["Ashby"] == (3, 2, 30.0, 2)
    assert summary[None] == (2, 2, 20.0, 1)
    assert rows(people_flag_mismatch(df)) == [("Ana", 30, True), ("Ana", 30, True)]


SENDS = "person_id bigint, sent_at timestamp_ntz, name string, age bigint, city string"


def at(day):
    return datetime(2024, 1, day)


# invented sends: a repeat, a value that returns, two that share their time, and a namesake
SENT = [
    (1, at(1), "Ana", 30, "Ashby"), (1, at(1), "Ana", 30, "Ashby"), (1, at(3), "Ana", 30, "Ashby"),
    (1, at(5), "Ana", 30, None), (1, at(6), "Ana", 30, None), (1, at(9), "Ana", 30, "Ashby"),
    (2, at(2), None, 7, "Ashby"), (2, at(2), "Bo", None, "Ashby"), (2, at(2), "Bo", 5, None), (3, at(1), "Ana", 30, "Ashby"),
]
VERSIONS = [
    (1, "Ana", 30, "Ashby", at(1), at(5)), (1, "Ana", 30, None, at(5), at(9)), (1, "Ana", 30, "Ashby", at(9), None),
    (2, "Bo", 5, None, at(2), None), (3, "Ana", 30, "Ashby", at(1), None),
]


def test_history(spark):
    got = people_history(spark.createDataFrame(SENT, SENDS)).orderBy("person_id", "valid_from").collect()
    assert [tuple(r) for r in got] == VERSIONS


def test_history_merged_in_batches(spark, scratch):
    store = f"{scratch}/people"
    assert read_history(spark, store).count() == 0
    late_first = [SENT[5:], SENT[:2], SENT[2:5], SENT[:2], []]
    for batch in late_first:
        merge_sends(spark, spark.createDataFrame(batch, SENDS), store, buckets=3)
    got = read_history(spark, store).orderBy("person_id", "valid_from").collect()
    assert [tuple(r) for r in got] == VERSIONS
    latest = read_history(spark, store, latest=True).orderBy("person_id").collect()
    assert [tuple(r) for r in latest] == [v for v in VERSIONS if v[-1] is None]
    assert spark.read.parquet(f"{store}/sends").count() == len(set(SENT))


def test_complete_people(spark):
    sends = spark.createDataFrame(
        [
            (1, datetime(2019, 1, 1), "Ana Fee", 40, "Ashby"), (1, datetime(2019, 2, 1), " ana  FEE", -1, None),
            (1, datetime(2019, 1, 1), "Ana Fee", 41, "Aldham"),                       # the greatest counts on a tie
            (2, datetime(2019, 1, 1), "Bo", 30, "Ashby"), (3, datetime(2019, 1, 1), "BO", 31, "Ashby"),
        ],
        "person_id bigint, sent_at timestamp_ntz, name string, age bigint, city string",
    )
    people = spark.createDataFrame(
        [("ANA Fee ", 120, None, None), ("Ana Fee", 7, "Elmwood", None), ("Ana Fee", 7, "Elmwood", None),
         ("Bo", None, None, None), ("Cy", -1, "Ashby", None), (None, 5, None, None)],
        PEOPLE,
    )
    assert rows(complete_people(people, sends)) == [
        (None, None, 5, None), (None, "Bo", None, None), (None, "Cy", None, "Ashby"),
        (1, "ANA Fee ", 41, "Ashby"), (1, "Ana Fee", 7, "Elmwood"), (1, "Ana Fee", 7, "Elmwood"),
    ]
