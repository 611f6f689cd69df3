# Every row in this module is made up for the tests, including the deliberately malformed
# values (unreadable numbers and dates, stray spaces, repeated header lines).
import math
import uuid

import pytest

from tablekit.plans import films
from tablekit.sources.files import write_tsv_exact

from .conftest import rows

CREDITS = "actor string, title string, year string"
RATINGS = "rating double, title string, year string"
NAN = float("nan")


@pytest.fixture()
def film_tables(spark):
    credits = spark.createDataFrame(
        [
            ("Ana", "Dawn", "1999"), ("Bo", "Dawn", " 1999 "), ("Ana", "Dawn", "1999"),   # repeated credit
            ("Cy", "Dawn", "2005.0"),                                                      # remake, other year
            ("Bo", "Echo", "1999"), ("Di", "Echo", "1999"),
            (None, "Fog", "2005"), ("Ana", "Fog", "2005"),
            ("Ed", "Gale", "unknown"),
            ("Ana", "Hush", "2005"),
        ],
        CREDITS,
    )
    ratings = spark.createDataFrame(
        [
            (8.0, "Dawn", "1999"), (6.0, "Dawn", "1999"),   # two ratings
            (8.0, "Echo", "1999"),                         # tie at 8.0: Dawn wins by title
            (9.5, "Fog", "2005"), (NAN, "Hush", "2005"),
            (9.9, "Nobody", "2005"),                       # best rating but no credits
            (7.0, "Dawn", "2005"), (5.0, "Gale", None), (None, "Echo", "1999"),
            (9.0, "dawn", "1999"),                         # case differs: no match
        ],
        RATINGS,
    )
    return films.type_credits(credits), films.type_ratings(ratings)


def test_typed_years(film_tables):
    credits, _ = film_tables
    assert sorted({r["year"] for r in credits.collect()}, key=lambda y: (y is not None, y)) == [None, 1999, 2005]


def test_best_film_per_year(film_tables):
    credits, ratings = film_tables
    assert rows(films.best_film_per_year(credits, ratings)) == [(1999, "Dawn", 8.0), (2005, "Fog", 9.5)]


def test_best_film_cast(film_tables):
    credits, ratings = film_tables
    cast = films.best_film_cast(credits, films.best_film_per_year(credits, ratings))
    assert rows(cast) == [(1999, "Dawn", "Ana"), (1999, "Dawn", "Bo"), (2005, "Fog", None), (2005, "Fog", "Ana")]


def test_join_multiplies_and_null_year_never_matches(film_tables):
    credits, ratings = film_tables
    joined = films.credit_rating_join(credits, ratings)
    # Dawn 1999: 3 credits x 3 ratings... only two ratings match exactly
    assert joined.where("title = 'Dawn' AND year = 1999").count() == 6
    assert joined.where("year IS NULL").count() == 0
    left = films.credits_with_ratings_left(credits, ratings)
    assert left.where("title = 'Gale'").first()["rating"] is None


def test_actor_avg_rating_ignores_nan(film_tables):
    credits, ratings = film_tables
    got = dict(rows(films.actor_avg_rating(films.credit_rating_join(credits, ratings))))
    assert got["Ana"] == pytest.approx((8 + 6 + 8 + 6 + 9.5) / 5)
    assert got[None] == 9.5


def test_high_rated_excludes_equal_and_nan(film_tables):
    credits, ratings = film_tables
    high = films.high_rated_credits(films.credit_rating_join(credits, ratings), 7.0)
    assert high.columns == ["title", "rating", "actor", "year"]
    assert all(r["rating"] > 7.0 and not math.isnan(r["rating"]) for r in high.collect())
    assert high.where("title = 'Dawn' AND year = 2005").count() == 0


def test_film_max_rating_sorted_with_null_year_first(film_tables):
    _, ratings = film_tables
    got = films.film_max_rating(ratings).collect()
    assert got[0]["year"] is None
    hush = [r for r in got if r["title"] == "Hush"][0]
    assert hush["rating"] is None


def test_sql_and_dataframe_questions_agree(spark, film_tables):
    credits, ratings = film_tables
    native = films.film_questions_native(credits, ratings)
    sql = films.film_questions_sql(spark, credits, ratings)
    assert rows(native.actor_avg_rating) == rows(sql.actor_avg_rating)
    assert rows(native.high_rated_credits) == rows(sql.high_rated_credits)
    assert rows(native.film_max_rating) == rows(sql.film_max_rating)


def test_unmatched_reports(film_tables):
    credits, ratings = film_tables
    unmatched = rows(films.ratings_without_credits(credits, ratings), "title", "year")
    assert ("Gale", None) in unmatched and ("Nobody", 2005) in unmatched and ("dawn", 1999) in unmatched
    assert rows(films.films_without_ratings(credits, ratings)) == []


def test_actor_film_counts(film_tables):
    credits, _ = film_tables
    got = {r["actor"]: (r["films"], r["first_year"], r["last_year"]) for r in films.actor_film_counts(credits).collect()}
    assert got["Ana"] == (3, 1999, 2005)
    assert got["Ed"] == (1, None, None)
    assert None not in got


def test_costars_and_top_pairs(film_tables):
    credits, _ = film_tables
    pairs = rows(films.costar_pair_counts(credits))
    assert pairs == [("Ana", "Bo", 1), ("Bo", "Di", 1)]
    assert [tuple(r) for r in films.top_costar_pairs(credits, 1).collect()] == [("Ana", "Bo", 1)]


def test_rating_histogram(film_tables):
    _, ratings = film_tables
    got = {r["bin"]: r["ratings"] for r in films.rating_histogram(ratings).collect()}
    assert len(got) == 9 and got[8] == 3 and got[7] == 2 and got[6] == 1 and sum(got.values()) == 8


def test_film_analysis_side_outputs(film_tables):
    credits, ratings = film_tables
    result = films.film_analysis(credits, ratings)
    assert result.joined_rows == films.credit_rating_join(credits, ratings).count()
    assert rows(result.best_film_per_year) == [(1999, "Dawn", 8.0), (2005, "Fog", 9.5)]
    assert rows(result.top_costar_pairs) == [("Ana", "Bo", 1), ("Bo", "Di", 1)]
    result.release()
    assert all(not df.is_cached for df in result.cached)


def test_film_data_quality(spark, film_tables):
    raw_credits = spark.createDataFrame([("a", "t", "1999"), ("a", "t", "1999"), (None, "u", None), ("b", "v", "x")], CREDITS)
    raw_ratings = spark.createDataFrame([(1.0, "t", "1999"), (NAN, "w", "2000"), (None, "t", None)], RATINGS)
    r = films.film_data_quality(raw_credits, raw_ratings).first().asDict()
    assert r == {"credit_rows": 4, "null_actor": 1, "null_year": 1, "bad_year": 1, "repeated_credits": 1,
                 "rating_rows": 3, "missing_rating": 2, "unmatched_ratings": 2, "unrated_films": 0}


def test_top_actors_by_avg_rating(spark):
    credits = spark.createDataFrame([(a, f"f{i}", "2000") for a in ["x", "y"] for i in range(5)] + [("z", "f0", "2000")], CREDITS)
    ratings = spark.createDataFrame([(float(i + 1), f"f{i}", "2000") for i in range(5)] + [(5.0, "f0", "2000")], RATINGS)
    got = [tuple(r) for r in films.top_actors_by_avg_rating(films.type_credits(credits), films.type_ratings(ratings), 5, 20).collect()]
    assert got == [("x", 5, pytest.approx(3.4)), ("y", 5, pytest.approx(3.4))]


def test_preview_and_join(film_tables):
    credits, ratings = film_tables
    result = films.preview_and_join(credits, ratings, "title", 5)
    assert result.credits_preview.count() == 5 and result.ratings_preview.count() == 5
    # remakes pair with every rating of the same title, whatever the year
    dawn = result.joined.where("title = 'Dawn'").collect()
    assert len(dawn) == 4 * 3
    assert {(r["credit_year"], r["rating_year"]) for r in dawn} == {(1999, 1999), (2005, 1999), (1999, 2005), (2005, 2005)}


def test_costar_pair_years(spark):
    credits = films.type_credits(spark.createDataFrame(
        [("a", "x", "1990"), ("b", "x", "1990"), ("a", "y", "2001"), ("b", "y", "2001"), ("a", "z", None), ("b", "z", None)],
        CREDITS))
    assert rows(films.costar_pair_years(credits)) == [("a", "b", 3, 1990, 2001)]


def test_film_rating_spread(spark):
    ratings = films.type_ratings(spark.createDataFrame(
        [(9.0, "a", "2000"), (6.5, "a", "2000"), (NAN, "a", "2000"), (7.0, "b", "2000"), (5.0, "b", "2000"), (3.0, "c", None), (8.0, "c", None)],
        RATINGS))
    assert rows(films.film_rating_spread(ratings)) == [("a", 2000, 2, 6.5, 9.0), ("c", None, 2, 3.0, 8.0)]


def test_spellings_of_one_actor(spark):
    names = ["Zoë Ann", "Zoë Ann", "zoe  ann ", "ZOË ANN", None, "Bo", "bo"]
    credits = spark.createDataFrame([(n, "Dawn", 1999) for n in names], "actor string, title string, year int")
    expected = [("Bo", "bo", 1, "Bo"), ("ZOË ANN", "zoe ann", 1, "Zoë Ann"), ("Zoë Ann", "zoe ann", 2, "Zoë Ann"),
                ("bo", "bo", 1, "Bo"), ("zoe  ann ", "zoe ann", 1, "Zoë Ann")]
    assert rows(films.resolve_actor_names(credits)) == expected
    assert rows(spark.sql("SELECT DISTINCT spelling_key(actor) FROM {c} WHERE actor IS NOT NULL", c=credits)) == [("bo",), ("zoe ann",)]
    assert {r.canonical for r in films.resolve_actor_names(credits, lambda name: None, "one_key").collect()} == {"Zoë Ann"}


def test_career_spells(spark):
    data = [("Ana", "Dawn", 1990), ("Ana", "Dawn", 1990), ("Ana", "Echo", 1990), ("Ana", "Fog", 1995), ("Ana", "Gale", 2001),
            ("Bo", "Dawn", None), (None, "Dawn", 1990)]
    credits = spark.createDataFrame(data, "actor string, title string, year int")
    assert rows(films.actor_career_spells(credits)) == [("Ana", 1990, 1995, 3), ("Ana", 2001, 2001, 1)]
    every_year = films.actor_career_spells(credits, lambda years: [(y, y) for y in years])
    assert rows(every_year) == [("Ana", 1990, 1990, 2), ("Ana", 1995, 1995, 1), ("Ana", 2001, 2001, 1)]


def test_ratings_take_the_credited_title(spark):
    credits = spark.createDataFrame(
        [("a", "The  Fog", 1999), ("b", "THE FOG", 1999), ("c", "THE FOG", 1999), ("a", "Straße", 2001), ("a", "Echo", None)],
        "actor string, title string, year int",
    )
    ratings = spark.createDataFrame(
        [(1.0, "the fog\u00a0", 1999), (2.0, "The  Fog", 1999), (3.0, "the fog", 2000), (4.0, "STRASSE", 2001), (None, "Echo", None), (4.0, "STRASSE", 2001)],
        "rating double, title string, year int",
    )
    repaired = films.repair_film_ratings(credits, ratings)
    assert rows(repaired) == [
        (None, "Echo", None, "none"), (1.0, "THE FOG", 1999, "repaired"), (2.0, "The  Fog", 1999, "exact"),
        (3.0, "the fog", 2000, "none"), (4.0, "Straße", 2001, "repaired"), (4.0, "Straße", 2001, "repaired"),
    ]
    assert rows(films.repair_film_ratings(credits, repaired.drop("match")), "title") == rows(repaired, "title")


def test_titles_are_compared_by_unicode_case_folding(spark):
    credits = spark.createDataFrame([("a", t, 1999) for t in ("Große Straße", "\u212aelvin", "ILIK")], "actor string, title string, year int")
    ratings = spark.createDataFrame([(1.0, t, 1999) for t in ("GRO\u1e9eE STRA\u1e9eE", "kelvin", "\u0131l\u0131k")], "rating double, title string, year int")
    assert rows(films.repair_film_ratings(credits, ratings), "title", "match") == [
        ("Große Straße", "repaired"), ("\u0131l\u0131k", "none"), ("\u212aelvin", "repaired")
    ]


def test_rating_spread_is_exact(spark):
    ratings = spark.createDataFrame([(2.4, "Dawn", 1999), (4.4, "Dawn", 1999), (1.0, "Echo", 1999), (3.1, "Echo", 1999)], "rating double, title string, year int")
    assert rows(films.film_rating_spread(ratings), "title") == [("Echo",)]


def test_film_catalogue(spark):
    credits = spark.createDataFrame(
        [("Zoë Lee", "Dawn", 1999), ("Zoë Lee", "Dawn", 1999), ("ZOE LEE ", "Dawn", 1999), ("Bo", "Dawn", 1999), ("ZOE LEE ", "Dawn", 2005),
         (None, "Dawn", None), (None, "Echo", 2001), ("Zoë Lee", "Dawn", 2005)],
        "actor string, title string, year int",
    )
    ratings = spark.createDataFrame(
        [(8.0, "dawn ", 1999), (6.0, "Dawn", 1999), (NAN, "Dawn", 1999), (None, "Dawn", 2005), (5.0, "Fog", 1980)],
        "rating double, title string, year int",
    )
    assert rows(films.film_catalogue(credits, ratings)) == [
        ("Dawn", None, [], 0, None, None, None),
        ("Dawn", 1999, ["Bo", "Zoë Lee"], 2, 7.0, 8.0, None),
        ("Dawn", 2005, ["Zoë Lee"], 0, None, None, 1999),
        ("Echo", 2001, [], 0, None, None, None),
        ("Fog", 1980, [], 1, 5.0, 5.0, None),
    ]


def test_film_files_join_by_id_with_every_value_as_it_was(spark, scratch):
    titles = ["007", "", 'say "so"', '"', "a\tb", "line\nbreak", "line\r\nbreak", "\rx", "back\\slash", '\\"', " spaced ", "#hash", "null", "\\N", "é"]
    credits = [(i, title, None if i % 2 else 1999, names) for i, title in enumerate(titles) for names in (None, title)]
    ratings = [(8.5, i) for i in range(len(titles))] + [(NAN, 0), (None, 1), (1.0, None), (1.0, 99)]
    write_tsv_exact(spark.createDataFrame(credits, "movieId long, title string, year int, actor string"), f"{scratch}/credits")
    write_tsv_exact(spark.createDataFrame(ratings, "rating double, movieId long"), f"{scratch}/ratings")
    made = films.join_film_files(spark, f"{scratch}/credits", f"{scratch}/ratings", show=True)
    assert made.joined.dtypes == [("movieId", "bigint"), ("title", "string"), ("year", "int"), ("actor", "string"), ("rating", "double")]
    expected = [(*c, r) for c in credits for r, film in ratings if film == c[0]]
    assert sorted(map(repr, map(tuple, made.joined.collect()))) == sorted(map(repr, expected))
    assert (made.credits_preview.count(), made.ratings_preview.count()) == (5, 5)


def test_films_stored_by_key_join_without_a_shuffle(spark, scratch, film_tables):
    credits, ratings = film_tables
    names = films.store_by_film(credits, ratings, scratch, f"films_{uuid.uuid4().hex[:8]}", buckets=3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for join in (films.credit_rating_join, films.credits_with_ratings_left):
        stored = join(*map(session.table, names))
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, join(credits, ratings).collect()))
        plan = stored._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
