"""Film credits and ratings: typing, the shared join, per-year winners, casts, co-stars.

A film is (title, year) once the year text is typed. Titles match exactly, and a NULL year
matches nothing, so ordinary equi-joins give the required semantics.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import folded_text, parse_year_text, valid_double
from tablekit.operators.columns import exact_mean
from tablekit.operators.pairs import pair_counts, top_pairs
from tablekit.operators.profiling import fixed_bin_histogram
from tablekit.operators.ranking import top_k
from tablekit.operators.udfs import udf_scalar, udf_sql
from tablekit.sources.files import scan_tsv, scan_tsv_header, write_bucketed

CREDIT_COLUMNS = ("actor", "title", "year")
RATING_COLUMNS = ("rating", "title", "year")
FILM = ["title", "year"]
# Declared text schemas of the two tab-separated exports, by position.
CREDIT_EXPORT_SCHEMA = "actor string, title string, year string"
RATING_EXPORT_SCHEMA = "rating double, title string, year string"


def read_credit_export(spark: SparkSession, path: str) -> DataFrame:
    """Raw credits from a headerless TSV, columns named by position."""
    return scan_tsv(spark, path, CREDIT_COLUMNS, CREDIT_EXPORT_SCHEMA, quote="")


def read_rating_export(spark: SparkSession, path: str) -> DataFrame:
    """Raw ratings from a headerless TSV, columns named by position."""
    return scan_tsv(spark, path, RATING_COLUMNS, RATING_EXPORT_SCHEMA, quote="")


def type_credits(raw: DataFrame) -> DataFrame:
    """(actor, title, year int): names kept as stored, the year text read as an integer."""
    return raw.select("actor", "title", parse_year_text("year").alias("year"))


def type_ratings(raw: DataFrame) -> DataFrame:
    """(rating, title, year int): ratings kept as stored, NULL and NaN included."""
    return raw.select(F.col("rating").cast("double").alias("rating"), "title", parse_year_text("year").alias("year"))


def film_keys(df: DataFrame) -> DataFrame:
    """Distinct (title, year) keys with a year. De-duplicating before a semi or anti join
    is a map-side-combined aggregate, so a film with thousands of rows sends one key to
    the join instead of all of its rows."""
    return df.where(F.col("year").isNotNull()).select(*FILM).distinct()


def credit_rating_join(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, year, actor, rating): every credit paired with every rating of its film."""
    return credits.join(ratings, FILM, "inner").select("title", "year", "actor", "rating")


def store_by_film(credits: DataFrame, ratings: DataFrame, folder: str, name: str, buckets: int = 64) -> tuple[str, str]:
    """Store typed credits and ratings as the catalog tables ``name_credits`` and ``name_ratings``, both
    dealt by film, and return their names.

    The shuffle that every join of the two needs is paid here once: :func:`credit_rating_join`,
    :func:`credits_with_ratings_left` and other joins on title and year read matching files side
    by side. Choose ``buckets`` so that a bucket fits into a task's memory.
    """
    tables = f"{name}_credits", f"{name}_ratings"
    for table, rows in zip(tables, (credits, ratings), strict=True):
        write_bucketed(rows, table, f"{folder}/{table}", FILM, buckets)
    return tables


def credits_with_ratings_left(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every credit, with its film's ratings where they exist and NULL otherwise."""
    return credits.join(ratings, FILM, "left").select("title", "year", "actor", "rating")


def join_on_key(credits: DataFrame, ratings: DataFrame, key: str = "title") -> DataFrame:
    """Credits and ratings paired on one shared column alone; what else names the film is kept
    from both sides."""
    others = [c for c in FILM if c != key]
    left = credits.select(key, "actor", *[F.col(c).alias(f"credit_{c}") for c in others])
    right = ratings.select(key, "rating", *[F.col(c).alias(f"rating_{c}") for c in others])
    columns = [key, "actor", *[f"credit_{c}" for c in others], "rating", *[f"rating_{c}" for c in others]]
    return left.join(right, key, "inner").select(columns)


@dataclass
class KeyJoin:
    credits_preview: DataFrame
    ratings_preview: DataFrame
    joined: DataFrame


def preview_and_join(credits: DataFrame, ratings: DataFrame, key: str = "title", n: int = 5, show: bool = False) -> KeyJoin:
    """The file preview job: the first ``n`` rows of each input (read from the first
    partitions only, without a sort), printed when ``show`` is set, and the two inputs
    joined on ``key``."""
    result = KeyJoin(credits.limit(n), ratings.limit(n), join_on_key(credits, ratings, key))
    if show:
        result.credits_preview.show(n, truncate=False)
        result.ratings_preview.show(n, truncate=False)
    return result


def join_film_files(spark: SparkSession, credits_path: str, ratings_path: str, n: int = 5, show: bool = False) -> KeyJoin:
    """The file preview job over two tab-separated files that name their columns in a first line
    and share the film id ``movieId``: the first ``n`` rows of each, and (movieId, title, year,
    actor, rating) for every credit and rating with the same id.

    Columns are found by name, in whatever order a file has them. Fields are read as text and
    typed here, so a title or name made of digits stays as it is.
    """
    film_id = F.col("movieId").cast("long").alias("movieId")
    credits = scan_tsv_header(spark, credits_path, infer=False, exact=True).select(film_id, "title", F.col("year").cast("int").alias("year"), "actor")
    ratings = scan_tsv_header(spark, ratings_path, infer=False, exact=True).select(film_id, F.col("rating").cast("double").alias("rating"))
    result = KeyJoin(credits.limit(n), ratings.limit(n), credits.join(ratings, "movieId"))
    if show:
        result.credits_preview.show(n, truncate=False)
        result.ratings_preview.show(n, truncate=False)
    return result


def best_film_per_year(credits: DataFrame | None, ratings: DataFrame) -> DataFrame:
    """(year, title, rating): per year, the highest valid rating among films with at least
    one credit; ties go to the smallest title.

    Films are matched with a semi join, so a film's number of credits never multiplies its
    rows. The winner is an arg-max aggregate (the minimum of (-rating, title)), which is
    combined map-side, so a year holding many films never gathers them in one task. Pass
    ``credits=None`` when every rating row is already known to belong to a credited film.
    """
    candidates = (
        ratings.where(F.col("year").isNotNull())
        .withColumn("rating", valid_double("rating"))
        .where(F.col("rating").isNotNull())
    )
    if credits is not None:
        candidates = candidates.join(film_keys(credits), FILM, "left_semi")
    best = F.min(F.struct((-F.col("rating")).alias("neg"), F.col("title").alias("title")))
    return candidates.groupBy("year").agg(best.alias("b")).select(
        "year", F.col("b.title").alias("title"), (-F.col("b.neg")).alias("rating")
    )


def best_film_cast(credits: DataFrame, winners: DataFrame) -> DataFrame:
    """(year, title, actor): distinct credits of each year's winning film.

    The winners hold one row per year, a size fixed by the calendar, so they are
    broadcast to the credits instead of shuffling the credits.
    """
    return (
        credits.join(F.broadcast(winners.select(*FILM)), FILM, "inner")
        .select("year", "title", "actor")
        .distinct()
    )


def actor_avg_rating(joined: DataFrame) -> DataFrame:
    """(actor, avg_rating) over joined rows, NULL and NaN ratings ignored; every joined row
    weighs once, and a NULL actor is a group of its own."""
    return joined.groupBy("actor").agg(exact_mean(valid_double("rating"), "decimal(20,4)").alias("avg_rating"))


def high_rated_credits(joined: DataFrame, above: float = 7.0) -> DataFrame:
    """(title, rating, actor, year) for joined rows rated strictly above ``above``; NaN is
    not a rating, although Spark orders it above every number."""
    return joined.where((F.col("rating") > F.lit(above)) & ~F.isnan("rating")).select("title", "rating", "actor", "year")


def film_max_rating(ratings: DataFrame) -> DataFrame:
    """(year, title, rating): highest valid rating of every rated film, sorted by year with
    the NULL year first; NULL when a film only has NULL or NaN ratings. Titles order the
    rows within a year, which lets the range partitioner split a busy year."""
    return (
        ratings.groupBy("year", "title")
        .agg(F.max(valid_double("rating")).alias("rating"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("title"))
    )


# Same questions in SQL; {credits} and {ratings} stand for the registered views.
FILM_MAX_RATING_VIEW_SQL = """
SELECT year, title, MAX(CASE WHEN NOT isnan(rating) THEN rating END) AS rating
FROM {ratings} GROUP BY year, title ORDER BY year ASC NULLS FIRST, title
"""
ACTOR_AVG_RATING_VIEW_SQL = """
SELECT c.actor,
       CAST(SUM(CAST(CASE WHEN NOT isnan(r.rating) THEN r.rating END AS DECIMAL(20,4))) AS DOUBLE)
         / COUNT(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
FROM {credits} c JOIN {ratings} r ON c.title = r.title AND c.year = r.year
GROUP BY c.actor
"""
HIGH_RATED_CREDITS_VIEW_SQL = """
SELECT r.title, r.rating, c.actor, r.year
FROM {ratings} r JOIN {credits} c ON r.title = c.title AND r.year = c.year
WHERE r.rating > :above AND NOT isnan(r.rating)
"""


def films_per_year_summary(ratings: DataFrame) -> DataFrame:
    """(year, films, ratings, avg_rating, max_rating) over valid ratings with a year."""
    valid = ratings.withColumn("rating", valid_double("rating")).where(
        F.col("rating").isNotNull() & F.col("year").isNotNull()
    )
    return valid.groupBy("year").agg(
        F.count_distinct("title").alias("films"),
        F.count("*").alias("ratings"),
        exact_mean("rating", "decimal(20,4)").alias("avg_rating"),
        F.max("rating").alias("max_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """(bin, lower, upper, ratings): nine unit-wide bins from 1 to 10, the last closed."""
    return fixed_bin_histogram(ratings, "rating", 1.0, 10.0, 9, "ratings")


def ratings_without_credits(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows whose film has no credit row; NULL years never match, so they are listed."""
    return ratings.join(film_keys(credits), FILM, "left_anti").select("rating", "title", "year")


def films_without_ratings(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, year, actors): credited films with a year that no rating row matches."""
    films = credits.where(F.col("year").isNotNull()).groupBy(*FILM).agg(F.count_distinct("actor").alias("actors"))
    return films.join(film_keys(ratings), FILM, "left_anti").select("title", "year", "actors")


def actor_film_counts(credits: DataFrame) -> DataFrame:
    """(actor, films, first_year, last_year) per non-NULL actor; a film is (title, year),
    a NULL year being one value of its own."""
    return (
        credits.where(F.col("actor").isNotNull())
        .groupBy("actor")
        .agg(
            F.count_distinct(F.struct(*FILM)).alias("films"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def approx_distinct_actors_per_year(credits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(year, actors_est) from HyperLogLog sketches; ``rsd`` is the relative error."""
    return (
        credits.where(F.col("year").isNotNull() & F.col("actor").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("actor", rsd).cast("double").alias("actors_est"))
    )


def top_actors_by_avg_rating(credits: DataFrame, ratings: DataFrame, min_films: int = 5, k: int = 20) -> DataFrame:
    """(actor, films, avg_rating): actors with at least ``min_films`` scored films, best
    ``k`` by the mean of their films' scores (a film's score is its mean valid rating)."""
    scores = (
        ratings.withColumn("rating", valid_double("rating"))
        .where(F.col("rating").isNotNull())
        .groupBy(*FILM)
        .agg(exact_mean("rating", "decimal(20,4)").alias("score"))
    )
    per_actor = (
        credits.where(F.col("actor").isNotNull())
        .select("actor", *FILM)
        .distinct()
        .join(scores, FILM, "inner")
        .groupBy("actor")
        .agg(F.count("*").alias("films"), exact_mean("score", "decimal(38,18)").alias("avg_rating"))
        .where(F.col("films") >= min_films)
    )
    return top_k(per_actor, [F.col("avg_rating").desc(), F.col("films").desc(), F.col("actor").asc()], k)


def costar_pair_counts(credits: DataFrame, max_group_items: int = 2048) -> DataFrame:
    """(actor_a, actor_b, films): films shared by each pair of different actors, a < b.
    Repeated credits add nothing; a NULL year is a film key of its own."""
    return pair_counts(credits, FILM, "actor", "actor_a", "actor_b", "films", max_group_items)


def top_costar_pairs(credits: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pairs sharing most films; ties by actor_a then actor_b."""
    return top_pairs(credits, FILM, "actor", k, "actor_a", "actor_b", "films")


def film_data_quality(raw_credits: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """One row of defect counts over the two exports. Each count is a scalar subquery over
    its table; Spark merges the subqueries that scan the same input."""
    spark = raw_credits.sparkSession
    credits, ratings = type_credits(raw_credits), type_ratings(raw_ratings)
    typed_year = parse_year_text("year")
    credit_stats = raw_credits.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("actor").isNull()).alias("null_actor"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(F.col("year").isNotNull() & typed_year.isNull()).alias("bad_year"),
    )
    rating_stats = raw_ratings.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("rating").isNull() | F.isnan("rating")).alias("missing"),
    )
    distinct_credits = raw_credits.distinct().select(F.count("*")).scalar()
    unmatched = ratings_without_credits(credits, ratings).select(F.count("*")).scalar()
    unrated = films_without_ratings(credits, ratings).select(F.count("*")).scalar()

    def stat(frame, name):
        return frame.select(name).scalar()

    return spark.range(1).select(
        stat(credit_stats, "rows").alias("credit_rows"),
        stat(credit_stats, "null_actor").alias("null_actor"),
        stat(credit_stats, "null_year").alias("null_year"),
        stat(credit_stats, "bad_year").alias("bad_year"),
        (stat(credit_stats, "rows") - distinct_credits).alias("repeated_credits"),
        stat(rating_stats, "rows").alias("rating_rows"),
        stat(rating_stats, "missing").alias("missing_rating"),
        unmatched.alias("unmatched_ratings"),
        unrated.alias("unrated_films"),
    )


# ---------------------------------------------------------------- the three film jobs

@dataclass
class FilmQuestions:
    best_film_per_year: DataFrame
    film_max_rating: DataFrame
    actor_avg_rating: DataFrame
    high_rated_credits: DataFrame
    joined: DataFrame | None = None

    def release(self) -> None:
        """Drop the cached join once every output has been consumed."""
        if self.joined is not None:
            self.joined.unpersist()


def film_questions_native(credits: DataFrame, ratings: DataFrame, above: float = 7.0) -> FilmQuestions:
    """The DataFrame film questions over one inner join on (title, year), persisted
    because two of the outputs read it."""
    joined = credit_rating_join(credits, ratings).persist()
    return FilmQuestions(
        best_film_per_year=best_film_per_year(credits, ratings),
        film_max_rating=film_max_rating(ratings),
        actor_avg_rating=actor_avg_rating(joined),
        high_rated_credits=high_rated_credits(joined, above),
        joined=joined,
    )


def film_questions_sql(spark: SparkSession, credits: DataFrame, ratings: DataFrame, above: float = 7.0) -> FilmQuestions:
    """The same questions in Spark SQL over views named ``credits`` and ``ratings``."""
    views = {"credits": credits, "ratings": ratings}
    return FilmQuestions(
        best_film_per_year=best_film_per_year(credits, ratings),
        film_max_rating=spark.sql(FILM_MAX_RATING_VIEW_SQL, ratings=ratings),
        actor_avg_rating=spark.sql(ACTOR_AVG_RATING_VIEW_SQL, **views),
        high_rated_credits=spark.sql(HIGH_RATED_CREDITS_VIEW_SQL, args={"above": float(above)}, **views),
    )


@dataclass
class FilmAnalysis:
    joined_rows: int
    best_film_per_year: DataFrame
    best_film_cast: DataFrame
    top_costar_pairs: DataFrame
    cached: tuple = ()

    def release(self) -> None:
        """Drop the cached join and winners once every output has been consumed."""
        for df in self.cached:
            df.unpersist()


def film_analysis(credits: DataFrame, ratings: DataFrame, k: int = 3) -> FilmAnalysis:
    """The whole film job: join credits to ratings once, report the joined row count,
    find each year's best credited film and its cast, and the top co-star pairs (over all
    credits, rated or not).

    The joined table is persisted because the count and the winners both read it; the
    winners are taken from the joined rows, which hold exactly the credited films.
    """
    joined = credit_rating_join(credits, ratings).persist()
    joined_rows = joined.count()
    winners = best_film_per_year(None, joined.select("rating", *FILM)).persist()
    return FilmAnalysis(
        joined_rows=joined_rows,
        best_film_per_year=winners,
        best_film_cast=best_film_cast(credits, winners),
        top_costar_pairs=top_costar_pairs(credits, k),
        cached=(joined, winners),
    )


# ---------------------------------------------------------------- the co-star graph

def costar_components(credits: DataFrame) -> DataFrame:
    """(actor, component): each actor with the smallest actor name of its connected
    group of co-stars; an actor without co-stars is alone."""
    from tablekit.operators.graph import connected_components

    return connected_components(credits, FILM, "actor").select(F.col("item").alias("actor"), "component")


def most_credited_actor(credits: DataFrame) -> str | None:
    """The actor with the most distinct films, ties to the smallest name."""
    row = top_k(actor_film_counts(credits), [F.col("films").desc(), F.col("actor").asc()], 1).first()
    return row["actor"] if row else None


def costar_distance(credits: DataFrame, source: str | None = None) -> DataFrame:
    """(actor, hops): fewest co-star steps from ``source`` (by default the most credited
    actor) to every reachable actor, the source included with 0."""
    from tablekit.operators.graph import hop_distances

    start = source if source is not None else most_credited_actor(credits)
    if start is None:
        return credits.sparkSession.createDataFrame([], "actor string, hops int")
    return hop_distances(credits, FILM, "actor", start).select(F.col("item").alias("actor"), "hops")


def actor_pagerank(credits: DataFrame, damping: float = 0.85) -> DataFrame:
    """(actor, rank): PageRank of every actor in the co-star graph; ranks sum to 1."""
    from tablekit.operators.graph import pagerank

    return pagerank(credits, FILM, "actor", damping).select(F.col("item").alias("actor"), "rank")


def weighted_actor_pagerank(credits: DataFrame, damping: float = 0.85) -> DataFrame:
    """(actor, rank): PageRank in which a partner counts by the number of films shared."""
    from tablekit.operators.graph import pagerank

    return pagerank(credits, FILM, "actor", damping, weighted=True).select(F.col("item").alias("actor"), "rank")


def costar_pair_years(credits: DataFrame, max_group_items: int = 2048) -> DataFrame:
    """(actor_a, actor_b, films, first_year, last_year): for every co-star pair, the films
    shared and the first and last year they shared one (NULL years ignored for the span)."""
    from tablekit.operators.pairs import GROUP, group_members, group_pairs

    pairs = group_pairs(group_members(credits, FILM, "actor"), "actor_a", "actor_b", max_group_items)
    return pairs.groupBy("actor_a", "actor_b").agg(
        F.count("*").alias("films"),
        F.min(F.col(f"{GROUP}.year")).alias("first_year"),
        F.max(F.col(f"{GROUP}.year")).alias("last_year"),
    )


def film_rating_spread(ratings: DataFrame, min_spread: float = 2.0) -> DataFrame:
    """(title, year, ratings, low, high): films whose valid ratings differ by more than
    ``min_spread`` points, a check on the rating export."""
    valid = ratings.withColumn("rating", valid_double("rating")).where(F.col("rating").isNotNull())
    return (
        valid.groupBy(*FILM)
        .agg(F.count("*").alias("ratings"), F.min("rating").alias("low"), F.max("rating").alias("high"))
        # As decimals: 4.4 and 2.4 are two points apart, not more.
        .where(F.col("high").cast("decimal(6,3)") - F.col("low").cast("decimal(6,3)") > F.lit(str(min_spread)).cast("decimal(6,3)"))
        .select("title", "year", "ratings", "low", "high")
    )


# ---------------------------------------------------------------- spellings and careers

def spelling_key(name: str) -> str:
    """A name without accents, case and extra white space: ``'Zoë  Ann '`` gives ``'zoe ann'``."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(letters.casefold().split())


def resolve_actor_names(credits: DataFrame, key: Callable[[str], str | None] = spelling_key, sql_name: str = "spelling_key") -> DataFrame:
    """(actor, name_key, credits, canonical): each spelling of an actor and the one to use.

    ``key`` is any Python function from a name to its key; names with equal keys are taken as
    one actor, and the spelling with most credits stands for them (ties to the smaller name). It
    runs once per distinct name, and SQL can call it as ``sql_name`` afterwards.
    """
    named = udf_sql(credits.sparkSession, sql_name, key, "string")
    spellings = credits.where(F.col("actor").isNotNull()).groupBy("actor").agg(F.count("*").alias("credits"))
    keyed = spellings.withColumn("name_key", named("actor"))
    best = keyed.groupBy(F.col("name_key").alias("key")).agg(F.min_by("actor", F.struct(-F.col("credits"), F.col("actor"))).alias("canonical"))
    return keyed.join(best, F.col("name_key").eqNullSafe(F.col("key"))).select("actor", "name_key", "credits", "canonical")


def working_spells(years: list[int], longest_break: int = 5) -> list[tuple[int, int]]:
    """First and last year of each run of ``years`` without a gap of over ``longest_break`` years."""
    opens = [y for before, y in zip([None, *years], years) if before is None or y - before > longest_break]
    closes = [y for y, after in zip(years, [*years[1:], None]) if after is None or after - y > longest_break]
    return list(zip(opens, closes))


def actor_career_spells(credits: DataFrame, spells: Callable[[list[int]], list[tuple[int, int]]] = working_spells) -> DataFrame:
    """(actor, first_year, last_year, films): each actor's periods of work and the films in them.

    ``spells`` is any Python function from an actor's distinct years, ascending, to (first, last)
    pairs. An actor's films are counted per year first, so what it gets is one entry per year.
    """
    dated = credits.where(F.col("actor").isNotNull() & F.col("year").isNotNull()).select("actor", *FILM).distinct()
    yearly = dated.groupBy("actor", "year").agg(F.count("*").alias("films"))
    worked = yearly.groupBy("actor").agg(F.sort_array(F.collect_list(F.struct("year", "films"))).alias("worked"))
    found = udf_scalar(lambda years: spells(list(years)), "array<struct<first_year: int, last_year: int>>")
    spelled = worked.withColumn("spell", F.explode(found(F.col("worked.year"))))
    inside = F.filter("worked", lambda w: w["year"].between(F.col("spell.first_year"), F.col("spell.last_year")))
    films = F.aggregate(inside, F.lit(0).cast("long"), lambda total, w: total + w["films"])
    return spelled.select("actor", "spell.first_year", "spell.last_year", films.alias("films"))


def repair_film_ratings(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(rating, title, year, match): ratings under the title that the credits of that year use.

    ``match`` is ``exact`` where the title is credited as it is, ``repaired`` where a credited
    title differs only in case or white space (the one with most credits, ties to the smaller)
    and ``none`` otherwise. Only ratings without their exact credit are compared by folded title,
    and each distinct title is folded once.
    """
    fold = udf_scalar(folded_text, "string")
    credited = credits.where(F.col("year").isNotNull()).groupBy(*FILM).agg(F.count("*").alias("credits"))
    rated = ratings.where(F.col("year").isNotNull() & F.col("title").isNotNull()).select(*FILM).distinct()
    unmatched = rated.join(credited, [*FILM], "left_anti").withColumn("folded", fold("title"))
    best = credited.withColumn("folded", fold("title")).groupBy("folded", "year").agg(
        F.min_by("title", F.struct(-F.col("credits"), F.col("title"))).alias("used")
    )
    repaired = unmatched.join(best, ["folded", "year"]).select(*FILM, "used")
    exact = credited.select(*FILM, F.lit(True).alias("credited"))
    found = ratings.join(exact, [*FILM], "left").join(repaired, [*FILM], "left")
    match = F.when(F.col("credited"), "exact").when(F.col("used").isNotNull(), "repaired").otherwise("none")
    title = F.coalesce("used", "title")
    return found.select("rating", title.alias("title"), "year", match.alias("match"))


def film_catalogue(credits: DataFrame, ratings: DataFrame) -> DataFrame:
    """(title, year, actors, ratings, mean_rating, best_rating, previous_year): the clean film table.

    One row per film that is credited or rated, after actors and titles got their usual spelling
    (:func:`resolve_actor_names`, :func:`repair_film_ratings`). ``actors`` lists the cast once, in
    code-point order. NULL and NaN ratings don't count. ``previous_year`` is that of the last
    earlier film of the same title. A NULL year is a film of its own without a previous one.
    """
    spelled = resolve_actor_names(credits).where("actor != canonical").select("actor", "canonical")
    billed = credits.select("actor", *FILM).distinct().join(spelled, "actor", "left")
    cast = billed.select(*FILM, F.coalesce("canonical", "actor").alias("actor")).groupBy(*FILM).agg(F.sort_array(F.collect_set("actor")).alias("actors"))
    rating = valid_double("rating")
    rated = repair_film_ratings(credits, ratings).groupBy(*FILM).agg(
        F.count(rating).alias("ratings"), exact_mean(rating, "decimal(20,4)").alias("mean_rating"), F.max(rating).alias("best_rating")
    )
    # One row from each side at most, brought together by grouping, in which NULL years are equal.
    sides = cast.unionByName(rated, allowMissingColumns=True).groupBy(*FILM).agg(
        F.coalesce(F.max("actors"), F.array().cast("array<string>")).alias("actors"),
        F.coalesce(F.max("ratings"), F.lit(0)).alias("ratings"),
        F.max("mean_rating").alias("mean_rating"),
        F.max("best_rating").alias("best_rating"),
    )
    earlier = F.lag("year").over(Window.partitionBy("title").orderBy(F.col("year").asc_nulls_first()))
    return sides.withColumn("previous_year", earlier)
