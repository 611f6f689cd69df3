"""Film jobs over the ``film_credits`` and ``film_ratings`` tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tablekit.jobs.outputs import deliver
from tablekit.plans import films, similar
from tablekit.session import work_dir
from tablekit.sources.tables import read_table


def typed_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs :func:`tablekit.plans.films.type_credits` over the stored tables."""
    return films.type_credits(read_table(spark, tables_dir, "film_credits"))


def typed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs :func:`tablekit.plans.films.type_ratings` over the stored tables."""
    return films.type_ratings(read_table(spark, tables_dir, "film_ratings"))


def _both(spark, tables_dir):
    return typed_credits(spark, tables_dir), typed_ratings(spark, tables_dir)


def load_film_credits(spark, tables_dir):
    return typed_credits(spark, tables_dir)


def load_film_ratings(spark, tables_dir):
    return typed_ratings(spark, tables_dir)


def credit_rating_join(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.credit_rating_join` over the stored tables."""
    return films.credit_rating_join(*_both(spark, tables_dir))


def join_stored_films(spark, tables_dir, output_dir=None, name=None):
    """Stores credits and ratings by film below ``output_dir``, as catalog tables that begin with
    ``name``, and returns their join, which like every later one needs no shuffle."""
    name = name or f"films_{uuid.uuid4().hex[:12]}"
    tables = films.store_by_film(*_both(spark, tables_dir), output_dir or work_dir(spark, "films-by-key"), name)
    return films.credit_rating_join(*map(spark.table, tables))


def credits_with_ratings_left(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.credits_with_ratings_left` over the stored tables."""
    return films.credits_with_ratings_left(*_both(spark, tables_dir))


def join_credits_ratings_on_title(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.preview_and_join` over the stored tables."""
    return films.preview_and_join(*_both(spark, tables_dir), key="title", show=True).joined


def best_film_per_year(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.best_film_per_year` over the stored tables."""
    return films.best_film_per_year(*_both(spark, tables_dir))


def best_film_cast(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.best_film_cast` over the stored tables."""
    credits, ratings = _both(spark, tables_dir)
    return films.best_film_cast(credits, films.best_film_per_year(credits, ratings))


def actor_avg_rating(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.actor_avg_rating` over the stored tables."""
    return films.actor_avg_rating(films.credit_rating_join(*_both(spark, tables_dir)))


def high_rated_credits(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.high_rated_credits` over the stored tables."""
    return films.high_rated_credits(films.credit_rating_join(*_both(spark, tables_dir)))


def film_max_rating(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.film_max_rating` over the stored tables."""
    return films.film_max_rating(typed_ratings(spark, tables_dir))


def films_per_year_summary(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.films_per_year_summary` over the stored tables."""
    return films.films_per_year_summary(typed_ratings(spark, tables_dir))


def rating_histogram(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.rating_histogram` over the stored tables."""
    return films.rating_histogram(typed_ratings(spark, tables_dir))


def ratings_without_credits(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.ratings_without_credits` over the stored tables."""
    return films.ratings_without_credits(*_both(spark, tables_dir))


def films_without_ratings(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.films_without_ratings` over the stored tables."""
    return films.films_without_ratings(*_both(spark, tables_dir))


def actor_film_counts(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.actor_film_counts` over the stored tables."""
    return films.actor_film_counts(typed_credits(spark, tables_dir))


def approx_distinct_actors_per_year(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.approx_distinct_actors_per_year` over the stored tables."""
    return films.approx_distinct_actors_per_year(typed_credits(spark, tables_dir))


def top_actors_by_avg_rating(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.top_actors_by_avg_rating` over the stored tables."""
    return films.top_actors_by_avg_rating(*_both(spark, tables_dir))


def costar_pair_counts(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.costar_pair_counts` over the stored tables."""
    return films.costar_pair_counts(typed_credits(spark, tables_dir))


def top_costar_pairs(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.top_costar_pairs` over the stored tables."""
    return films.top_costar_pairs(typed_credits(spark, tables_dir))


def film_data_quality(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.film_data_quality` over the stored tables."""
    return films.film_data_quality(
        read_table(spark, tables_dir, "film_credits"), read_table(spark, tables_dir, "film_ratings")
    )


def _delivered(spark, job, answers, output_dir, counts=None):
    """Stores the tables among a job's answers, then drops what the job had cached."""
    tables = {name: table for name, table in vars(answers).items() if isinstance(table, DataFrame) and name != "joined"}
    made = deliver(spark, job, tables, counts, output_dir)
    answers.release()
    return made


def film_questions_native(spark, tables_dir, output_dir=None):
    """Stores the answers to all film questions under ``output_dir``, each by its name; returns the
    best film of each year."""
    answers = films.film_questions_native(*_both(spark, tables_dir))
    return _delivered(spark, "film-questions", answers, output_dir)["best_film_per_year"]


def film_questions_sql(spark, tables_dir, output_dir=None):
    """The same through SQL; returns the highest rating of each film."""
    answers = films.film_questions_sql(spark, *_both(spark, tables_dir))
    return _delivered(spark, "film-questions-sql", answers, output_dir)["film_max_rating"]


def film_analysis(spark, tables_dir, output_dir=None):
    """The film analysis over the stored tables; see :func:`analyse_films`."""
    return analyse_films(spark, *_both(spark, tables_dir), output_dir)


def analyse_films(spark, credits, ratings, output_dir=None):
    """Stores the joined row count, each year's best film, its cast and the top co-star pairs under
    ``output_dir``; returns the pairs."""
    answers = films.film_analysis(credits, ratings)
    return _delivered(spark, "film-analysis", answers, output_dir, {"joined_rows": answers.joined_rows})["top_costar_pairs"]


def film_catalogue(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.film_catalogue` over the stored tables."""
    return films.film_catalogue(*_both(spark, tables_dir))


def similar_films(spark, tables_dir):
    """Runs :func:`tablekit.plans.similar.similar_films` over the stored tables."""
    return similar.similar_films(typed_credits(spark, tables_dir))


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

# Typed credits and ratings as CTEs named credits and ratings.
TYPED_FILMS_CTE = r"""
WITH credits AS (
  SELECT actor, title,
         TRY_CAST(NULLIF(regexp_extract(year, '^\s*([+-]?[0-9]+)(?:[.][0-9]*)?\s*$', 1), '') AS INTEGER) AS year
  FROM film_credits
), ratings AS (
  SELECT CAST(rating AS DOUBLE) AS rating, title,
         TRY_CAST(NULLIF(regexp_extract(year, '^\s*([+-]?[0-9]+)(?:[.][0-9]*)?\s*$', 1), '') AS INTEGER) AS year
  FROM film_ratings
), valid_ratings AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL AND NOT isnan(rating)
)
"""

LOAD_FILM_CREDITS_SQL = TYPED_FILMS_CTE + "SELECT actor, title, year FROM credits"
LOAD_FILM_RATINGS_SQL = TYPED_FILMS_CTE + "SELECT rating, title, year FROM ratings"

CREDIT_RATING_JOIN_SQL = TYPED_FILMS_CTE + """
SELECT c.title, c.year, c.actor, r.rating FROM credits c JOIN ratings r ON c.title = r.title AND c.year = r.year"""

JOIN_STORED_FILMS_SQL = CREDIT_RATING_JOIN_SQL

CREDITS_WITH_RATINGS_LEFT_SQL = TYPED_FILMS_CTE + """
SELECT c.title, c.year, c.actor, r.rating FROM credits c LEFT JOIN ratings r ON c.title = r.title AND c.year = r.year"""

JOIN_CREDITS_RATINGS_ON_TITLE_SQL = TYPED_FILMS_CTE + """
SELECT c.title, c.actor, c.year AS credit_year, r.rating, r.year AS rating_year
FROM credits c JOIN ratings r ON c.title = r.title"""

BEST_FILM_PER_YEAR_SQL = TYPED_FILMS_CTE + """
SELECT year, title, rating FROM (
  SELECT year, title, rating, row_number() OVER (PARTITION BY year ORDER BY rating DESC, title) AS rn
  FROM valid_ratings r
  WHERE year IS NOT NULL AND EXISTS (SELECT 1 FROM credits c WHERE c.title = r.title AND c.year = r.year)) w
WHERE rn = 1"""

BEST_FILM_CAST_SQL = TYPED_FILMS_CTE + """
, winners AS (
  SELECT year, title FROM (
    SELECT year, title, row_number() OVER (PARTITION BY year ORDER BY rating DESC, title) AS rn
    FROM valid_ratings r
    WHERE year IS NOT NULL AND EXISTS (SELECT 1 FROM credits c WHERE c.title = r.title AND c.year = r.year)) w
  WHERE rn = 1)
SELECT DISTINCT w.year, w.title, c.actor FROM winners w JOIN credits c ON c.title = w.title AND c.year = w.year"""

ACTOR_AVG_RATING_SQL = TYPED_FILMS_CTE + """
SELECT c.actor,
       CAST(SUM(CAST(CASE WHEN NOT isnan(r.rating) THEN r.rating END AS DECIMAL(20,4))) AS DOUBLE)
         / COUNT(CASE WHEN NOT isnan(r.rating) THEN r.rating END) AS avg_rating
FROM credits c JOIN ratings r ON c.title = r.title AND c.year = r.year GROUP BY c.actor"""

HIGH_RATED_CREDITS_SQL = TYPED_FILMS_CTE + """
SELECT c.title, r.rating, c.actor, c.year FROM credits c JOIN ratings r ON c.title = r.title AND c.year = r.year
WHERE r.rating > 7.0 AND NOT isnan(r.rating)"""

FILM_MAX_RATING_SQL = TYPED_FILMS_CTE + """
SELECT year, title, MAX(CASE WHEN NOT isnan(rating) THEN rating END) AS rating
FROM ratings GROUP BY year, title ORDER BY year NULLS FIRST"""

FILMS_PER_YEAR_SUMMARY_SQL = TYPED_FILMS_CTE + """
SELECT year, COUNT(DISTINCT title) AS films, COUNT(*) AS ratings,
       CAST(SUM(CAST(rating AS DECIMAL(20,4))) AS DOUBLE) / COUNT(*) AS avg_rating, MAX(rating) AS max_rating
FROM valid_ratings WHERE year IS NOT NULL GROUP BY year"""

RATING_HISTOGRAM_SQL = TYPED_FILMS_CTE + """
, bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(9)),
  counts AS (
    SELECT CAST(least(floor(rating - 1.0), 8) AS INTEGER) AS bin, COUNT(*) AS ratings
    FROM valid_ratings WHERE rating >= 1.0 AND rating <= 10.0 GROUP BY 1)
SELECT b.bin, 1.0 + b.bin AS lower, 2.0 + b.bin AS upper, CAST(coalesce(c.ratings, 0) AS BIGINT) AS ratings
FROM bins b LEFT JOIN counts c ON c.bin = b.bin"""

RATINGS_WITHOUT_CREDITS_SQL = TYPED_FILMS_CTE + """
SELECT rating, title, year FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM credits c WHERE c.title = r.title AND c.year = r.year)"""

FILMS_WITHOUT_RATINGS_SQL = TYPED_FILMS_CTE + """
SELECT title, year, COUNT(DISTINCT actor) AS actors FROM credits c
WHERE year IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.title = c.title AND r.year = c.year)
GROUP BY title, year"""

ACTOR_FILM_COUNTS_SQL = TYPED_FILMS_CTE + """
SELECT actor, COUNT(DISTINCT (title, year)) AS films, MIN(year) AS first_year, MAX(year) AS last_year
FROM credits WHERE actor IS NOT NULL GROUP BY actor"""

COSTAR_PAIR_COUNTS_SQL = TYPED_FILMS_CTE + """
, members AS (SELECT DISTINCT title, year, actor FROM credits WHERE actor IS NOT NULL)
SELECT a.actor AS actor_a, b.actor AS actor_b, COUNT(*) AS films
FROM members a JOIN members b ON a.title = b.title AND a.year IS NOT DISTINCT FROM b.year AND a.actor < b.actor
GROUP BY 1, 2"""

TOP_COSTAR_PAIRS_SQL = COSTAR_PAIR_COUNTS_SQL + " ORDER BY films DESC, actor_a, actor_b LIMIT 3"
FILM_ANALYSIS_SQL = TOP_COSTAR_PAIRS_SQL
FILM_QUESTIONS_NATIVE_SQL = BEST_FILM_PER_YEAR_SQL
FILM_QUESTIONS_SQL_SQL = FILM_MAX_RATING_SQL

TOP_ACTORS_BY_AVG_RATING_SQL = TYPED_FILMS_CTE + """
, scores AS (
  SELECT title, year, CAST(SUM(CAST(rating AS DECIMAL(20,4))) AS DOUBLE) / COUNT(*) AS score
  FROM valid_ratings GROUP BY title, year),
  per_actor AS (
  SELECT m.actor, COUNT(*) AS films, AVG(s.score) AS avg_rating
  FROM (SELECT DISTINCT actor, title, year FROM credits WHERE actor IS NOT NULL) m
  JOIN scores s ON s.title = m.title AND s.year = m.year
  GROUP BY m.actor HAVING COUNT(*) >= 5)
SELECT actor, films, avg_rating FROM per_actor ORDER BY avg_rating DESC, films DESC, actor LIMIT 20"""

FILM_DATA_QUALITY_SQL = TYPED_FILMS_CTE + r"""
SELECT
  (SELECT COUNT(*) FROM film_credits) AS credit_rows,
  (SELECT COUNT(*) FROM film_credits WHERE actor IS NULL) AS null_actor,
  (SELECT COUNT(*) FROM film_credits WHERE year IS NULL) AS null_year,
  (SELECT COUNT(*) FROM film_credits WHERE year IS NOT NULL
     AND TRY_CAST(NULLIF(regexp_extract(year, '^\s*([+-]?[0-9]+)(?:[.][0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS bad_year,
  (SELECT COUNT(*) FROM film_credits) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM film_credits) d) AS repeated_credits,
  (SELECT COUNT(*) FROM film_ratings) AS rating_rows,
  (SELECT COUNT(*) FROM film_ratings WHERE rating IS NULL OR isnan(rating)) AS missing_rating,
  (SELECT COUNT(*) FROM ratings r WHERE NOT EXISTS (
     SELECT 1 FROM credits c WHERE c.title = r.title AND c.year = r.year)) AS unmatched_ratings,
  (SELECT COUNT(*) FROM (SELECT DISTINCT title, year FROM credits c WHERE year IS NOT NULL AND NOT EXISTS (
     SELECT 1 FROM ratings r WHERE r.title = c.title AND r.year = c.year)) f) AS unrated_films"""


def costar_components(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.costar_components` over the stored tables."""
    return films.costar_components(typed_credits(spark, tables_dir))


def costar_distance(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.costar_distance` over the stored tables."""
    return films.costar_distance(typed_credits(spark, tables_dir))


def actor_pagerank(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.actor_pagerank` over the stored tables."""
    return films.actor_pagerank(typed_credits(spark, tables_dir))


def weighted_actor_pagerank(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.weighted_actor_pagerank` over the stored tables."""
    return films.weighted_actor_pagerank(typed_credits(spark, tables_dir))


def costar_pair_years(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.costar_pair_years` over the stored tables."""
    return films.costar_pair_years(typed_credits(spark, tables_dir))


COSTAR_PAIR_YEARS_SQL = TYPED_FILMS_CTE + """
, members AS (SELECT DISTINCT title, year, actor FROM credits WHERE actor IS NOT NULL)
SELECT a.actor AS actor_a, b.actor AS actor_b, COUNT(*) AS films, MIN(a.year) AS first_year, MAX(a.year) AS last_year
FROM members a JOIN members b ON a.title = b.title AND a.year IS NOT DISTINCT FROM b.year AND a.actor < b.actor
GROUP BY 1, 2"""

# Co-star graph: vertices are credited actors, edges join actors sharing a (title, year).
COSTAR_EDGES_CTE = TYPED_FILMS_CTE.replace("WITH credits AS", "WITH RECURSIVE credits AS") + """
, members AS (SELECT DISTINCT title, year, actor FROM credits WHERE actor IS NOT NULL),
  edges AS (SELECT DISTINCT a.actor AS src, b.actor AS dst FROM members a JOIN members b
            ON a.title = b.title AND a.year IS NOT DISTINCT FROM b.year AND a.actor <> b.actor)"""

COSTAR_COMPONENTS_SQL = COSTAR_EDGES_CTE + """
, reach(actor, other) AS (
    SELECT DISTINCT actor, actor FROM members
    UNION
    SELECT r.actor, e.dst FROM reach r JOIN edges e ON e.src = r.other)
SELECT actor, MIN(other) AS component FROM reach GROUP BY actor"""

# Hops are bounded by the number of actors, which no shortest path can exceed.
COSTAR_DISTANCE_SQL = COSTAR_EDGES_CTE + """
, source AS (SELECT actor FROM members GROUP BY actor ORDER BY COUNT(DISTINCT (title, year)) DESC, actor LIMIT 1),
  bound AS (SELECT COUNT(DISTINCT actor) AS n FROM members),
  reach(actor, hops) AS (
    SELECT actor, 0 FROM source
    UNION
    SELECT e.dst, r.hops + 1 FROM reach r JOIN edges e ON e.src = r.actor, bound WHERE r.hops + 1 < bound.n)
SELECT actor, CAST(MIN(hops) AS INTEGER) AS hops FROM reach GROUP BY actor"""


def film_rating_spread(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.film_rating_spread` over the stored tables."""
    return films.film_rating_spread(typed_ratings(spark, tables_dir))


FILM_RATING_SPREAD_SQL = TYPED_FILMS_CTE + """
SELECT title, year, COUNT(*) AS ratings, MIN(rating) AS low, MAX(rating) AS high
FROM valid_ratings GROUP BY title, year HAVING MAX(rating) - MIN(rating) > 2.0"""


def resolve_actor_names(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.resolve_actor_names` over the stored tables."""
    return films.resolve_actor_names(typed_credits(spark, tables_dir))


def actor_career_spells(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.actor_career_spells` over the stored tables."""
    return films.actor_career_spells(typed_credits(spark, tables_dir))


def repair_film_ratings(spark, tables_dir):
    """Runs :func:`tablekit.plans.films.repair_film_ratings` over the stored tables."""
    return films.repair_film_ratings(*_both(spark, tables_dir))

FILM_CATALOGUE_SQL = TYPED_FILMS_CTE + r""", spellings AS (
  SELECT actor, COUNT(*) AS n, trim(regexp_replace(lower(strip_accents(actor)), '\s+', ' ', 'g')) AS key
  FROM credits WHERE actor IS NOT NULL GROUP BY actor
), canonical AS (
  SELECT actor, first_value(actor) OVER (PARTITION BY key ORDER BY n DESC, actor) AS usual FROM spellings
), casts AS (
  SELECT title, year, list_sort(list(DISTINCT usual) FILTER (usual IS NOT NULL)) AS actors
  FROM credits LEFT JOIN canonical USING (actor) GROUP BY title, year
), credited AS (
  SELECT title, year, COUNT(*) AS n, trim(regexp_replace(lower(title), '\s+', ' ', 'g')) AS folded
  FROM credits WHERE year IS NOT NULL GROUP BY title, year
), best AS (
  SELECT DISTINCT ON (folded, year) folded, year, title AS used FROM credited ORDER BY folded, year, n DESC, title
), repaired AS (
  SELECT r.rating, r.year, CASE WHEN c.title IS NULL THEN COALESCE(b.used, r.title) ELSE r.title END AS title
  FROM ratings r LEFT JOIN credited c ON c.title = r.title AND c.year = r.year
  LEFT JOIN best b ON b.year = r.year AND b.folded = trim(regexp_replace(lower(r.title), '\s+', ' ', 'g'))
), rated AS (
  SELECT title, year, COUNT(v) AS ratings, CAST(SUM(CAST(v AS DECIMAL(20,4))) AS DOUBLE) / COUNT(v) AS mean_rating, MAX(v) AS best_rating
  FROM (SELECT *, CASE WHEN NOT isnan(rating) THEN rating END AS v FROM repaired) GROUP BY title, year
), films AS (SELECT title, year FROM casts UNION SELECT title, year FROM rated)
SELECT f.title, f.year, COALESCE(c.actors, []) AS actors, COALESCE(r.ratings, 0) AS ratings, r.mean_rating, r.best_rating,
       (SELECT MAX(e.year) FROM films e WHERE e.title = f.title AND e.year < f.year) AS previous_year
FROM films f
LEFT JOIN casts c ON c.title = f.title AND c.year IS NOT DISTINCT FROM f.year
LEFT JOIN rated r ON r.title = f.title AND r.year IS NOT DISTINCT FROM f.year"""

SIMILAR_FILMS_SQL = TYPED_FILMS_CTE + """, billed AS (SELECT DISTINCT title, year, actor FROM credits WHERE actor IS NOT NULL
), sized AS (SELECT *, COUNT(*) OVER (PARTITION BY title, year) AS size FROM billed
), pairs AS (
  SELECT a.title, a.year, b.title AS similar_title, b.year AS similar_year, COUNT(*) AS shared_actors,
         COUNT(*) / (a.size + b.size - COUNT(*)) AS similarity
  FROM sized a JOIN sized b ON a.actor = b.actor AND (a.title <> b.title OR a.year IS DISTINCT FROM b.year)
  GROUP BY a.title, a.year, a.size, b.title, b.year, b.size
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title, year
                               ORDER BY similarity DESC, shared_actors DESC, similar_title, similar_year NULLS LAST) AS rank FROM pairs)
SELECT title, year, CAST(rank AS INTEGER) AS rank, similar_title, similar_year, shared_actors, similarity FROM ranked WHERE rank <= 10"""
