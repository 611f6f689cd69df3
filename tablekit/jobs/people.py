"""People jobs over the ``people`` table."""

from __future__ import annotations

from tablekit.plans import people
from tablekit.session import work_dir
from tablekit.sources.tables import read_table


def _people(spark, tables_dir):
    return read_table(spark, tables_dir, "people")


def enrich_people(spark, tables_dir):
    """Runs :func:`tablekit.plans.people.enrich_people` over the stored tables."""
    return people.enrich_people(_people(spark, tables_dir))


def people_city_summary(spark, tables_dir):
    """Runs :func:`tablekit.plans.people.people_city_summary` over the stored tables."""
    return people.people_city_summary(_people(spark, tables_dir))


def people_flag_mismatch(spark, tables_dir):
    """Runs :func:`tablekit.plans.people.people_flag_mismatch` over the stored tables."""
    return people.people_flag_mismatch(_people(spark, tables_dir))



def people_history(spark, tables_dir, store=None):
    """Merge the stored sends into a history kept in ``store`` and return the whole history. A
    later call with the same store adds what has arrived since; without one, a new store is
    made beside the checkpoint folder."""
    store = store or work_dir(spark, "people-history")
    people.merge_sends(spark, read_table(spark, tables_dir, "people_sends"), store)
    return people.read_history(spark, store)


def complete_people(spark, tables_dir):
    """Runs :func:`tablekit.plans.people.complete_people` over the stored tables."""
    return people.complete_people(_people(spark, tables_dir), read_table(spark, tables_dir, "people_sends"))


# ---------------------------------------------------------------- the same results in plain SQL (DuckDB)

ENRICH_PEOPLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name, age NULLS FIRST, city NULLS FIRST) - 1 AS BIGINT) AS id,
       name, age, CAST(2025 - age AS BIGINT) AS birth_year, CAST(67 - age AS BIGINT) AS years_to_retirement, city
FROM people"""

PEOPLE_CITY_SUMMARY_SQL = """
SELECT city, COUNT(*) AS people, COUNT(DISTINCT name) AS names,
       CAST(SUM(age) AS DOUBLE) / COUNT(age) AS avg_age,
       COUNT(*) FILTER (WHERE over_30) AS over_30
FROM people GROUP BY city"""

PEOPLE_FLAG_MISMATCH_SQL = """
SELECT name, age, over_30 FROM people
WHERE age IS NOT NULL AND over_30 IS NOT NULL AND over_30 <> (age > 30)"""

PEOPLE_HISTORY_SQL = """
WITH sends AS (
  SELECT DISTINCT ON (person_id, sent_at) person_id, sent_at, name, age, city FROM people_sends
  ORDER BY person_id, sent_at, name DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST),
starts AS (
  SELECT *, row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
            OR age IS DISTINCT FROM lag(age) OVER w OR city IS DISTINCT FROM lag(city) OVER w AS changed
  FROM sends WINDOW w AS (PARTITION BY person_id ORDER BY sent_at))
SELECT person_id, name, age, city, sent_at AS valid_from,
       lead(sent_at) OVER (PARTITION BY person_id ORDER BY sent_at) AS valid_to
FROM starts WHERE changed"""

COMPLETE_PEOPLE_SQL = r"""
WITH owners AS (
  SELECT trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS folded, MIN(person_id) AS person_id
  FROM people_sends WHERE name IS NOT NULL GROUP BY folded HAVING COUNT(DISTINCT person_id) = 1),
last AS (
  SELECT person_id, (MAX({'at': sent_at, 'value': age}) FILTER (age BETWEEN 0 AND 119)).value AS age,
         (MAX({'at': sent_at, 'value': city}) FILTER (city IS NOT NULL)).value AS city
  FROM people_sends GROUP BY person_id)
SELECT o.person_id, p.name, COALESCE(CASE WHEN p.age BETWEEN 0 AND 119 THEN p.age END, l.age) AS age, COALESCE(p.city, l.city) AS city
FROM people p LEFT JOIN owners o ON o.folded = trim(regexp_replace(lower(p.name), '\s+', ' ', 'g'))
LEFT JOIN last l ON l.person_id = o.person_id"""
