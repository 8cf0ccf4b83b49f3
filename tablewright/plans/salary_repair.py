"""Salaries repaired before they are compared, analysts' pay against other jobs,
and terms that postings use but the vocabulary lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.vocabulary import LITERAL, REGEX, Vocabulary, any_term_matches, load_vocabulary
from tablewright.plans.jobs import (
    FINAL_POPULATION_SQL,
    LATEST_POSTINGS_SQL,
    LOAD_POSTINGS_SQL,
    QUALIFICATION,
    SKILL,
    SPECIALIZATION,
    SPECIALIZATION_EXCLUDE,
    TERMS,
    final_rows,
    latest_postings,
    title_filters,
)
from tablewright.session import input_work_path
from tablewright.sources.sinks import write_and_read, write_table
from tablewright.sources.tables import read_postings, read_table, table_path

#: Highest salary of a month; a figure above it is one of a year.
HIGHEST_MONTHLY = 152000.0

REPAIR_SALARIES_SQL = f"""
WITH ordered AS (
    SELECT *, coalesce(min_salary > max_salary, FALSE) AS swapped,
           CASE WHEN min_salary > max_salary THEN max_salary ELSE min_salary END AS low,
           CASE WHEN min_salary > max_salary THEN min_salary ELSE max_salary END AS high
    FROM ({LOAD_POSTINGS_SQL})
), monthly AS (
    SELECT *, coalesce(low > 152000, FALSE) AS yearly, CASE WHEN low > 152000 THEN 12 ELSE 1 END AS months FROM ordered
), judged AS (
    SELECT *, coalesce(NOT (isfinite(low) AND low > 0), FALSE) OR coalesce(NOT (isfinite(high) AND high > 0), FALSE)
              OR coalesce(low / months > 152000, FALSE) AS unusable FROM monthly
)
SELECT * EXCLUDE (low, high, months, swapped, yearly, unusable)
         REPLACE (CASE WHEN NOT unusable THEN low / months END AS min_salary,
                  CASE WHEN NOT unusable THEN high / months END AS max_salary),
       CASE WHEN NOT unusable THEN (low / months + high / months) / 2 END AS mean_salary, swapped, yearly, unusable
FROM judged
"""


def _repaired() -> dict[str, Column]:
    """The repaired salaries, their midpoint and what was done, as expressions of
    the figures received."""
    low, high = F.col("min_salary"), F.col("max_salary")
    swapped = F.coalesce(low > high, F.lit(False))
    low, high = F.when(swapped, high).otherwise(low), F.when(swapped, low).otherwise(high)
    yearly = F.coalesce(low > HIGHEST_MONTHLY, F.lit(False))
    low, high = (F.when(yearly, x / 12).otherwise(x) for x in (low, high))
    wrong = lambda x: F.coalesce((x <= 0) | (x == float("inf")), F.lit(False))
    unusable = wrong(low) | wrong(high) | F.coalesce(low > HIGHEST_MONTHLY, F.lit(False))
    low, high = F.when(~unusable, low), F.when(~unusable, high)
    return {
        "min_salary": low,
        "max_salary": high,
        "mean_salary": (low + high) / 2,
        "swapped": swapped,
        "yearly": yearly,
        "unusable": unusable,
    }


def repair_salaries(postings: DataFrame) -> DataFrame:
    """All postings with repaired salaries, their midpoint ``mean_salary`` and the
    flags ``swapped``, ``yearly`` and ``unusable``.

    Swapped ends trade places. A range that starts above ``HIGHEST_MONTHLY`` is one
    of a year and is divided by 12. If a figure then isn't finite and above 0, or
    the range still starts too high, both become NULL. Repairing again changes no
    salary. ``postings`` hold NULL for NaN, as
    :func:`tablewright.sources.tables.read_postings` gives them.
    """
    return postings.withColumns(_repaired())


def write_repaired(postings: DataFrame, out_dir: str) -> DataFrame:
    """Write the repaired postings to ``postings`` in ``out_dir`` and those with
    unusable salaries, figures as received, to ``quarantine``, replacing earlier
    content. Returns the repaired postings read back."""
    write_table(postings.filter(_repaired()["unusable"]), f"{out_dir}/quarantine")
    return write_and_read(repair_salaries(postings), f"{out_dir}/postings")


def repair_salaries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = input_work_path(spark, ["jobs", "repaired"], table_path(tables_dir, "job_postings"))
    return write_repaired(read_postings(spark, tables_dir), path)


# ---------------------------------------------------------------- analysts against other jobs

#: Matched analyst postings from which a region's gap is reliable.
RELIABLE_MATCHES = 30

_FINAL_SQL = FINAL_POPULATION_SQL.replace("SELECT * FROM final", "")

MARKET_GAP_SQL = f"""{_FINAL_SQL}, used AS (
    SELECT l.region, l.experience_required AS years, ln(r.mean_salary) AS pay,
           l.row_id IN (SELECT row_id FROM final) AS analyst
    FROM ({LATEST_POSTINGS_SQL}) l JOIN ({REPAIR_SALARIES_SQL}) r USING (row_id)
    WHERE l.region IS NOT NULL AND years IS NOT NULL AND r.mean_salary IS NOT NULL
), peers AS (
    SELECT region, years, avg(pay) AS market FROM used WHERE NOT analyst GROUP BY region, years
)
SELECT region, count(*) AS analyst_count, count(market) AS matched_count,
       100 * (exp(avg(pay - market)) - 1) AS pay_gap_pct, count(market) >= 30 AS reliable
FROM used LEFT JOIN peers USING (region, years) WHERE analyst GROUP BY region
"""


def market_gap(postings: DataFrame, terms: Vocabulary) -> DataFrame:
    """By how many percent analysts earn more than other jobs in their region that
    ask for the same experience: (region, analyst_count, matched_count,
    pay_gap_pct, reliable).

    Every listing counts once, with its latest scrape and repaired salaries. Pay is
    summed per region and experience, so no posting meets another one.
    """
    included, excluded = title_filters(terms)
    other = any_term_matches(F.col("job_specializations"), terms.terms(SPECIALIZATION_EXCLUDE), REGEX)
    analyst = F.coalesce(included & ~excluded & ~other, F.lit(False))
    narrow = postings.select(
        *["job_id", "scraped_at", "row_id", "region", "experience_required", "min_salary", "max_salary"],
        analyst.alias("analyst"),
    )
    used = repair_salaries(latest_postings(narrow)).dropna(subset=["region", "experience_required", "mean_salary"])
    pay = F.log("mean_salary")
    cells = used.groupBy("region", "experience_required").agg(
        F.count_if("analyst").alias("analysts"),
        F.sum(F.when(F.col("analyst"), pay)).alias("analyst_pay"),
        F.avg(F.when(~F.col("analyst"), pay)).alias("market_pay"),
    )
    matched = F.col("market_pay").isNotNull()
    gap = F.sum(F.col("analyst_pay") - F.col("analysts") * F.col("market_pay"))
    regions = cells.filter("analysts > 0").groupBy("region").agg(
        F.sum("analysts").alias("analyst_count"),
        F.sum(F.when(matched, F.col("analysts")).otherwise(0)).alias("matched_count"),
        gap.alias("gap"),
    )
    mean_gap = F.when(F.col("matched_count") > 0, F.col("gap") / F.col("matched_count"))
    return regions.select(
        "region",
        "analyst_count",
        "matched_count",
        (100 * F.expm1(mean_gap)).alias("pay_gap_pct"),
        (F.col("matched_count") >= RELIABLE_MATCHES).alias("reliable"),
    )


def market_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = load_vocabulary(read_table(spark, tables_dir, TERMS))
    return market_gap(read_postings(spark, tables_dir), terms)


# ---------------------------------------------------------------- terms missing from the vocabulary

#: Column and way of matching per facet.
_TAGGED = {
    SPECIALIZATION: ("job_specializations", LITERAL),
    QUALIFICATION: ("qualification", LITERAL),
    SKILL: ("skills_required", REGEX),
}


def _tags_sql(facet: str) -> str:
    column = _TAGGED[facet][0]
    return f"SELECT DISTINCT n, '{facet}' AS facet, trim(lower(unnest(string_split({column}, ',')))) AS tag, mean_salary FROM numbered"


UNLISTED_TERMS_SQL = f"""{_FINAL_SQL}, numbered AS (SELECT *, row_number() OVER () AS n FROM final),
tags AS ({" UNION ALL ".join(map(_tags_sql, _TAGGED))})
SELECT facet, tag, count(*) AS posting_count, avg(mean_salary) AS mean_salary FROM tags
WHERE tag <> '' AND NOT EXISTS (
    SELECT 1 FROM posting_terms t
    WHERE t.facet = tags.facet AND CASE WHEN t.facet = 'skill' THEN regexp_matches(tag, '(?i)' || t.term)
                                        ELSE contains(tag, lower(t.term)) END)
GROUP BY facet, tag
"""


def unlisted_terms(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """Tags of the final postings in which no vocabulary term is found: (facet, tag,
    posting_count, mean_salary).

    Tags are the comma-separated parts of a column in lower case. They are counted
    first, so only distinct tags are held against the vocabulary.
    """

    def tags(facet: str, column: str) -> Column:
        parts = F.transform(F.split(F.coalesce(column, F.lit("")), ","), lambda part: F.trim(F.lower(part)))
        return F.transform(F.array_distinct(parts), lambda tag: F.struct(F.lit(facet).alias("facet"), tag.alias("tag")))

    tagged = F.concat(*[tags(facet, column) for facet, (column, _) in _TAGGED.items()])
    counted = (
        final.select("mean_salary", F.explode(tagged).alias("found"))
        .filter("found.tag != ''")
        .groupBy("found.facet", "found.tag")
        .agg(F.count(F.lit(1)).alias("posting_count"), F.avg("mean_salary").alias("mean_salary"))
    )
    listed = F.lit(False)
    for facet, (_, mode) in _TAGGED.items():
        listed = listed | ((F.col("facet") == facet) & any_term_matches(F.col("tag"), terms.terms(facet), mode))
    return counted.filter(~listed)


def unlisted_terms_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = load_vocabulary(read_table(spark, tables_dir, TERMS))
    return unlisted_terms(final_rows(read_postings(spark, tables_dir), terms), terms)
