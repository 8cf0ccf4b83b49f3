"""Epidemic time-series analyses over the daily deaths and vaccination tables.

``covid_deaths`` holds one delivered row per location and day; aggregate
locations (world, continents, income groups) sit among the countries with a
blank continent. ``covid_vaccinations`` holds doses per location and day as
text. Every analysis is a function of DataFrames; the ``*_report`` functions
read the tables from a folder and take ``(spark, tables_dir)``.

The SQL constants state each result for DuckDB over views named after the
tables; the tests compare the Spark results with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.numeric import (
    NUMBER_TEXT_PATTERN,
    percentage,
    round_half_away,
    text_to_double,
)
from tablewright.functions.text import fold_case, is_blank, is_not_blank
from tablewright.operators.running import step_running_totals
from tablewright.operators.versions import latest_per_key
from tablewright.session import input_work_path, work_path
from tablewright.sources.sinks import run_folder, write_reports
from tablewright.sources.snapshots import SnapshotTable
from tablewright.sources.tables import read_table, table_path

DEATHS = "covid_deaths"
VACCINATIONS = "covid_vaccinations"
DAY_KEY = ["iso_code", "location", "date"]
JOIN_KEY = ["location", "date", "iso_code"]


def _deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DEATHS)


def _vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VACCINATIONS)


def country_rows(deaths: DataFrame) -> DataFrame:
    """Rows of countries: those with a non-blank continent."""
    return deaths.filter(is_not_blank("continent"))


# ---------------------------------------------------------------- aggregate rows

ROLLUP_ROWS_SQL = """
SELECT * FROM covid_deaths WHERE continent IS NULL OR trim(continent) = ''
"""


def rollup_rows(deaths: DataFrame) -> DataFrame:
    """The aggregate rows (world, continents, income groups): those whose
    continent is blank. Repeats stay; country rows never appear."""
    return deaths.filter(is_blank("continent"))


def rollup_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_rows(_deaths(spark, tables_dir))


# ---------------------------------------------------------------- row-level rates

DEATH_RATE_SQL = """
SELECT location, date, total_cases, total_deaths,
       round(total_deaths / nullif(total_cases, 0) * 100, 2) AS percentage_of_death
FROM covid_deaths
ORDER BY location, date
"""


def death_rate(deaths: DataFrame) -> DataFrame:
    """Cumulative deaths as a percentage of cumulative cases, per row, to two
    places; NULL when a total is NULL or there are no cases."""
    return deaths.select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        round_half_away(percentage("total_deaths", "total_cases"), 2).alias("percentage_of_death"),
    ).orderBy("location", "date")


def death_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return death_rate(_deaths(spark, tables_dir))


INFECTION_RATE_SQL = """
SELECT location, date, total_cases, population,
       round(total_cases / nullif(population, 0) * 100, 2) AS percentage_of_population_infected
FROM covid_deaths
ORDER BY location, date
"""


def infection_rate(deaths: DataFrame) -> DataFrame:
    """Cumulative cases as a percentage of population, per row, to two places."""
    return deaths.select(
        "location",
        "date",
        "total_cases",
        "population",
        round_half_away(percentage("total_cases", "population"), 2).alias(
            "percentage_of_population_infected"
        ),
    ).orderBy("location", "date")


def infection_rate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return infection_rate(_deaths(spark, tables_dir))


LOCATION_SEARCH_TEXT = "ri"

LOCATION_SEARCH_SQL = """
SELECT location, date, total_cases, population,
       round(total_cases / nullif(population, 0) * 100, 2) AS percentage_of_population_infected
FROM covid_deaths
WHERE contains(lower(location), 'ri')
ORDER BY location, date
"""


def location_search(deaths: DataFrame, text: str) -> DataFrame:
    """Infection-rate rows of locations whose name contains ``text``,
    ignoring case as Unicode folds it (``strasse`` finds ``Straße``); spaces
    count."""
    matching = deaths.filter(fold_case(F.col("location")).contains(fold_case(F.lit(text))))
    return infection_rate(matching)


def location_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return location_search(_deaths(spark, tables_dir), LOCATION_SEARCH_TEXT)


# ---------------------------------------------------------------- peaks and maxima

PEAK_INFECTION_SQL = """
SELECT location, population,
       max(total_cases) AS highest_infection_count,
       max(round(total_cases / nullif(population, 0) * 100, 4)) AS percentage_of_population_infected
FROM covid_deaths
GROUP BY location, population
ORDER BY percentage_of_population_infected DESC NULLS LAST
"""


def peak_infection(deaths: DataFrame) -> DataFrame:
    """Peak cumulative cases and peak infected percentage (four places) per
    (location, population); a changed or missing population makes its own
    group. Highest percentage first."""
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(round_half_away(percentage("total_cases", "population"), 4)).alias(
                "percentage_of_population_infected"
            ),
        )
        .orderBy(F.desc_nulls_last("percentage_of_population_infected"), "location")
    )


def peak_infection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_infection(_deaths(spark, tables_dir))


DEATHS_BY_COUNTRY_SQL = """
SELECT location, max(total_deaths) AS total_death_count
FROM covid_deaths
WHERE trim(continent) <> ''
GROUP BY location
ORDER BY total_death_count DESC NULLS LAST
"""


def deaths_by_country(deaths: DataFrame) -> DataFrame:
    """Highest cumulative death count per country, highest first."""
    return (
        country_rows(deaths)
        .groupBy("location")
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"), "location")
    )


def deaths_by_country_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_country(_deaths(spark, tables_dir))


MAX_DEATHS_BY_CONTINENT_SQL = """
SELECT continent, max(total_deaths) AS total_death_count
FROM covid_deaths
WHERE trim(location) <> ''
GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
"""


def max_deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Largest single-location cumulative death count per continent value.

    The filter is on the location, so blank continents stay, with NULL and
    the empty string as separate groups.
    """
    return (
        deaths.filter(is_not_blank("location"))
        .groupBy("continent")
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"), "continent")
    )


def max_deaths_by_continent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_deaths_by_continent(_deaths(spark, tables_dir))


DEATHS_BY_ROLLUP_SQL = """
SELECT location, continent, max(total_deaths) AS total_death_count
FROM covid_deaths
WHERE continent IS NULL OR trim(continent) = ''
GROUP BY location, continent
ORDER BY total_death_count DESC NULLS LAST
"""


def deaths_by_rollup(deaths: DataFrame) -> DataFrame:
    """Highest cumulative death count of each aggregate location, per exact
    (location, continent) pair, highest first."""
    return (
        rollup_rows(deaths)
        .groupBy("location", "continent")
        .agg(F.max("total_deaths").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"), "location")
    )


def deaths_by_rollup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deaths_by_rollup(_deaths(spark, tables_dir))


CONTINENT_DEATH_TOTALS_SQL = """
WITH per_country AS (
    SELECT continent, location, max(total_deaths) AS m
    FROM covid_deaths
    WHERE trim(continent) <> ''
    GROUP BY continent, location
)
SELECT continent, sum(m) AS total_death_count, count(*) AS country_count
FROM per_country
GROUP BY continent
ORDER BY total_death_count DESC NULLS LAST
"""


def continent_death_totals(deaths: DataFrame) -> DataFrame:
    """Deaths per continent as the sum of each country's highest cumulative
    death count, with the number of countries."""
    per_country = (
        country_rows(deaths)
        .groupBy("continent", "location")
        .agg(F.max("total_deaths").alias("country_max"))
    )
    return (
        per_country.groupBy("continent")
        .agg(
            F.sum("country_max").alias("total_death_count"),
            F.count(F.lit(1)).alias("country_count"),
        )
        .orderBy(F.desc_nulls_last("total_death_count"), "continent")
    )


def continent_death_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continent_death_totals(_deaths(spark, tables_dir))


PEAK_DAY_SQL = """
SELECT location,
       min(date) FILTER (WHERE new_cases = peak) AS peak_date,
       any_value(peak) AS peak_new_cases
FROM (
    SELECT location, date, new_cases, max(new_cases) OVER (PARTITION BY location) AS peak
    FROM covid_deaths
    WHERE trim(continent) <> '' AND new_cases IS NOT NULL
)
GROUP BY location
"""


def peak_day(deaths: DataFrame) -> DataFrame:
    """Day of the highest reported daily case count per country; the earliest
    such day when the peak repeats."""
    best = F.max(F.struct(F.col("new_cases"), (-F.unix_date("date")).alias("neg_day")))
    return (
        country_rows(deaths)
        .filter(F.col("new_cases").isNotNull())
        .groupBy("location")
        .agg(best.alias("peak"))
        .select(
            "location",
            F.date_from_unix_date(-F.col("peak.neg_day")).alias("peak_date"),
            F.col("peak.new_cases").alias("peak_new_cases"),
        )
    )


def peak_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peak_day(_deaths(spark, tables_dir))


# ---------------------------------------------------------------- global totals

GLOBAL_TOTALS_GUARDED_SQL = """
SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       CASE WHEN sum(new_cases) IS NULL OR sum(new_deaths) IS NULL THEN NULL
            WHEN sum(new_cases) = 0 THEN 0.0
            ELSE sum(new_deaths) / sum(new_cases) * 100 END AS death_percentage
FROM covid_deaths
WHERE trim(continent) <> ''
"""


def global_totals_guarded(deaths: DataFrame) -> DataFrame:
    """Sums of daily cases and deaths over country rows, with the death
    percentage 0 when the cases sum to 0."""
    sums = country_rows(deaths).agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    tc, td = F.col("total_cases"), F.col("total_deaths")
    pct = (
        F.when(tc.isNull() | td.isNull(), F.lit(None).cast("double"))
        .when(tc == 0, F.lit(0.0))
        .otherwise(td / tc * 100.0)
    )
    return sums.select("total_cases", "total_deaths", pct.alias("death_percentage"))


def global_totals_guarded_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_totals_guarded(_deaths(spark, tables_dir))


GLOBAL_TOTALS_SQL = """
SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS death_percentage
FROM covid_deaths
WHERE trim(continent) <> ''
"""


def global_totals(deaths: DataFrame) -> DataFrame:
    """Sums of daily cases and deaths over country rows; the percentage is
    NULL when the cases sum to 0 instead of failing."""
    sums = country_rows(deaths).agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )
    return sums.select(
        "total_cases", "total_deaths", percentage("total_deaths", "total_cases").alias("death_percentage")
    )


def global_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_totals(_deaths(spark, tables_dir))


ROLLUP_RECONCILIATION_SQL = """
SELECT date,
       sum(new_cases) FILTER (WHERE location = 'World' AND (continent IS NULL OR trim(continent) = ''))
           AS world_new_cases,
       sum(new_cases) FILTER (WHERE trim(continent) <> '') AS countries_new_cases,
       world_new_cases - countries_new_cases AS difference
FROM covid_deaths
GROUP BY date
"""


def rollup_reconciliation(deaths: DataFrame) -> DataFrame:
    """Per day, the world aggregate's daily cases against the sum over
    country rows, and their difference."""
    world = (F.col("location") == "World") & is_blank("continent")
    return (
        deaths.groupBy("date")
        .agg(
            F.sum(F.when(world, F.col("new_cases"))).alias("world_new_cases"),
            F.sum(F.when(is_not_blank("continent"), F.col("new_cases"))).alias("countries_new_cases"),
        )
        .withColumn("difference", F.col("world_new_cases") - F.col("countries_new_cases"))
    )


def rollup_reconciliation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollup_reconciliation(_deaths(spark, tables_dir))


# ---------------------------------------------------------------- versions of a day

def daily_country_totals(days: DataFrame) -> DataFrame:
    """Per date having a country row: sums of daily cases and deaths over
    country rows (NULL with no values) and the number of distinct locations
    reporting cases."""
    reporting = F.when(F.col("new_cases").isNotNull(), F.col("location"))
    return (
        country_rows(days)
        .groupBy("date")
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count_distinct(reporting).alias("reporting_locations"),
        )
    )


def global_daily_totals(deaths: DataFrame) -> DataFrame:
    """Daily global sums over the latest version of each country-day."""
    return daily_country_totals(latest_day_versions(deaths))


GLOBAL_DAILY_TOTALS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY iso_code, location, date
            ORDER BY loaded_at DESC, continent DESC NULLS LAST, population DESC NULLS LAST,
                     total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
                     total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST,
                     reproduction_rate DESC NULLS LAST, icu_patients DESC NULLS LAST) AS rn
        FROM covid_deaths)
    WHERE rn = 1
)
SELECT date, sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       count(DISTINCT location) FILTER (WHERE new_cases IS NOT NULL) AS reporting_locations
FROM latest
WHERE trim(continent) <> ''
GROUP BY date
"""


def latest_day_versions(deaths: DataFrame) -> DataFrame:
    """The latest delivered version of each (iso_code, location, date): the
    row with the latest ``loaded_at``, ties broken by the remaining columns."""
    return latest_per_key(deaths, DAY_KEY, ["loaded_at"])


DUPLICATE_DAYS_SQL = """
SELECT iso_code, location, date, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM covid_deaths GROUP BY ALL)
GROUP BY iso_code, location, date
HAVING sum(n) > 1
"""


def duplicate_days(deaths: DataFrame) -> DataFrame:
    """Location-days delivered more than once, with the number of rows and
    of distinct versions (1 means pure repeats, more means corrections)."""
    versions = deaths.groupBy(*deaths.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(*DAY_KEY)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )


def duplicate_days_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_days(_deaths(spark, tables_dir))


TOTAL_CONSISTENCY_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY iso_code, location, date
            ORDER BY loaded_at DESC, continent DESC NULLS LAST, population DESC NULLS LAST,
                     total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
                     total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST,
                     reproduction_rate DESC NULLS LAST, icu_patients DESC NULLS LAST) AS rn
        FROM covid_deaths)
    WHERE rn = 1
), expected AS (
    SELECT iso_code, location, date, continent, total_cases,
           sum(coalesce(new_cases, 0)) OVER (PARTITION BY iso_code, location ORDER BY date) AS expected_total_cases
    FROM latest
)
SELECT iso_code, location, date, total_cases, expected_total_cases,
       total_cases - expected_total_cases AS difference
FROM expected
WHERE trim(continent) <> '' AND (total_cases IS NULL OR total_cases <> expected_total_cases)
"""


def total_consistency(deaths: DataFrame) -> DataFrame:
    """Country-days whose reported cumulative cases differ from the running
    sum of reported daily cases (missing days counted as 0), after keeping
    the latest version of each day. The sum takes in all rows of a series, also
    those delivered without a continent, which aren't reported themselves."""
    latest = latest_day_versions(deaths)
    w = (
        Window.partitionBy("iso_code", "location")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expected = latest.select(
        "iso_code",
        "location",
        "date",
        "continent",
        "total_cases",
        F.sum(F.coalesce(F.col("new_cases"), F.lit(0.0))).over(w).alias("expected_total_cases"),
    )
    return country_rows(expected).drop("continent").filter(
        F.col("total_cases").isNull() | (F.col("total_cases") != F.col("expected_total_cases"))
    ).withColumn("difference", F.col("total_cases") - F.col("expected_total_cases"))


def total_consistency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_consistency(_deaths(spark, tables_dir))





def approx_case_quantiles(deaths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per country.

    ``percentile_approx`` keeps a bounded sketch per group, so a country with
    very many rows costs no more memory than any other; the rank error is at
    most 1/accuracy of the group size.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9], accuracy)
    return (
        country_rows(deaths)
        .filter(F.col("new_cases").isNotNull())
        .groupBy("location")
        .agg(F.count("new_cases").alias("n_values"), q.alias("q"))
        .select(
            "location",
            "n_values",
            F.col("q")[0].alias("median_new_cases"),
            F.col("q")[1].alias("p90_new_cases"),
        )
    )


def approx_case_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_case_quantiles(_deaths(spark, tables_dir))


# ---------------------------------------------------------------- vaccinations

def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows of the deaths table joined with vaccination rows on
    location, date and iso code (exact; NULL never matches), with the dose
    number parsed from the text as ``dose``.

    Repeated or corrected rows on either side multiply, as an inner join does.
    """
    d = country_rows(deaths).select(*JOIN_KEY, "population")
    v = vaccinations.select(*JOIN_KEY, "new_vaccinations")
    return d.join(v, JOIN_KEY, "inner").withColumn("dose", text_to_double("new_vaccinations"))


def joined_dose_sums(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per (location, date, iso code) that both tables have: the largest
    ``population`` and the sum ``dose`` over the joined pairs.

    Each table is first reduced to one row per key, the country rows to their
    number and the vaccinations to their dose sum, whose product is the sum
    over all pairs.
    """
    d = (
        country_rows(deaths)
        .groupBy(*JOIN_KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("population").alias("population"))
    )
    v = (
        vaccinations.withColumn("dose", text_to_double("new_vaccinations"))
        .groupBy(*JOIN_KEY)
        .agg(F.sum("dose").alias("dose_sum"))
    )
    return d.join(v, JOIN_KEY, "inner").select(
        *JOIN_KEY, "population", (F.col("n_rows") * F.col("dose_sum")).alias("dose")
    )


RUNNING_VACCINATIONS_SQL = """
WITH pairs AS (
    SELECT d.location, d.date, d.population, v.new_vaccinations,
           CASE WHEN trim(v.new_vaccinations) = '' THEN 0.0
                WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(v.new_vaccinations) AS DOUBLE) END AS dose
    FROM covid_deaths d JOIN covid_vaccinations v
      ON d.location = v.location AND d.date = v.date AND d.iso_code = v.iso_code
    WHERE trim(d.continent) <> ''
)
SELECT location, date, population, new_vaccinations,
       sum(dose) OVER (PARTITION BY location ORDER BY date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
FROM pairs
"""


def running_dose_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined country/vaccination pairs with the parsed ``dose`` and the
    running total ``rolling_people_vaccinated`` of their location up to
    their date; equal dates share one total, NULL until a number appears.

    The daily doses come from per-key aggregates (:func:`joined_dose_sums`), so
    the row-level join is made once.
    """
    daily = joined_dose_sums(deaths, vaccinations)
    steps = step_running_totals(daily, ["location"], "date", "dose", "rolling_people_vaccinated")
    return vaccination_pairs(deaths, vaccinations).join(steps, ["location", "date"], "inner")


def running_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running total of vaccine doses per country and day, one row per joined
    pair, with the dose text as delivered (see :func:`running_dose_pairs`)."""
    return running_dose_pairs(deaths, vaccinations).select(
        "location", "date", "population", "new_vaccinations", "rolling_people_vaccinated"
    )


def running_vaccinations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_vaccinations(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))


VACCINATION_COVERAGE_SQL = f"""
SELECT *, round(rolling_people_vaccinated / nullif(population, 0) * 100, 2) AS percent_vaccinated
FROM ({RUNNING_VACCINATIONS_SQL})
"""


def with_coverage(running: DataFrame) -> DataFrame:
    """Add percent_vaccinated to running-vaccination rows: the running total
    as a percentage of population, to two places; not capped at 100, since
    doses are counted rather than people."""
    return running.withColumn(
        "percent_vaccinated",
        round_half_away(percentage("rolling_people_vaccinated", "population"), 2),
    )


def vaccination_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running doses per country and day plus the running total as a
    percentage of population (see :func:`with_coverage`)."""
    return with_coverage(running_vaccinations(deaths, vaccinations))


def vaccination_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_coverage(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))


TOTAL_VACCINATIONS_SQL = f"""
SELECT location, max(rolling_people_vaccinated) AS total_vaccinations
FROM ({RUNNING_VACCINATIONS_SQL})
GROUP BY location
ORDER BY total_vaccinations DESC NULLS LAST
"""


def total_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Largest running dose total per country, highest first. With negative
    corrections it can differ from the plain sum."""
    daily = joined_dose_sums(deaths, vaccinations)
    steps = step_running_totals(daily, ["location"], "date", "dose", "rolling")
    return (
        steps.groupBy("location")
        .agg(F.max("rolling").alias("total_vaccinations"))
        .orderBy(F.desc_nulls_last("total_vaccinations"), "location")
    )


def total_vaccinations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_vaccinations(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))


VACCINATION_COVERAGE_LATEST_SQL = """
WITH pairs AS (
    SELECT d.location, d.date, d.population,
           CASE WHEN trim(v.new_vaccinations) = '' THEN 0.0
                WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(v.new_vaccinations) AS DOUBLE) END AS dose
    FROM covid_deaths d JOIN covid_vaccinations v
      ON d.location = v.location AND d.date = v.date AND d.iso_code = v.iso_code
    WHERE trim(d.continent) <> ''
), per_location AS (
    SELECT location, max(date) AS last_date, sum(dose) AS rolling_people_vaccinated
    FROM pairs GROUP BY location
)
SELECT p.location, p.last_date, p.rolling_people_vaccinated,
       round(p.rolling_people_vaccinated / nullif(
           (SELECT max(population) FROM pairs q WHERE q.location = p.location AND q.date = p.last_date), 0)
           * 100, 2) AS percent_vaccinated
FROM per_location p
"""


def vaccination_coverage_latest(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Latest running dose total and coverage per country.

    Works on per-key aggregates (:func:`joined_dose_sums`), so the row-level
    join is never materialised.
    """
    per_location = joined_dose_sums(deaths, vaccinations).groupBy("location").agg(
        F.max("date").alias("last_date"),
        F.sum("dose").alias("rolling_people_vaccinated"),
        F.max(F.struct("date", "population")).alias("last"),
    )
    return per_location.select(
        "location",
        "last_date",
        "rolling_people_vaccinated",
        round_half_away(
            percentage(F.col("rolling_people_vaccinated"), F.col("last.population")), 2
        ).alias("percent_vaccinated"),
    )


def vaccination_coverage_latest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_coverage_latest(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))


UNMATCHED_VACCINATIONS_SQL = """
SELECT v.* FROM covid_vaccinations v
WHERE NOT EXISTS (
    SELECT 1 FROM covid_deaths d
    WHERE d.location = v.location AND d.date = v.date AND d.iso_code = v.iso_code)
"""


def unmatched_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows without a deaths row of equal location, date and iso
    code; the deaths side is reduced to its distinct keys before the join."""
    keys = deaths.select(*JOIN_KEY).distinct()
    return vaccinations.join(keys, JOIN_KEY, "left_anti").select(*vaccinations.columns)


def unmatched_vaccinations_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_vaccinations(_deaths(spark, tables_dir), _vaccinations(spark, tables_dir))




# ---------------------------------------------------------------- staged and stored results

# Name and typed columns of the staging table of vaccination coverage.
STAGING_TABLE = "percent_population_vaccinated"
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("population", T.DoubleType()),
        T.StructField("new_vaccinations", T.DoubleType()),
        T.StructField("rolling_people_vaccinated", T.DoubleType()),
    ]
)


def staged_coverage(
    deaths: DataFrame, vaccinations: DataFrame, staging_path: str, table: str = STAGING_TABLE
) -> DataFrame:
    """Vaccination coverage computed through a typed staging table.

    The staging table is dropped if it exists, created with five typed
    columns at ``staging_path`` and filled with the joined rows cast to those
    types: the date becomes a midnight timestamp and the dose text its
    number. Coverage is then computed on the rows read back. The insert
    replaces the table's content, so a second run gives the same table
    rather than doubled rows.
    """
    spark = deaths.sparkSession
    running = running_dose_pairs(deaths, vaccinations)
    staged_rows = running.select(
        *[
            (F.col("dose") if f.name == "new_vaccinations" else F.col(f.name)).cast(f.dataType).alias(f.name)
            for f in STAGING_SCHEMA.fields
        ]
    )
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STAGING_SCHEMA.fields)
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    spark.sql(f"CREATE TABLE `{table}` ({columns}) USING parquet LOCATION '{staging_path}'")
    staged_rows.write.insertInto(table, overwrite=True)
    return spark.table(table).withColumn(
        "percent_vaccinated",
        round_half_away(percentage("rolling_people_vaccinated", "population"), 2),
    )


def staged_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_coverage(
        _deaths(spark, tables_dir),
        _vaccinations(spark, tables_dir),
        work_path(spark, "epidemic", "staging", STAGING_TABLE),
    )


_DOSE_PAIRS_SQL = """
WITH pairs AS (
    SELECT d.location, d.date, d.population,
           CASE WHEN trim(v.new_vaccinations) = '' THEN 0.0
                WHEN regexp_full_match(trim(v.new_vaccinations), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(v.new_vaccinations) AS DOUBLE) END AS dose
    FROM covid_deaths d JOIN covid_vaccinations v
      ON d.location = v.location AND d.date = v.date AND d.iso_code = v.iso_code
    WHERE trim(d.continent) <> ''
), running AS (
    SELECT location, date, population, dose,
           sum(dose) OVER (PARTITION BY location ORDER BY date
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
    FROM pairs
)
"""

STAGED_COVERAGE_SQL = _DOSE_PAIRS_SQL + """
SELECT location, CAST(date AS TIMESTAMP) AS date, population, dose AS new_vaccinations,
       rolling_people_vaccinated,
       round(rolling_people_vaccinated / nullif(population, 0) * 100, 2) AS percent_vaccinated
FROM running
"""

VIEW_NAME = "vaccination_trends"


def vaccination_view_sql(deaths_path: str, vaccinations_path: str, view: str = VIEW_NAME) -> str:
    """SQL that creates or replaces the stored view of running vaccinations
    over the two Parquet tables at the given paths.

    The view stores the query, not rows: every read scans the tables again,
    so it reflects rows added since. Doses are summed per location and day
    before the running window, so the window's size per location is bounded
    by the number of days.
    """
    return f"""
CREATE OR REPLACE VIEW `{view}` AS
WITH pairs AS (
    SELECT d.location, d.date, d.population,
           CASE WHEN trim(v.new_vaccinations) = '' THEN CAST(0 AS DOUBLE)
                WHEN trim(v.new_vaccinations) RLIKE r'{NUMBER_TEXT_PATTERN}'
                THEN try_cast(trim(v.new_vaccinations) AS DOUBLE) END AS new_vaccinations
    FROM parquet.`{deaths_path}` d
    JOIN parquet.`{vaccinations_path}` v
      ON d.location = v.location AND d.date = v.date AND d.iso_code = v.iso_code
    WHERE d.continent <> '' AND trim(d.continent) <> ''
), steps AS (
    SELECT location, date, sum(new_vaccinations) AS step FROM pairs GROUP BY location, date
), totals AS (
    SELECT location, date,
           sum(step) OVER (PARTITION BY location ORDER BY date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rolling_people_vaccinated
    FROM steps
)
SELECT p.location, p.date, p.population, p.new_vaccinations, t.rolling_people_vaccinated
FROM pairs p JOIN totals t ON p.location = t.location AND p.date = t.date
"""


def vaccination_view(
    spark: SparkSession, deaths_path: str, vaccinations_path: str, view: str = VIEW_NAME
) -> DataFrame:
    """Create or replace the stored view ``view`` and return its rows read
    through the catalog."""
    spark.sql(vaccination_view_sql(deaths_path, vaccinations_path, view))
    return spark.table(view)


def vaccination_view_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_view(spark, table_path(tables_dir, DEATHS), table_path(tables_dir, VACCINATIONS))


VACCINATION_VIEW_SQL = _DOSE_PAIRS_SQL + """
SELECT location, date, population, dose AS new_vaccinations, rolling_people_vaccinated
FROM running
"""


# ---------------------------------------------------------------- latest-version tables

def upsert_latest(
    deliveries: DataFrame, table_path_: str, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``deliveries`` into the latest-version table at ``table_path_``.

    The table keeps one row per ``key``: the greatest by ``order`` (then by
    the remaining columns, NULL lowest), so late rows replace older versions
    whatever their date and exact repeats collapse. Taking the greatest is
    idempotent and order-free, so applying a delivery twice, in another
    order, or again after a stop gives the same table. Each merge writes a
    new snapshot (see :class:`tablewright.sources.snapshots.SnapshotTable`);
    the previous one stays readable until the new one is complete.
    """
    table = SnapshotTable(deliveries.sparkSession, table_path_)
    current = table.read()
    merged = deliveries if current is None else current.unionByName(deliveries)
    return table.commit(latest_per_key(merged, key, order))


def daily_upsert(deaths: DataFrame, table_path_: str) -> DataFrame:
    """Latest delivered version of each (iso_code, location, date) of the
    daily table, all columns unchanged, aggregate rows kept."""
    return upsert_latest(deaths, table_path_, DAY_KEY, ["loaded_at"])


def daily_upsert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_upsert(_deaths(spark, tables_dir), input_work_path(spark, ["epidemic", "daily_latest"], table_path(tables_dir, DEATHS)))


DAILY_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY iso_code, location, date
        ORDER BY loaded_at DESC, continent DESC NULLS LAST, population DESC NULLS LAST,
                 total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
                 total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST,
                 reproduction_rate DESC NULLS LAST, icu_patients DESC NULLS LAST) AS rn
    FROM covid_deaths)
WHERE rn = 1
"""


def vaccination_upsert(vaccinations: DataFrame, table_path_: str) -> DataFrame:
    """Latest delivered version of each (iso_code, location, date) of the
    vaccination table; codes differing in case or spaces stay apart and
    values stay text."""
    return upsert_latest(vaccinations, table_path_, DAY_KEY, ["loaded_at"])


def vaccination_upsert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vaccination_upsert(
        _vaccinations(spark, tables_dir),
        input_work_path(spark, ["epidemic", "vaccinations_latest"], table_path(tables_dir, VACCINATIONS)),
    )


VACCINATION_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY iso_code, location, date
        ORDER BY loaded_at DESC, new_vaccinations DESC NULLS LAST,
                 total_vaccinations DESC NULLS LAST) AS rn
    FROM covid_vaccinations)
WHERE rn = 1
"""


# ---------------------------------------------------------------- the whole exploration

def exploration_reports(deaths: DataFrame, vaccinations: DataFrame) -> dict:
    """Builders of every report of the exploration, by report name."""
    return {
        "epi_rollup_rows": lambda: rollup_rows(deaths),
        "epi_death_rate": lambda: death_rate(deaths),
        "epi_infection_rate": lambda: infection_rate(deaths),
        "epi_peak_infection": lambda: peak_infection(deaths),
        "epi_deaths_by_country": lambda: deaths_by_country(deaths),
        "epi_max_deaths_by_continent": lambda: max_deaths_by_continent(deaths),
        "epi_deaths_by_rollup": lambda: deaths_by_rollup(deaths),
        "epi_global_totals_guarded": lambda: global_totals_guarded(deaths),
        "epi_global_totals": lambda: global_totals(deaths),
        "epi_running_vaccinations": lambda: running_vaccinations(deaths, vaccinations),
        "epi_vaccination_coverage": lambda: vaccination_coverage(deaths, vaccinations),
        "epi_total_vaccinations": lambda: total_vaccinations(deaths, vaccinations),
    }


def exploration_run(
    deaths: DataFrame, vaccinations: DataFrame, out_dir: str, run_id: str | None = None
) -> DataFrame:
    """Write every exploration report to ``out_dir/<run id>/<report>`` and
    return (report, row_count) counted from the written tables.

    To finish a stopped run, pass its ``run_id``; without one, a new run writes
    every table. The inputs are only read.
    """
    spark = deaths.sparkSession
    reports = exploration_reports(deaths, vaccinations)
    # Coverage is the running report plus one column: derive it from the
    # running table written just before it instead of joining again.
    folder = run_folder(out_dir, run_id)
    running_path = f"{folder}/epi_running_vaccinations"
    reports["epi_vaccination_coverage"] = lambda: with_coverage(spark.read.parquet(running_path))
    return write_reports(spark, reports, folder)


def exploration_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exploration_run(
        _deaths(spark, tables_dir),
        _vaccinations(spark, tables_dir),
        work_path(spark, "epidemic", "exploration"),
    )


# ---------------------------------------------------------------- case forecast

FORECAST_DAYS = 14


def case_forecast(
    deaths: DataFrame,
    horizon: int = FORECAST_DAYS,
    window_days: int = 7,
) -> DataFrame:
    """Forecast each country's daily new cases for ``horizon`` days after its
    last reported date.

    Works on the latest version of each country-day with reported cases.
    A report carries the cases since the previous report, so the cases
    reported in a window divided by the days the window's reports cover give
    an exact daily rate however sparse the reporting. The recent window is
    the reports of the last ``window_days`` calendar days, the prior window
    the ``window_days`` before. The recent rate is the level (0 if negative
    from revisions). The growth per window is the ratio of the two rates after
    adding their mean to both, which draws it towards 1, the more the less the
    rates tell; it is 1 if one is unknown or both are 0. Day h ahead is level * growth^(h/window_days).

    Columns: iso_code, location, last_reported_date, forecast_date,
    horizon_day, daily_level, weekly_growth, predicted_new_cases.
    """
    reported = country_rows(latest_day_versions(deaths)).filter(F.col("new_cases").isNotNull())
    series = Window.partitionBy("iso_code", "location")
    dated = reported.withColumn("last_reported_date", F.max("date").over(series))
    age = F.datediff("last_reported_date", "date")
    sums = dated.groupBy("iso_code", "location", "last_reported_date").agg(
        F.sum(F.when(age < window_days, F.col("new_cases"))).alias("recent"),
        F.sum(F.when((age >= window_days) & (age < 2 * window_days), F.col("new_cases"))).alias("prior"),
        F.max(F.when(age >= window_days, F.col("date"))).alias("recent_from"),
        F.max(F.when(age >= 2 * window_days, F.col("date"))).alias("prior_from"),
    )
    full = F.lit(window_days)
    recent_days = F.coalesce(F.datediff("last_reported_date", "recent_from"), full)
    prior_days = F.coalesce(F.datediff("recent_from", "prior_from"), full)
    recent_rate = F.col("recent") / recent_days
    prior_rate = F.col("prior") / prior_days
    known = recent_rate.isNotNull() & prior_rate.isNotNull()
    recent_rate, prior_rate = (F.greatest(F.coalesce(r, F.lit(0.0)), F.lit(0.0)) for r in (recent_rate, prior_rate))
    mean = (recent_rate + prior_rate) / 2
    growth = F.when(known & (mean > 0), (recent_rate + mean) / (prior_rate + mean)).otherwise(1.0)
    fitted = sums.select(
        "iso_code", "location", "last_reported_date",
        recent_rate.alias("daily_level"), growth.alias("weekly_growth"),
    )
    ahead = fitted.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "iso_code",
        "location",
        "last_reported_date",
        F.date_add("last_reported_date", F.col("horizon_day")).alias("forecast_date"),
        "horizon_day",
        "daily_level",
        "weekly_growth",
        (
            F.col("daily_level")
            * F.pow(F.col("weekly_growth"), F.col("horizon_day") / F.lit(float(window_days)))
        ).alias("predicted_new_cases"),
    )


def case_forecast_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_forecast(_deaths(spark, tables_dir))


def global_daily_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return global_daily_totals(_deaths(spark, tables_dir))


# ---------------------------------------------------------------- weekly growth

WEEKLY_GROWTH_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY iso_code, location, date
            ORDER BY loaded_at DESC, continent DESC NULLS LAST, population DESC NULLS LAST,
                     total_cases DESC NULLS LAST, new_cases DESC NULLS LAST,
                     total_deaths DESC NULLS LAST, new_deaths DESC NULLS LAST,
                     reproduction_rate DESC NULLS LAST, icu_patients DESC NULLS LAST) AS rn
        FROM covid_deaths)
    WHERE rn = 1
), weeks AS (
    SELECT iso_code, location, CAST(date_trunc('week', date) AS DATE) AS week_start,
           sum(new_cases) AS weekly_cases, count(*) AS reported_days
    FROM latest
    WHERE trim(continent) <> '' AND new_cases IS NOT NULL
    GROUP BY ALL
)
SELECT w.iso_code, w.location, w.week_start, w.weekly_cases, w.reported_days,
       p.weekly_cases AS previous_week_cases,
       CASE WHEN p.weekly_cases > 0 THEN w.weekly_cases / p.weekly_cases END AS weekly_growth
FROM weeks w LEFT JOIN weeks p
  ON p.iso_code = w.iso_code AND p.location = w.location
 AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def weekly_growth(deaths: DataFrame) -> DataFrame:
    """Reported cases per country and calendar week (weeks start on Monday)
    over the latest version of each country-day, with the previous week's
    cases and the growth ratio; the ratio is NULL when the previous week has
    no reports or no positive total.

    Days are first summed per week, so the window that finds the previous
    week runs over at most one row per week of a country.
    """
    reported = country_rows(latest_day_versions(deaths)).filter(F.col("new_cases").isNotNull())
    weeks = reported.groupBy(
        "iso_code", "location", F.date_trunc("week", "date").cast("date").alias("week_start")
    ).agg(
        F.sum("new_cases").alias("weekly_cases"),
        F.count(F.lit(1)).alias("reported_days"),
    )
    w = Window.partitionBy("iso_code", "location").orderBy("week_start")
    before = F.lag("week_start").over(w)
    previous = F.when(before == F.date_sub("week_start", 7), F.lag("weekly_cases").over(w))
    with_previous = weeks.withColumn("previous_week_cases", previous)
    return with_previous.withColumn(
        "weekly_growth",
        F.when(
            F.col("previous_week_cases") > 0,
            F.col("weekly_cases") / F.col("previous_week_cases"),
        ),
    )


def weekly_growth_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_growth(_deaths(spark, tables_dir))
