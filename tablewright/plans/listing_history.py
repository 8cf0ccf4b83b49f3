"""Every version of each job listing across scrapes, and pay by month.

A listing recurs from scrape to scrape. Neighbouring rows with the same content
form one version, valid until the next one starts. The history is kept as a
table that later scrapes are applied to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.versions import latest_per_key
from tablewright.operators.vocabulary import Vocabulary, load_vocabulary
from tablewright.plans.jobs import FINAL_POPULATION_SQL, LOAD_POSTINGS_SQL, LOW_PAY_THRESHOLD, TERMS, final_rows
from tablewright.session import input_work_path
from tablewright.sources.snapshots import SnapshotTable
from tablewright.sources.tables import POSTINGS_SCHEMA, nan_as_null, read_postings, read_table, table_path

CONTENT = [c for c in POSTINGS_SCHEMA.names if c not in ("row_id", "job_id", "scraped_at")]
_VERSION = ["job_id", "version", "valid_from", "valid_to", "scrape_count"]
# The last row of a version, by which a scrape that comes again is recognised.
_LAST = ["last_scraped_at", "last_row_id"]

LISTING_HISTORY_SQL = f"""
WITH marked AS (
    SELECT *, CASE WHEN ({", ".join(CONTENT)}) IS NOT DISTINCT FROM lag(({", ".join(CONTENT)})) OVER rows
                        AND row_number() OVER rows > 1 THEN 0 ELSE 1 END AS opens
    FROM ({LOAD_POSTINGS_SQL}) WINDOW rows AS (PARTITION BY job_id ORDER BY scraped_at, row_id)
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY job_id ORDER BY scraped_at, row_id)::BIGINT AS version FROM marked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY job_id, version) AS scrape_count FROM numbered
)
SELECT job_id, version, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY job_id ORDER BY version) AS valid_to, scrape_count, {", ".join(CONTENT)}
FROM counted WHERE opens = 1
"""


def _as_versions(postings: DataFrame) -> DataFrame:
    """Each row as a version of its own, not numbered yet."""
    return nan_as_null(postings).select(
        "job_id",
        F.lit(None).cast("bigint").alias("version"),
        F.col("scraped_at").alias("valid_from"),
        F.col("row_id").alias("first_row_id"),
        F.lit(1).cast("bigint").alias("scrape_count"),
        F.col("scraped_at").alias("last_scraped_at"),
        F.col("row_id").alias("last_row_id"),
        *CONTENT,
    )


def _joined_versions(versions: DataFrame) -> DataFrame:
    """Neighbouring versions of a listing with the same content as one, numbered
    from the number that the first of them has, or from 1. All windows share the
    partitioning by listing."""
    listing = Window.partitionBy("job_id")
    order = ["valid_from", "first_row_id"]
    content = F.struct(*CONTENT)
    joined = Window.partitionBy("job_id", "run").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    opens = versions.withColumn("opens", ~content.eqNullSafe(F.lag(content).over(listing.orderBy(*order))))
    runs = opens.withColumn("run", F.count_if("opens").over(listing.orderBy(*order)))
    whole = runs.withColumns(
        {
            "scrape_count": F.sum("scrape_count").over(joined),
            "last_scraped_at": F.last("last_scraped_at").over(joined),
            "last_row_id": F.last("last_row_id").over(joined),
        }
    ).filter("opens")
    earlier = F.coalesce(F.max("version").over(listing), F.lit(1))
    return whole.withColumns(
        {"version": earlier + F.col("run") - 1, "valid_to": F.lead("valid_from").over(listing.orderBy("run"))}
    ).select(*_VERSION, *CONTENT, *_LAST, "first_row_id")


def with_scrape(history: DataFrame | None, postings: DataFrame) -> DataFrame:
    """The history after a scrape that is later than those in it.

    Versions whose listing changed are closed; a listing that stayed the same
    counts one scrape more. Rows up to the last one known of their listing were
    applied before and change nothing. Without a history, all rows of
    ``postings`` make a new one, in the order of their scrapes.
    """
    new = _as_versions(postings)
    if history is None:
        return _joined_versions(new)
    current = history.filter(F.col("valid_to").isNull())
    seen = current.select(F.col("job_id").alias("seen_job"), F.struct(*_LAST).alias("seen"))
    unseen = new.join(seen, F.col("job_id").eqNullSafe(F.col("seen_job")), "left").filter(
        F.col("seen").isNull() | (F.struct(*_LAST) > F.col("seen"))
    )
    changed = _joined_versions(current.drop("valid_to").unionByName(unseen.select(new.columns)))
    return history.filter(F.col("valid_to").isNotNull()).unionByName(changed)


def apply_scrape(postings: DataFrame, history_path: str, number: int) -> DataFrame:
    """Apply scrape ``number`` to the history table at ``history_path``, which
    keeps a snapshot per scrape, and return the table. Scrapes are numbered from
    1 in the order of time; applying one again writes the same snapshot."""
    table = SnapshotTable(postings.sparkSession, history_path)
    return table.commit(with_scrape(table.read(before=number), postings), number)


def listing_history(postings: DataFrame, history_path: str) -> DataFrame:
    """The history of all postings, applied month by month, as they were
    scraped: one row per version of a listing with the time it was valid."""
    month = F.trunc(F.to_date("scraped_at"), "month")
    months = [r[0] for r in postings.select(month.alias("month")).distinct().orderBy("month").collect()]
    history = _joined_versions(_as_versions(postings.limit(0)))
    for number, own in enumerate(months, 1):
        history = apply_scrape(postings.filter(month == F.lit(own)), history_path, number)
    return history.select(*_VERSION, *CONTENT)


def listing_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = input_work_path(spark, ["jobs", "listing_history"], table_path(tables_dir, "job_postings"))
    return listing_history(read_postings(spark, tables_dir), path)


# ---------------------------------------------------------------- pay by month

#: Monthly salary midpoint below which a posting pays less than the market.
MARKET_SALARY = 28000.0
#: Known salaries from which a month's figures are reliable.
RELIABLE_SALARIES = 30

UNDERVALUATION_TREND_SQL = FINAL_POPULATION_SQL.replace("SELECT * FROM final", "") + """, once AS (
    SELECT *, CAST(date_trunc('month', scraped_at) AS DATE) AS month FROM final WHERE region IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, month ORDER BY scraped_at DESC, row_id DESC) = 1
), months AS (
    SELECT month, region, count(*) AS posting_count, count(mean_salary) AS salary_count,
           quantile_cont(mean_salary, 0.5) AS salary_median,
           100.0 * count(*) FILTER (WHERE mean_salary < 28000) / nullif(count(mean_salary), 0) AS below_market_pct,
           100.0 * count(*) FILTER (WHERE mean_salary IS NOT NULL AND min_salary <= 18000)
               / nullif(count(mean_salary), 0) AS low_pay_pct
    FROM once GROUP BY month, region
)
SELECT a.*, a.salary_median - b.salary_median AS median_change, a.salary_count >= 30 AS reliable
FROM months a LEFT JOIN months b ON a.region = b.region AND b.month = a.month - INTERVAL 1 MONTH
"""


def undervaluation_trend(final: DataFrame) -> DataFrame:
    """Pay of the final postings per month of the scrape and region, each listing
    counted once a month, with the change against the calendar month before
    (NULL if that month has no figure, even when an earlier one has)."""
    monthly = latest_per_key(
        final.filter(F.col("region").isNotNull()).select(
            F.trunc(F.to_date("scraped_at"), "month").alias("month"),
            *["job_id", "scraped_at", "row_id", "region", "mean_salary", "min_salary"],
        ),
        ["job_id", "month"],
        ["scraped_at", "row_id"],
    )
    known = F.count("mean_salary")
    share = lambda test: F.when(known > 0, 100 * F.count_if(F.col("mean_salary").isNotNull() & test) / known)
    months = monthly.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("posting_count"),
        known.alias("salary_count"),
        F.median("mean_salary").alias("salary_median"),
        share(F.col("mean_salary") < MARKET_SALARY).alias("below_market_pct"),
        share(F.col("min_salary") <= LOW_PAY_THRESHOLD).alias("low_pay_pct"),
    )
    before = Window.partitionBy("region").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return months.withColumns(
        {
            "median_change": F.when(follows, F.col("salary_median") - F.lag("salary_median").over(before)),
            "reliable": F.col("salary_count") >= RELIABLE_SALARIES,
        }
    )


def undervaluation_trend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms: Vocabulary = load_vocabulary(read_table(spark, tables_dir, TERMS))
    return undervaluation_trend(final_rows(read_postings(spark, tables_dir), terms))
