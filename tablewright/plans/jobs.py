"""Salary analysis of scraped job postings.

The analysis narrows the postings in two steps:

* **roles** -- postings whose title matches some ``title_include`` term and
  no ``title_exclude`` term of the vocabulary (regular expressions, ignoring
  case), with ``mean_salary``, the midpoint of the salary range;
* **final** -- roles without the ``specialization_exclude`` specialization;
  postings listing no specialization stay.

Reports then break the final postings down by specialization, qualification,
skill and location, and measure low pay. NaN in the export counts as missing
throughout. Vocabulary terms come from the ``posting_terms`` table; they are
compiled into Spark expressions after a size check (see
:mod:`tablewright.operators.vocabulary`).

The SQL constants state each result for DuckDB over views named after the
tables; the tests compare the Spark results with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import safe_ratio
from tablewright.operators.profile import describe_numeric, equal_width_histogram, profile_columns
from tablewright.operators.versions import latest_per_key
from tablewright.operators.vocabulary import (
    REGEX,
    Vocabulary,
    any_term_matches,
    load_vocabulary,
    matched_terms,
    term_pair_counts,
    term_stats,
)
from tablewright.session import input_work_path, work_path
from tablewright.sources.sinks import is_complete, run_folder, write_and_read, write_reports
from tablewright.sources.tables import (
    load_postings_export,
    nan_as_null,
    read_postings,
    read_table,
    table_path,
)
from tablewright.streaming.batchlog import BatchLog, file_stream
from tablewright.streaming.keyed import keep_per_key_stream, read_kept

TERMS = "posting_terms"
TITLE_INCLUDE = "title_include"
TITLE_EXCLUDE = "title_exclude"
SPECIALIZATION_EXCLUDE = "specialization_exclude"
SPECIALIZATION = "specialization"
QUALIFICATION = "qualification"
SKILL = "skill"
# Monthly salary at or below which a posting counts as low pay.
LOW_PAY_THRESHOLD = 18000.0
SUMMARY_COLUMNS = ["min_salary", "max_salary", "experience_required"]
SALARY_BINS = 30
EXPERIENCE_BINS = 10


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_postings(spark, tables_dir)


def _terms(spark: SparkSession, tables_dir: str) -> Vocabulary:
    return load_vocabulary(read_table(spark, tables_dir, TERMS))


def with_mean_salary(postings: DataFrame) -> DataFrame:
    """Add mean_salary, the midpoint of the salary range (NULL if either end
    is missing)."""
    return postings.withColumn("mean_salary", (F.col("min_salary") + F.col("max_salary")) / 2)


def title_filters(terms: Vocabulary):
    """Expressions for the include and exclude title tests."""
    include = terms.terms(TITLE_INCLUDE)
    exclude = terms.terms(TITLE_EXCLUDE)
    title = F.col("job_title")
    return any_term_matches(title, include, REGEX), any_term_matches(title, exclude, REGEX)


def roles(postings: DataFrame, terms: Vocabulary) -> DataFrame:
    """Postings whose title names an analyst role and not another data role,
    with the salary midpoint. Exclusion wins over inclusion."""
    included, excluded = title_filters(terms)
    kept = postings.filter(F.col("job_title").isNotNull() & included & ~excluded)
    return with_mean_salary(kept)


def final_population(role_rows: DataFrame, terms: Vocabulary) -> DataFrame:
    """Roles without the excluded specialization; postings that list no
    specialization are kept."""
    excluded = any_term_matches(
        F.col("job_specializations"), terms.terms(SPECIALIZATION_EXCLUDE), REGEX
    )
    return role_rows.filter(~excluded)


def final_rows(postings: DataFrame, terms: Vocabulary) -> DataFrame:
    return final_population(roles(postings, terms), terms)


_POPULATIONS_SQL = """
WITH postings AS (
    SELECT * REPLACE (
        CASE WHEN isnan(min_salary) THEN NULL ELSE min_salary END AS min_salary,
        CASE WHEN isnan(max_salary) THEN NULL ELSE max_salary END AS max_salary,
        CASE WHEN isnan(experience_required) THEN NULL ELSE experience_required END AS experience_required)
    FROM job_postings
), roles AS (
    SELECT *, (min_salary + max_salary) / 2 AS mean_salary FROM postings p
    WHERE job_title IS NOT NULL
      AND EXISTS (SELECT 1 FROM posting_terms t
                  WHERE t.facet = 'title_include' AND regexp_matches(p.job_title, '(?i)' || t.term))
      AND NOT EXISTS (SELECT 1 FROM posting_terms t
                      WHERE t.facet = 'title_exclude' AND regexp_matches(p.job_title, '(?i)' || t.term))
), final AS (
    SELECT * FROM roles r
    WHERE NOT EXISTS (SELECT 1 FROM posting_terms t
                      WHERE t.facet = 'specialization_exclude'
                        AND regexp_matches(r.job_specializations, '(?i)' || t.term))
)
"""


# ---------------------------------------------------------------- raw postings

def load_postings(raw: DataFrame, out_path: str) -> DataFrame:
    """Load the postings export into a clean typed table at ``out_path``,
    replacing earlier content, and return it read back. One row per input
    row; see :func:`tablewright.sources.tables.load_postings_export`."""
    return write_and_read(load_postings_export(raw), out_path)


def load_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "job_postings"))
    return load_postings(raw, input_work_path(spark, ["jobs", "postings"], table_path(tables_dir, "job_postings")))


LOAD_POSTINGS_SQL = """
SELECT * REPLACE (
    CASE WHEN isnan(min_salary) THEN NULL ELSE min_salary END AS min_salary,
    CASE WHEN isnan(max_salary) THEN NULL ELSE max_salary END AS max_salary,
    CASE WHEN isnan(experience_required) THEN NULL ELSE experience_required END AS experience_required)
FROM job_postings
"""


TITLES_SQL = "SELECT DISTINCT job_title FROM job_postings"


def titles(postings: DataFrame) -> DataFrame:
    """Distinct job titles, compared exactly; NULL is one of them."""
    return postings.select("job_title").distinct()


def titles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles(_postings(spark, tables_dir))


def profile(postings: DataFrame) -> DataFrame:
    """Type and non-missing count of every column but the row label; NaN
    counts as missing."""
    columns = [c for c in postings.columns if c != "row_id"]
    return profile_columns(postings, columns, nan_as_missing=True)


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(_postings(spark, tables_dir))


LATEST_POSTINGS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT * REPLACE (
        CASE WHEN isnan(min_salary) THEN NULL ELSE min_salary END AS min_salary,
        CASE WHEN isnan(max_salary) THEN NULL ELSE max_salary END AS max_salary,
        CASE WHEN isnan(experience_required) THEN NULL ELSE experience_required END AS experience_required),
        row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, row_id DESC) AS rn
    FROM job_postings)
WHERE rn = 1
"""


def latest_postings(postings: DataFrame) -> DataFrame:
    """The most recent scrape of each listing: latest scraped_at, then the
    largest row label."""
    return latest_per_key(postings, ["job_id"], ["scraped_at", "row_id"])


def latest_postings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_postings(_postings(spark, tables_dir))


def approx_distinct_listings(postings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Postings and an estimate of distinct listings per city.

    A HyperLogLog sketch of at most 2**sketch_bits registers is kept per city,
    so a city with very many postings costs no more memory than another; the
    default relative standard error is below 1%, and small cities are exact.
    """
    return (
        postings.filter(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("job_id", sketch_bits)).alias("distinct_listings"),
        )
    )


def approx_distinct_listings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_listings(_postings(spark, tables_dir))


# ---------------------------------------------------------------- title filter

FILTER_COUNTS_SQL = """
WITH flags AS (
    SELECT
      job_title IS NOT NULL AND EXISTS (SELECT 1 FROM posting_terms t
          WHERE t.facet = 'title_include' AND regexp_matches(p.job_title, '(?i)' || t.term)) AS inc,
      job_title IS NOT NULL AND EXISTS (SELECT 1 FROM posting_terms t
          WHERE t.facet = 'title_exclude' AND regexp_matches(p.job_title, '(?i)' || t.term)) AS exc
    FROM job_postings p
)
SELECT count(*) FILTER (WHERE inc) AS included,
       count(*) FILTER (WHERE inc AND exc) AS excluded,
       count(*) FILTER (WHERE inc AND NOT exc) AS remaining
FROM flags
"""


def filter_counts(postings: DataFrame, terms: Vocabulary) -> DataFrame:
    """Postings kept by the include list, removed by the exclude list, and
    remaining, in one pass."""
    included, excluded = title_filters(terms)
    inc = F.col("job_title").isNotNull() & included
    return postings.agg(
        F.count_if(inc).alias("included"),
        F.count_if(inc & excluded).alias("excluded"),
        F.count_if(inc & ~excluded).alias("remaining"),
    )


def filter_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_counts(_postings(spark, tables_dir), _terms(spark, tables_dir))


TITLE_TERM_HITS_SQL = """
WITH hits AS (
    SELECT p.row_id, t.facet, t.term
    FROM job_postings p JOIN (SELECT DISTINCT facet, term FROM posting_terms
                              WHERE facet IN ('title_include', 'title_exclude')) t
      ON regexp_matches(p.job_title, '(?i)' || t.term)
    WHERE p.job_title IS NOT NULL
), per_row AS (
    SELECT row_id, facet, count(*) AS n FROM hits GROUP BY row_id, facet
)
SELECT t.facet, t.term,
       count(h.row_id) AS matching_rows,
       count(h.row_id) FILTER (WHERE r.n = 1) AS only_term_rows
FROM (SELECT DISTINCT facet, term FROM posting_terms
      WHERE facet IN ('title_include', 'title_exclude')) t
LEFT JOIN hits h ON h.facet = t.facet AND h.term = t.term
LEFT JOIN per_row r ON r.row_id = h.row_id AND r.facet = h.facet
GROUP BY t.facet, t.term
"""


def title_term_hits(postings: DataFrame, terms: Vocabulary) -> DataFrame:
    """Per include or exclude term: postings whose title it matches, and how
    many of those no other term of the same facet matches."""
    parts = []
    for facet in (TITLE_INCLUDE, TITLE_EXCLUDE):
        facet_list = terms.terms(facet)
        matched = postings.filter(F.col("job_title").isNotNull()).select(
            matched_terms(F.col("job_title"), facet_list, REGEX).alias("__m")
        )
        per_term = (
            matched.select(F.explode("__m").alias("__term"), F.size("__m").alias("__n"))
            .groupBy("__term")
            .agg(
                F.count(F.lit(1)).alias("matching_rows"),
                F.count_if(F.col("__n") == 1).alias("only_term_rows"),
            )
        )
        vocabulary = terms.facet_table(facet)
        parts.append(
            vocabulary.join(per_term, vocabulary["term"] == per_term["__term"], "left").select(
                F.lit(facet).alias("facet"),
                "term",
                F.coalesce("matching_rows", F.lit(0)).cast("bigint").alias("matching_rows"),
                F.coalesce("only_term_rows", F.lit(0)).cast("bigint").alias("only_term_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def title_term_hits_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_term_hits(_postings(spark, tables_dir), _terms(spark, tables_dir))


# ---------------------------------------------------------------- roles

RELEVANT_ROLES_SQL = _POPULATIONS_SQL + "SELECT * FROM roles"


def relevant_roles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roles(_postings(spark, tables_dir), _terms(spark, tables_dir))


SUMMARY_SQL = _POPULATIONS_SQL + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c}) AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c}) AS max
FROM roles"""
    for c in SUMMARY_COLUMNS
)


def summary(role_rows: DataFrame) -> DataFrame:
    """Numeric summary of the salary range ends and required experience."""
    return describe_numeric(role_rows, SUMMARY_COLUMNS)


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary(roles(_postings(spark, tables_dir), _terms(spark, tables_dir)))


def _histogram_sql(column: str, bins: int) -> str:
    return (
        _POPULATIONS_SQL
        + f""", v AS (SELECT {column} AS x FROM roles WHERE {column} IS NOT NULL),
b AS (SELECT CASE WHEN min(x) IS NULL THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) IS NULL THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM v),
edges AS (SELECT b.lo + k * ((b.hi - b.lo) / {bins}) AS e FROM b, range(1, {bins}) r(k)),
assigned AS (SELECT (SELECT count(*) FROM edges WHERE v.x >= edges.e) AS bin FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin, b.lo + i * ((b.hi - b.lo) / {bins}) AS lower,
                CASE WHEN i = {bins - 1} THEN b.hi ELSE b.lo + (i + 1) * ((b.hi - b.lo) / {bins}) END AS upper
         FROM b, range({bins}) r(i))
SELECT bins.bin, lower, upper, (SELECT count(*) FROM assigned a WHERE a.bin = bins.bin) AS count
FROM bins
"""
    )


SALARY_HISTOGRAM_SQL = _histogram_sql("mean_salary", SALARY_BINS)


def salary_histogram(role_rows: DataFrame, bins: int = SALARY_BINS) -> DataFrame:
    """Salary midpoints of role postings in equal-width bins."""
    return equal_width_histogram(role_rows, "mean_salary", bins)


def salary_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_histogram(roles(_postings(spark, tables_dir), _terms(spark, tables_dir)))


EXPERIENCE_HISTOGRAM_SQL = _histogram_sql("experience_required", EXPERIENCE_BINS)


def experience_histogram(role_rows: DataFrame, bins: int = EXPERIENCE_BINS) -> DataFrame:
    """Required years of experience of role postings in equal-width bins."""
    return equal_width_histogram(role_rows, "experience_required", bins)


def experience_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience_histogram(roles(_postings(spark, tables_dir), _terms(spark, tables_dir)))


SALARY_BY_EXPERIENCE_SQL = _POPULATIONS_SQL + """
SELECT experience_required, avg(mean_salary) AS salary_mean,
       quantile_cont(mean_salary, 0.5) AS salary_median, count(mean_salary) AS salary_count
FROM roles WHERE experience_required IS NOT NULL
GROUP BY experience_required ORDER BY experience_required
"""


def salary_by_experience(role_rows: DataFrame) -> DataFrame:
    """Mean, median and number of known salary midpoints per required years
    of experience, ascending."""
    return (
        role_rows.filter(F.col("experience_required").isNotNull())
        .groupBy("experience_required")
        .agg(
            F.avg("mean_salary").alias("salary_mean"),
            F.median("mean_salary").alias("salary_median"),
            F.count("mean_salary").alias("salary_count"),
        )
        .orderBy("experience_required")
    )


def salary_by_experience_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_by_experience(roles(_postings(spark, tables_dir), _terms(spark, tables_dir)))


EXPERIENCE_SALARY_CORRELATION_SQL = _POPULATIONS_SQL + """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(experience_required) > 0 AND var_samp(mean_salary) > 0
            THEN corr(mean_salary, experience_required) END AS correlation,
       CASE WHEN count(*) >= 2 AND var_samp(experience_required) > 0
            THEN regr_slope(mean_salary, experience_required) END AS slope,
       CASE WHEN count(*) >= 2 AND var_samp(experience_required) > 0
            THEN regr_intercept(mean_salary, experience_required) END AS intercept
FROM roles WHERE experience_required IS NOT NULL AND mean_salary IS NOT NULL
"""


def experience_salary_correlation(role_rows: DataFrame) -> DataFrame:
    """Pearson correlation of required experience and salary midpoint, with
    the least-squares line, over roles having both; one row from one
    aggregate of sums."""
    x, y = F.col("experience_required"), F.col("mean_salary")
    pairs = role_rows.filter(x.isNotNull() & y.isNotNull())
    stats = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp(x).alias("vx"),
        F.var_samp(y).alias("vy"),
        F.covar_samp(x, y).alias("cxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    )
    n, vx, vy, cxy = F.col("n"), F.col("vx"), F.col("vy"), F.col("cxy")
    fit = (n >= 2) & (vx > 0)
    slope = F.when(fit, cxy / vx)
    return stats.select(
        "n",
        F.when(fit & (vy > 0), cxy / F.sqrt(vx * vy)).alias("correlation"),
        slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def experience_salary_correlation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experience_salary_correlation(
        roles(_postings(spark, tables_dir), _terms(spark, tables_dir))
    )


# ---------------------------------------------------------------- final postings

FINAL_POPULATION_SQL = _POPULATIONS_SQL + "SELECT * FROM final"


def final_population_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_rows(_postings(spark, tables_dir), _terms(spark, tables_dir))


def _term_stats_sql(facet: str, label: str, regex: bool, order: str) -> str:
    match = (
        "regexp_matches(f.{col}, '(?i)' || t.term)"
        if regex
        else "contains(lower(f.{col}), lower(t.term))"
    )
    col = {SPECIALIZATION: "job_specializations", QUALIFICATION: "qualification", SKILL: "skills_required"}[facet]
    return _POPULATIONS_SQL + f"""
SELECT t.term AS {label}, count(f.row_id) AS count, avg(f.mean_salary) AS mean_salary
FROM (SELECT DISTINCT term FROM posting_terms WHERE facet = '{facet}') t
LEFT JOIN final f ON {match.format(col=col)}
GROUP BY t.term
ORDER BY {order}
"""


def _breakdown(final: DataFrame, terms: Vocabulary, facet: str, text: str, label: str, mode: str | None):
    return term_stats(
        final,
        text,
        "mean_salary",
        terms.facet_table(facet),
        terms.terms(facet),
        label,
        mode,
        mean_name="mean_salary",
    )


BY_SPECIALIZATION_SQL = _term_stats_sql(SPECIALIZATION, "specialization", False, "count DESC")


def by_specialization(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """Postings and mean salary midpoint per specialization term (literal
    text, ignoring case), most postings first; unmatched terms show 0."""
    stats = _breakdown(final, terms, SPECIALIZATION, "job_specializations", "specialization", None)
    return stats.orderBy(F.desc("count"), "specialization")


def by_specialization_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_specialization(final_rows(_postings(spark, tables_dir), terms), terms)


BY_QUALIFICATION_SQL = _term_stats_sql(
    QUALIFICATION, "qualification", False, "mean_salary DESC NULLS LAST"
)


def by_qualification(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """Postings and mean salary midpoint per qualification term (literal
    text, ignoring case), highest mean first."""
    stats = _breakdown(final, terms, QUALIFICATION, "qualification", "qualification", None)
    return stats.orderBy(F.desc_nulls_last("mean_salary"), "qualification")


def by_qualification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_qualification(final_rows(_postings(spark, tables_dir), terms), terms)


BY_SKILL_SQL = _term_stats_sql(SKILL, "skill", True, "count DESC")


def by_skill(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """Postings and mean salary midpoint per skill term, matched as a regular
    expression ignoring case (so SQL also matches NoSQL), most postings first."""
    stats = _breakdown(final, terms, SKILL, "skills_required", "skill", REGEX)
    return stats.orderBy(F.desc("count"), "skill")


def by_skill_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_skill(final_rows(_postings(spark, tables_dir), terms), terms)


SKILL_PAIRS_SQL = _POPULATIONS_SQL + """
, skills AS (SELECT term, min(position) AS position FROM posting_terms WHERE facet = 'skill' GROUP BY term)
SELECT a.term AS skill_a, b.term AS skill_b,
       (SELECT count(*) FROM final f
        WHERE regexp_matches(f.skills_required, '(?i)' || a.term)
          AND regexp_matches(f.skills_required, '(?i)' || b.term)) AS both_count
FROM skills a JOIN skills b ON (a.position, a.term) < (b.position, b.term)
"""


def skill_pairs(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """How often each pair of skill terms is asked for together."""
    pairs = term_pair_counts(final, "skills_required", terms.facet_table(SKILL), terms.terms(SKILL), REGEX)
    return pairs.select(
        F.col("term_a").alias("skill_a"), F.col("term_b").alias("skill_b"), "both_count"
    )


def skill_pairs_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return skill_pairs(final_rows(_postings(spark, tables_dir), terms), terms)


def _location_sql(column: str) -> str:
    return _POPULATIONS_SQL + f"""
SELECT {column}, avg(mean_salary) AS salary_mean, count(mean_salary) AS count
FROM final WHERE {column} IS NOT NULL
GROUP BY {column} ORDER BY count DESC
"""


def by_location(final: DataFrame, column: str) -> DataFrame:
    """Mean salary midpoint and number of known salaries per value of a
    location column, most known salaries first."""
    return (
        final.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.avg("mean_salary").alias("salary_mean"), F.count("mean_salary").alias("count"))
        .orderBy(F.desc("count"), column)
    )


BY_CITY_SQL = _location_sql("city")
BY_PROVINCE_SQL = _location_sql("province")
BY_REGION_SQL = _location_sql("region")


def by_city_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_location(final_rows(_postings(spark, tables_dir), terms), "city")


def by_province_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_location(final_rows(_postings(spark, tables_dir), terms), "province")


def by_region_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return by_location(final_rows(_postings(spark, tables_dir), terms), "region")


SALARY_BY_COMPANY_SQL = _POPULATIONS_SQL + """
SELECT company_name, count(*) AS posting_count, count(mean_salary) AS salary_count,
       avg(mean_salary) AS salary_mean, quantile_cont(mean_salary, 0.5) AS salary_median
FROM final WHERE company_name IS NOT NULL
GROUP BY company_name ORDER BY posting_count DESC
"""


def salary_by_company(final: DataFrame) -> DataFrame:
    """Postings and salary midpoint statistics per hiring company, most
    postings first."""
    return (
        final.filter(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            F.count("mean_salary").alias("salary_count"),
            F.avg("mean_salary").alias("salary_mean"),
            F.median("mean_salary").alias("salary_median"),
        )
        .orderBy(F.desc("posting_count"), "company_name")
    )


def salary_by_company_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return salary_by_company(final_rows(_postings(spark, tables_dir), terms))


LOW_PAY_SQL = _POPULATIONS_SQL + """
SELECT row_id AS index, * FROM final WHERE min_salary <= 18000
"""


def low_pay(final: DataFrame, threshold: float = LOW_PAY_THRESHOLD) -> DataFrame:
    """Final postings whose minimum monthly salary is at most ``threshold``,
    led by their original row label as ``index``."""
    return final.filter(F.col("min_salary") <= threshold).select(
        F.col("row_id").alias("index"), *final.columns
    )


def low_pay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return low_pay(final_rows(_postings(spark, tables_dir), terms))


PAY_SHARES_SQL = _POPULATIONS_SQL + """
, c AS (
    SELECT count(*) FILTER (WHERE min_salary <= 18000 AND job_title IS NOT NULL)::DOUBLE AS l,
           count(job_title)::DOUBLE AS t, count(mean_salary)::DOUBLE AS s
    FROM final)
SELECT l / nullif(t, 0) * 100 AS low_pay_pct, l / nullif(s, 0) * 100 AS low_pay_pct_of_disclosed,
       s / nullif(t, 0) * 100 AS disclosed_pct
FROM c
"""


def pay_shares(final: DataFrame, threshold: float = LOW_PAY_THRESHOLD) -> DataFrame:
    """Share of low-pay postings among titled postings and among postings
    with a salary midpoint, and the share of titled postings with a
    midpoint; one aggregate pass."""
    counts = final.agg(
        F.count_if((F.col("min_salary") <= threshold) & F.col("job_title").isNotNull())
        .cast("double")
        .alias("l"),
        F.count("job_title").cast("double").alias("t"),
        F.count("mean_salary").cast("double").alias("s"),
    )
    return counts.select(
        (safe_ratio("l", "t") * 100.0).alias("low_pay_pct"),
        (safe_ratio("l", "s") * 100.0).alias("low_pay_pct_of_disclosed"),
        (safe_ratio("s", "t") * 100.0).alias("disclosed_pct"),
    )


def pay_shares_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return pay_shares(final_rows(_postings(spark, tables_dir), terms))


def approx_salary_quantiles(final: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of salary midpoints per region, from a bounded
    sketch per group (rank error at most 1/accuracy of the group size)."""
    q = F.percentile_approx("mean_salary", [0.25, 0.5, 0.75], accuracy)
    return (
        final.filter(F.col("region").isNotNull() & F.col("mean_salary").isNotNull())
        .groupBy("region")
        .agg(F.count("mean_salary").alias("n_salaries"), q.alias("q"))
        .select(
            "region",
            "n_salaries",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_salary_quantiles_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _terms(spark, tables_dir)
    return approx_salary_quantiles(final_rows(_postings(spark, tables_dir), terms))


# ---------------------------------------------------------------- the whole analysis

def report_builders(postings: DataFrame, role_rows: DataFrame, terms: Vocabulary) -> dict:
    """Builders of every report of the salary analysis, by report name.

    ``postings`` is the loaded export, ``role_rows`` the role postings with
    their salary midpoint; the final population is derived from the roles.
    """
    final = final_population(role_rows, terms)
    return {
        "jobs_titles": lambda: titles(postings),
        "jobs_profile": lambda: profile(postings),
        "jobs_filter_counts": lambda: filter_counts(postings, terms),
        "jobs_summary": lambda: summary(role_rows),
        "jobs_salary_histogram": lambda: salary_histogram(role_rows),
        "jobs_salary_by_experience": lambda: salary_by_experience(role_rows),
        "jobs_experience_histogram": lambda: experience_histogram(role_rows),
        "jobs_by_specialization": lambda: by_specialization(final, terms),
        "jobs_by_qualification": lambda: by_qualification(final, terms),
        "jobs_by_skill": lambda: by_skill(final, terms),
        "jobs_by_city": lambda: by_location(final, "city"),
        "jobs_by_province": lambda: by_location(final, "province"),
        "jobs_by_region": lambda: by_location(final, "region"),
        "jobs_low_pay": lambda: low_pay(final),
        "jobs_pay_shares": lambda: pay_shares(final),
    }


def report_run(raw: DataFrame, terms: Vocabulary, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the whole salary analysis from the raw export and write every
    report to ``out_dir/<run id>/<report>``; returns (report, row_count) counted from
    the written tables.

    The export is loaded once into the run's folder ``_postings`` and the role
    postings are written once to ``_roles``, so the title filter runs once
    rather than once per report. To finish a stopped run, pass its ``run_id``;
    without one, a new run writes every table.
    """
    spark = raw.sparkSession
    base = run_folder(out_dir, run_id)
    postings_path, roles_path = f"{base}/_postings", f"{base}/_roles"
    if is_complete(spark, postings_path):
        postings = spark.read.parquet(postings_path)
    else:
        postings = load_postings(raw, postings_path)
    if is_complete(spark, roles_path):
        role_rows = spark.read.parquet(roles_path)
    else:
        role_rows = write_and_read(roles(postings, terms), roles_path)
    return write_reports(spark, report_builders(postings, role_rows, terms), base)


def report_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = spark.read.parquet(table_path(tables_dir, "job_postings"))
    return report_run(raw, _terms(spark, tables_dir), work_path(spark, "jobs", "reports"))


# ---------------------------------------------------------------- streaming listings

# Upsert key of the listings table and the order that decides the newest row.
LISTING_KEY = ["job_id"]
LISTING_ORDER = ["scraped_at", "row_id"]


def stream_listings(postings_stream: DataFrame, work_dir: str, checkpoint: str) -> DataFrame:
    """Maintain the listings table from scrape rows arriving as a stream.

    Each row upserts its listing by ``job_id``; the newest scrape wins, ties
    going to the larger row label. NaN becomes NULL on the way in. Spark's
    state store holds one row per listing; the returned table is read from
    the logged upserts and equals :func:`latest_postings` over all rows.
    """
    spark = postings_stream.sparkSession
    rows = nan_as_null(postings_stream)
    log = BatchLog(spark, f"{work_dir}/listings")
    keep_per_key_stream(rows, LISTING_KEY, LISTING_ORDER, log, checkpoint)
    return read_kept(log, rows.schema, LISTING_KEY, LISTING_ORDER)


def stream_listings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = table_path(tables_dir, "job_postings")
    base = input_work_path(spark, ["streams", "listings"], path)
    return stream_listings(file_stream(spark, path), f"{base}/tables", f"{base}/checkpoint")
