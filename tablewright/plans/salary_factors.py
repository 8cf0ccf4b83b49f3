"""What each term, region and year of experience adds to a salary by itself.

A ridge regression of the logarithm of the salary midpoint on all factors at
once. Its solution follows from sums of products over pairs of factors, which
Spark adds up in one pass; only these sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.least_squares import ridge
from tablewright.operators.vocabulary import REGEX, Vocabulary, load_vocabulary, matched_terms
from tablewright.plans.jobs import QUALIFICATION, SKILL, SPECIALIZATION, TERMS, final_rows
from tablewright.sources.tables import read_postings, read_table

_INTERCEPT = ("", "intercept")
_RESPONSE = ("", "log_salary")
_REGION = "region"
_EXPERIENCE = ("experience", "years")


def _value(facet: str, term: Column, x: Column) -> Column:
    return F.struct(F.lit(facet).alias("facet"), term.alias("term"), x.cast("double").alias("x"))


def factor_products(final: DataFrame, terms: Vocabulary) -> DataFrame:
    """(a, b, n, total) for pairs of columns of the regression: postings where
    neither is 0, and the sum of their products. A column is (facet, term)."""
    used = final.filter(
        (F.col("mean_salary") > 0) & (F.col("mean_salary") < float("inf")) & F.col("experience_required").isNotNull()
    )
    one = F.lit(1)
    matched = lambda facet, text, mode: F.transform(
        matched_terms(F.col(text), terms.terms(facet), mode), lambda term: _value(facet, term, one)
    )
    single = F.array(
        _value(_INTERCEPT[0], F.lit(_INTERCEPT[1]), one),
        _value(_RESPONSE[0], F.lit(_RESPONSE[1]), F.log("mean_salary")),
        _value(_EXPERIENCE[0], F.lit(_EXPERIENCE[1]), F.col("experience_required")),
        _value(_REGION, F.col("region"), F.col("region").isNotNull().cast("int")),
    )
    columns = F.concat(
        single,
        matched(SPECIALIZATION, "job_specializations", None),
        matched(QUALIFICATION, "qualification", None),
        matched(SKILL, "skills_required", REGEX),
    )
    rows = used.select(F.array_sort(F.filter(columns, lambda c: c["x"] != 0)).alias("columns"))
    pairs = rows.select(F.posexplode("columns").alias("at", "a"), "columns").select(
        "a", F.explode(F.slice("columns", F.col("at") + 1, F.size("columns"))).alias("b")
    )
    name = lambda c: F.struct(f"{c}.facet", f"{c}.term")
    return pairs.groupBy(name("a").alias("a"), name("b").alias("b")).agg(
        F.count(one).alias("n"), F.sum(F.col("a.x") * F.col("b.x")).alias("total")
    )


def salary_factors(final: DataFrame, terms: Vocabulary, penalty: float = 1.0) -> DataFrame:
    """(facet, term, posting_count, salary_effect_pct) for every specialization,
    qualification and skill of the vocabulary, every region, and a year of
    experience: by how many percent it raises the salary, the others being equal.

    Postings without experience or a positive salary midpoint are left out. A
    factor without postings has no effect. ``penalty`` draws effects towards 0,
    which settles terms that always occur together.
    """
    found = {(tuple(r["a"]), tuple(r["b"])): r for r in factor_products(final, terms).collect()}
    listed = [(facet, t.term) for facet in (SPECIALIZATION, QUALIFICATION, SKILL) for t in terms.terms(facet)]
    regions = sorted({name for pair in found for name in pair if name[0] == _REGION})
    factors = [*listed, *regions, _EXPERIENCE]
    effects = ridge({pair: r["total"] for pair, r in found.items()}, factors, _INTERCEPT, _RESPONSE, penalty)
    rows = [
        (*name, found[name, name]["n"] if (name, name) in found else 0, 100 * math.expm1(effects[name]))
        for name in factors
    ]
    return final.sparkSession.createDataFrame(
        rows, "facet string, term string, posting_count bigint, salary_effect_pct double"
    )


def salary_factors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = load_vocabulary(read_table(spark, tables_dir, TERMS))
    return salary_factors(final_rows(read_postings(spark, tables_dir), terms), terms)
