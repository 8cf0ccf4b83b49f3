"""Matching text against a vocabulary of terms.

A vocabulary is a small table of terms (facet, term, match_mode, position).
Its terms are turned into Spark expressions with the terms as literals, so a
text column is matched against every term in one pass, inside generated
code, with each regular expression compiled once per task. Only the
vocabulary itself is read on the driver.

Per-term results (counts, means, pairs) are computed by exploding each row's
matched terms and aggregating with map-side combining; the
vocabulary table is then joined back so that terms without matches are
listed too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import regex_flags_ignore_case

LITERAL = "literal"
REGEX = "regex"
#: Most terms that are turned into expressions.
MAX_TERMS = 10_000
# Terms per array expression; several arrays hold a larger vocabulary.
TERMS_PER_BLOCK = 100


@dataclass(frozen=True)
class Term:
    term: str
    position: int
    mode: str


def facet_table(terms: DataFrame, facet: str) -> DataFrame:
    """The terms of one facet, one row per distinct term with its smallest
    position: (term, position, match_mode)."""
    return (
        terms.filter(F.col("facet") == facet)
        .groupBy("term")
        .agg(
            F.min("position").alias("position"),
            F.first("match_mode", ignorenulls=True).alias("match_mode"),
        )
    )


@dataclass
class Vocabulary:
    """A vocabulary table and its terms per facet, read in one pass."""

    table: DataFrame
    facets: dict[str, list[Term]]

    def terms(self, facet: str) -> list[Term]:
        return self.facets.get(facet, [])

    def facet_table(self, facet: str) -> DataFrame:
        return facet_table(self.table, facet)


def load_vocabulary(terms: DataFrame) -> Vocabulary:
    """Read all facets of a vocabulary table with one job. Every term becomes part
    of an expression, so a table of over ``MAX_TERMS`` terms is an error."""
    distinct = terms.groupBy("facet", "term").agg(
        F.min("position").alias("position"),
        F.first("match_mode", ignorenulls=True).alias("match_mode"),
    )
    rows = distinct.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the vocabulary has more than {MAX_TERMS} terms")
    facets: dict[str, list[Term]] = {}
    for r in sorted(rows, key=lambda r: (r["facet"], r["position"], r["term"])):
        facets.setdefault(r["facet"], []).append(
            Term(r["term"], int(r["position"]), r["match_mode"] or LITERAL)
        )
    return Vocabulary(terms, facets)


def term_matches(text: Column, term: Term, mode: str | None = None) -> Column:
    """True when ``text`` contains the term, ignoring case: as literal text
    or as a regular expression. NULL text gives NULL."""
    mode = mode or term.mode
    if mode == REGEX:
        return text.rlike(regex_flags_ignore_case(term.term))
    return F.lower(text).contains(term.term.lower())


def any_term_matches(text: Column, terms: list[Term], mode: str | None = None) -> Column:
    """True when ``text`` contains any term; NULL text or no terms gives False.

    Regular-expression terms are combined into one alternation.
    """
    if not terms:
        return F.lit(False)
    mode_of = {t.term: (mode or t.mode) for t in terms}
    regexes = [t.term for t in terms if mode_of[t.term] == REGEX]
    literals = [t for t in terms if mode_of[t.term] != REGEX]
    tests = []
    if regexes:
        alternation = "|".join(f"(?:{p})" for p in regexes)
        tests.append(text.rlike(regex_flags_ignore_case(alternation)))
    tests.extend(term_matches(text, t, LITERAL) for t in literals)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def matched_terms(text: Column, terms: list[Term], mode: str | None = None) -> Column:
    """Array of the terms that ``text`` contains (empty for NULL text), in the
    order of ``terms``."""
    if not terms:
        return F.array().cast("array<string>")
    hits = [F.when(term_matches(text, t, mode), F.lit(t.term)) for t in terms]
    blocks = [F.array(*hits[k : k + TERMS_PER_BLOCK]) for k in range(0, len(hits), TERMS_PER_BLOCK)]
    return F.filter(F.concat(*blocks), lambda term: term.isNotNull())


def term_stats(
    rows: DataFrame,
    text: str,
    value: str,
    vocabulary: DataFrame,
    terms: list[Term],
    label: str,
    mode: str | None = None,
    mean_name: str | None = None,
) -> DataFrame:
    """Per term: number of rows whose ``text`` contains it (a row counts once
    per term it contains) and mean of the rows' non-NULL ``value``.

    Every vocabulary term appears, with count 0 and a NULL mean when nothing
    matches. Columns: label, count, and the mean (named ``mean_name``,
    by default ``mean_<value>``).
    """
    mean_name = mean_name or f"mean_{value}"
    hits = rows.select(
        F.explode(matched_terms(F.col(text), terms, mode)).alias("__term"), F.col(value)
    )
    stats = hits.groupBy("__term").agg(
        F.count(F.lit(1)).alias("count"), F.avg(value).alias("__mean")
    )
    joined = vocabulary.join(stats, vocabulary["term"] == stats["__term"], "left")
    return joined.select(
        F.col("term").alias(label),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        F.col("__mean").alias(mean_name),
    )


def term_pair_counts(
    rows: DataFrame,
    text: str,
    vocabulary: DataFrame,
    terms: list[Term],
    mode: str | None = None,
) -> DataFrame:
    """For every unordered pair of distinct terms, the number of rows whose
    text contains both. Pairs are formed within each row's matched terms, and
    every pair of the vocabulary is listed, with 0 when no row has both.
    Columns: term_a, term_b (term_a comes first by position, then by text),
    both_count.
    """
    matched = rows.select(matched_terms(F.col(text), terms, mode).alias("__matched"))
    found = F.col("__matched")
    pairs = matched.select(
        F.explode(
            F.flatten(
                F.transform(
                    found,
                    lambda a, i: F.transform(
                        F.slice(found, i + 2, F.size(found)),
                        lambda b: F.struct(a.alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    )
    counts = pairs.groupBy(F.col("pair.a").alias("term_a"), F.col("pair.b").alias("term_b")).agg(
        F.count(F.lit(1)).alias("both_count")
    )
    first = vocabulary.select(F.col("term").alias("term_a"), F.col("position").alias("__a"))
    second = vocabulary.select(F.col("term").alias("term_b"), F.col("position").alias("__b"))
    ordered = F.struct("__a", "term_a") < F.struct(F.col("__b").alias("__a"), F.col("term_b").alias("term_a"))
    return (
        first.join(second, ordered)
        .join(counts, ["term_a", "term_b"], "left")
        .select("term_a", "term_b", F.coalesce("both_count", F.lit(0)).cast("bigint").alias("both_count"))
    )
