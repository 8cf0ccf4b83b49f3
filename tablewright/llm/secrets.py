"""Secrets in documents, found with SQL functions only.

Three patterns find credentials that announce themselves: a value assigned to
a secret's name, an access key with its prefix, and a long lower-case hex
string. Further strings are found by how random they look. A string's encoding
is inferred from its characters; then

* if it mixes letter cases, digits or signs, its likelihood as ordinary text is
  held against that as random characters of its encoding. Text uses its letters
  unevenly and seldom changes between cases, digits and signs;
* if it has letters of one case only, the likelihood as text follows how often
  text uses each letter and how it alternates between vowels and consonants;
* if it has digits only, a chi-squared statistic against a uniform alphabet is
  compared with what ordinary numbers of that length would give;
* the same statistic rules out strings that repeat few characters, and a runs test
  and a lag-one serial correlation rule out ordered strings such as alphabets and
  counters, which use their characters evenly but not freely.

All long strings of a document are tested together: the Benjamini-Hochberg
procedure, with p-values weighted by length, bounds the share of false finds. Long
strings, in which chance hardly looks like order, get the larger weights.

Everything runs inside one projection: rows are neither moved nor grouped.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_STRING = r"[A-Za-z0-9+/_-]{20,}"
_PATTERNS = (_ASSIGN, _ACCESS, _HEX, _STRING)
_VALUE_LENGTH = 6

#: Encoding by name: the strings it covers, its alphabet, and the chance that
#: two characters of ordinary text or numbers written in it are equal.
ENCODINGS = (
    ("digits", r"^[0-9]+$", "0123456789", 0.15),
    ("hex", r"^[0-9a-fA-F]+$", "0123456789abcdef", 0.11),
    ("lower", r"^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", 0.07),
    ("base32", r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567", 0.07),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", "abcdefghijklmnopqrstuvwxyz0123456789", 0.06),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.055),
)

_SIGNS = "+/-_"
_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + _SIGNS
#: Per cent of a to z among the letters of ordinary text.
_LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.07)
#: Per cent of lower case, upper case, digits and signs after each of these, and
#: at the start, in words, names, numbers and paths.
_NEXT = (86, 4, 2, 8, 45, 45, 3, 7, 3, 2, 75, 20, 55, 17, 18, 10, 55, 20, 15, 10)

_VOWELS = "aeiou"
#: Per cent of vowels and consonants after each of these in ordinary text.
_ALTERNATION = (15.0, 85.0, 52.5, 47.5)

_ONE_CASE = r"^([0-9a-fA-F]+|[0-9A-Z]+)$"

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(text: Column, found: Column, pattern: str, kind: int) -> Column:
    """Spans of the matches ``found``, from the lengths of the text between
    them. The text is split again only where something was found."""
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        span = F.struct(
            begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["value"].alias("value")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(F.array().cast(_SPANS))


def _normal_cdf(z: Column) -> Column:
    """Logistic approximation, within 0.0002 of the normal distribution."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, v: total + v)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, also where it is used for
    every element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def _text_log_likelihood(value: Column) -> Column:
    """Logarithm of the chance that ordinary text has these characters."""
    share = [p / sum(_LETTERS) for p in _LETTERS]
    own = F.array(*[F.lit(math.log(p)) for p in [*share, *share, *[0.1] * 10, *[0.25] * 4]])
    kinds = F.array(*[F.lit(k) for k, n in enumerate((26, 26, 10, len(_SIGNS))) for _ in range(n)])
    change = F.array(*[F.lit(math.log(p / 100)) for p in _NEXT])
    at = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_CHARACTERS), c) - 1)
    start = F.struct(F.lit(4).alias("kind"), F.lit(0.0).alias("sum"))

    def step(done: Column, a: Column) -> Column:
        kind = F.get(kinds, a)
        chance = F.get(own, a) + F.get(change, done["kind"] * 4 + kind)
        return F.struct(kind.alias("kind"), (done["sum"] + chance).alias("sum"))

    return F.aggregate(at, start, step, lambda done: done["sum"])


def _letters_log_likelihood(value: Column) -> Column:
    """The same for a string of lower-case letters."""
    share = [p / sum(_LETTERS) for p in _LETTERS]
    vowels = sum(p for c, p in zip(_CHARACTERS, share) if c in _VOWELS)
    own = F.array(*[F.lit(math.log(p)) for p in share])
    alternation = [p / 100 / whole for p, whole in zip(_ALTERNATION, (vowels, 1 - vowels) * 2)]
    change = F.array(*[F.lit(math.log(p)) for p in (*alternation, 1.0, 1.0)])
    at = F.transform(
        F.split(value, ""),
        lambda c: F.struct(
            (F.instr(F.lit(_CHARACTERS), c) - 1).alias("letter"),
            F.when(F.instr(F.lit(_VOWELS), c) > 0, 0).otherwise(1).alias("kind"),
        ),
    )
    start = F.struct(F.lit(2).alias("kind"), F.lit(0.0).alias("sum"))

    def step(done: Column, a: Column) -> Column:
        chance = F.get(own, a["letter"]) + F.get(change, done["kind"] * 2 + a["kind"])
        return F.struct(a["kind"].alias("kind"), (done["sum"] + chance).alias("sum"))

    return F.aggregate(at, start, step, lambda done: done["sum"])


def _measured(span: Column) -> Column:
    """Add the string's alphabet positions, alphabet size, text's chance of equal
    characters and the logarithm of its likelihood as text over that as random."""
    value = span["value"]

    def of_encoding(pick) -> Column:
        *rules, last = ENCODINGS
        chosen = F.when(value.rlike(rules[0][1]), pick(rules[0]))
        for rule in rules[1:]:
            chosen = chosen.when(value.rlike(rule[1]), pick(rule))
        return chosen.otherwise(pick(last))

    plain = F.when(value.rlike(_ONE_CASE), F.lower(value)).otherwise(F.translate(value, "-_", "+/"))
    alphabet = of_encoding(lambda e: F.lit(e[2]))
    length = F.length(value)
    as_text = F.when(
        value.rlike(r"^([a-z]+|[A-Z]+)$"), _letters_log_likelihood(F.lower(value)) + length * math.log(26)
    ).otherwise(_text_log_likelihood(value) + length * of_encoding(lambda e: F.lit(math.log(len(e[2])))))
    return F.struct(
        span.alias("span"),
        F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c).cast("double")).alias("at"),
        of_encoding(lambda e: F.lit(float(len(e[2])))).alias("letters"),
        of_encoding(lambda e: F.lit(e[3])).alias("repeat"),
        as_text.alias("as_text"),
        value.rlike(r"^[0-9]+$").alias("digits"),
    )


def _tested(m: Column) -> Column:
    """The p-value of the string under ordinary text, 1 if it is ordered."""
    at, letters = m["at"], m["letters"]
    n = F.size(at).cast("double")
    counts = F.transform(F.array_distinct(at), lambda a: F.size(F.filter(at, lambda b: a == b)).cast("double"))
    chi = letters / n * _sum(F.transform(counts, lambda c: c * c)) - n
    excess = (n - 1) * (letters * m["repeat"] - 1)
    uneven = _normal_cdf((chi - (letters - 1 + excess)) / F.sqrt(2 * (letters - 1 + 2 * excess)))
    # Text reaches a likelihood ratio of x with a chance of at most 1 / x.
    varied = chi < letters - 1 + 5 * F.sqrt(2 * (letters - 1))
    unlike_text = F.when(m["digits"], uneven).when(varied, F.exp(F.least(m["as_text"], F.lit(0.0)))).otherwise(1.0)

    high = F.transform(at, lambda a: F.when(2 * a > letters, 1.0).otherwise(0.0))
    n_high = _sum(high)
    n_low = n - n_high
    changes = _sum(F.zip_with(F.slice(high, 2, F.size(high)), high, lambda b, a: F.when(b != a, 1.0).otherwise(0.0)))
    expected = 2 * n_high * n_low / n
    runs = F.when(expected > 1, F.abs(changes - expected) / F.sqrt(expected * (expected - 1) / (n - 1))).otherwise(99.0)

    def correlation(off: Column) -> Column:
        """Of neighbours, given how far each position is off the mean."""
        spread = _sum(F.transform(off, lambda a: a * a))
        together = _sum(F.zip_with(off, F.slice(off, 2, F.size(off)), lambda a, b: F.coalesce(a * b, F.lit(0.0))))
        return F.when(spread > 0, F.abs(together / spread) * F.sqrt(n)).otherwise(99.0)

    serial = _with(_with(_sum(at) / n, lambda mean: F.transform(at, lambda a: a - mean)), correlation)
    p = F.when((runs < 3.3) & (serial < 3.3), unlike_text).otherwise(1.0)
    return F.struct(p.alias("p"), n.alias("n"), m["span"].alias("span"))


def _discovered(tests: Column, false_share: float) -> Column:
    """Spans that pass the length-weighted Benjamini-Hochberg procedure."""
    count = F.size(tests)
    weighted = _with(
        _sum(F.transform(tests, lambda t: t["n"])) / count,
        lambda mean: F.transform(tests, lambda t: F.struct((t["p"] * mean / t["n"]).alias("p"), t["span"].alias("span"))),
    )

    def passed(ranked: Column) -> Column:
        bound = F.array_max(
            F.transform(ranked, lambda t, i: F.when(t["p"] <= false_share * (i + 1) / count, t["p"]).otherwise(-1.0))
        )
        return _with(bound, lambda b: F.transform(F.filter(ranked, lambda t: t["p"] <= b), lambda t: t["span"]))

    return _with(F.array_sort(weighted), passed)


def _with_spans(docs: DataFrame, kept: list[Column], text_col: str, false_share: float) -> DataFrame:
    """(row, text, spans), ``row`` holding the kept columns, whose names can't
    clash there with those used here."""
    rows = docs.select(F.struct(*kept).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = rows.select(
        "*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in zip(KINDS, _PATTERNS)]
    )
    located = found.select(
        "row",
        "text",
        *[_located(F.col("text"), F.col(k), p, i).alias(k) for i, (k, p) in enumerate(zip(KINDS, _PATTERNS))],
    )
    long_enough = lambda s: F.length(F.regexp_extract(s["value"], _ASSIGN, 2)) >= _VALUE_LENGTH
    base = located.select(
        "row", "text", F.concat(F.filter("assign", long_enough), "access", "hex").alias("base"), "random"
    )
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    measured = base.select("row", "text", "base", F.transform(F.filter("random", apart), _measured).alias("measured"))
    tests = measured.select("row", "text", "base", F.transform("measured", _tested).alias("tests"))
    spans = F.when(F.size("tests") > 0, F.concat("base", _discovered(F.col("tests"), false_share)))
    return tests.select("row", "text", F.array_sort(F.coalesce(spans, F.col("base"))).alias("spans"))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_share: float = 0.001
) -> DataFrame:
    """(id, spans) for every document.

    ``spans`` is an array of (start, kind, end, value), ordered by start and
    then kind; ``kind`` is a position in ``KINDS`` and offsets are code points,
    the end exclusive. Matches of one kind don't overlap. A random-looking
    string is added only where no pattern has matched. A null or empty text has
    no spans. Repeated rows stay.
    """
    return _with_spans(docs, [F.col(id_col)], text_col, false_share).select(f"row.{id_col}", "spans")


def redact(
    docs: DataFrame, text_col: str = "text", mask: str = "[secret]", false_share: float = 0.001
) -> DataFrame:
    """The documents with every found secret replaced by ``mask``. All columns
    and rows stay; a text without secrets, or null, stays as it is."""
    found = _with_spans(docs, [F.col(c) for c in docs.columns], text_col, false_share)

    def step(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(
            span["start"] >= done["at"],
            F.struct(span["end"].alias("at"), F.concat(done["out"], gap, F.lit(mask)).alias("out")),
        ).otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["out"].alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text")))
    clean = F.when(F.size("spans") > 0, F.aggregate("spans", start, step, rest)).otherwise(F.col(f"row.{text_col}"))
    return found.select(*[clean.alias(c) if c == text_col else F.col(f"row.{c}") for c in docs.columns])
