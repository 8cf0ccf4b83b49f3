"""Text expressions: blank tests, case-insensitive matching, recoding and
address splitting. Every function maps Columns to a Column and stays inside
Spark's generated code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, the empty string and strings of spaces only."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def is_not_blank(c: ColumnOrName) -> Column:
    """True for text with at least one character other than a space.

    The plain ``c != ''`` test comes first so that the Parquet reader can skip
    data with it; the trimmed test then removes strings of spaces.
    """
    c = _col(c)
    return c.isNotNull() & (c != "") & (F.trim(c) != "")


def fold_case(c: ColumnOrName) -> Column:
    """Text folded for comparing it without regard to case, one letter becoming
    several where Unicode says so (ß gives ss).

    The folded text is in upper case, which does that; going through lower case
    first unites letters with two capitals. The dotless i is set aside, as it
    would become a plain one.
    """
    return F.upper(F.translate(F.lower(_col(c)), "\u0131", "\ue000"))


def regex_flags_ignore_case(pattern: str) -> str:
    """A Java regular expression that ignores case, Unicode letters included."""
    return "(?iu)" + pattern


def recode_values(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Replace listed values and pass everything else through unchanged.

    Keys are compared after removing trailing spaces and ignoring case, the
    way a case-insensitive SQL ``=`` compares text. Leading spaces count.
    """
    c = _col(c)
    probe = F.lower(F.rtrim(c))
    out = None
    for key, value in mapping.items():
        cond = probe == key.rstrip(" ").lower()
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return c if out is None else out.otherwise(c)


# Sold-as-vacant short codes and the words they stand for.
YES_NO_CODES = {"y": "Yes", "n": "No"}


def recode_yes_no(c: ColumnOrName) -> Column:
    """Write Y as Yes and N as No; everything else stays as it is."""
    return recode_values(c, YES_NO_CODES)


def split_at_first_comma(c: ColumnOrName) -> tuple[Column, Column]:
    """Street and city from ``'STREET, CITY'``.

    Street is the text before the first comma, trimmed. City starts two
    characters after the comma, trimmed, so the character right after the
    comma is always skipped (``'1 A ST,TOWN'`` gives ``'OWN'``). Without a
    comma the street is the whole text trimmed and the city is NULL.
    """
    c = _col(c)
    pos = F.instr(c, ",")
    street = F.when(pos > 0, F.trim(c.substr(F.lit(1), pos - 1))).otherwise(F.trim(c))
    city = F.when(pos > 0, F.trim(c.substr(pos + 2, F.length(c) + 1)))
    return street, city


def part_from_right(c: ColumnOrName, n: int, max_parts: int = 4) -> Column:
    """The n-th part counted from the right after turning commas into dots
    and splitting at dots.

    More than ``max_parts`` parts gives NULL, as does a missing or empty part;
    other parts are trimmed of spaces.
    """
    parts = F.split(F.replace(_col(c), F.lit(","), F.lit(".")), r"\.", -1)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when((F.size(parts) <= max_parts) & (F.length(part) > 0), F.trim(part))
