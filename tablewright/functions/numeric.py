"""Numeric expressions: rounding, percentages and text-to-number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: ColumnOrName, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled by ``10**places`` and rounded the way C's ``round``
    does (fraction of at least one half goes up in magnitude), then scaled
    back. This matches SQL engines that round doubles by scaling, rather than
    Spark's ``round``, which works on the decimal text of the double.
    """
    scale = float(10**places)
    scaled = _col(c) * F.lit(scale)
    magnitude = F.abs(scaled)
    whole = F.floor(magnitude).cast("double")
    rounded = whole + F.when(magnitude - whole >= 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.signum(scaled) * rounded / F.lit(scale)


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator, NULL when either is NULL or the denominator is 0."""
    d = _col(denominator)
    return F.when(d != 0, _col(numerator) / d)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """numerator / denominator * 100, NULL when undefined."""
    return safe_ratio(numerator, denominator) * F.lit(100.0)


# A decimal or scientific-notation number with an optional sign, nothing else.
# It ends where no character follows; "$" would allow a line break there.
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?(?!(?s:.))"


def text_to_double(c: ColumnOrName) -> Column:
    """Parse number text the way a lenient SQL cast to float does.

    Spaces around the text are removed; empty text becomes 0; a decimal or
    scientific-notation number gives its value; anything else (``NaN``,
    ``n/a``, words) gives NULL instead of failing the job.
    """
    t = F.trim(_col(c))
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike(NUMBER_TEXT_PATTERN), t.try_cast("double"))
    )


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
