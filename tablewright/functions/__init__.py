"""Column expressions used by the operators and analyses."""

from tablewright.functions.numeric import (
    nan_to_null,
    percentage,
    round_half_away,
    safe_ratio,
    text_to_double,
)
from tablewright.functions.text import (
    fold_case,
    is_blank,
    is_not_blank,
    part_from_right,
    recode_values,
    recode_yes_no,
    split_at_first_comma,
)

__all__ = [
    "fold_case",
    "is_blank",
    "is_not_blank",
    "nan_to_null",
    "part_from_right",
    "percentage",
    "recode_values",
    "recode_yes_no",
    "round_half_away",
    "safe_ratio",
    "split_at_first_comma",
    "text_to_double",
]
