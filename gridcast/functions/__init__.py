"""Column expressions: cleaning of scraped cells and scoring helpers.

All are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from gridcast.functions.cleaning import (
    NUMBER_PATTERN,
    WHITESPACE_CLASS,
    flatten_header,
    parse_date,
    parse_marked_int,
    parse_ratio,
    parse_week,
    strip_key,
    to_number,
)
from gridcast.functions.scoring import (
    argmax,
    bounded_log,
    home_win_label,
    outcome_class,
    score_to_probability,
    threshold,
)

__all__ = [
    "NUMBER_PATTERN", "WHITESPACE_CLASS", "flatten_header", "parse_date",
    "parse_marked_int", "parse_ratio", "parse_week", "strip_key", "to_number",
    "argmax", "bounded_log", "home_win_label", "outcome_class",
    "score_to_probability", "threshold",
]
