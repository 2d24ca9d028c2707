"""Cleaning of scraped text cells into keys, numbers and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space when stripping keys: ASCII controls
# tab to carriage return, the file/group/record/unit separators, NEL and
# every Unicode space separator (no-break spaces included).
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
# A plain decimal number with optional sign and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS_PATTERN = r"^[0-9]+([.][0-9]*)?$"
# An integer with optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Month/day/four-digit-year dates, with or without leading zeros.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Text removed from section titles before reading the week number.
WEEK_WORD = "Week"
# Metric name fragments that mark made/attempted ratio columns on scoring pages.
RATIO_MARKERS = ("FG", "PAT", "XP", "XPT")
# Metric name fragment of header levels that carry no name.
UNNAMED_MARKER = "Unnamed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_key(c) -> Column:
    """Remove leading and trailing white space of any Unicode kind; inner
    white space and case are kept."""
    pattern = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
    return F.regexp_replace(_col(c).cast("string"), pattern, "")


def _number(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def to_number(c) -> Column:
    """Number of a statistics cell: thousands commas removed, then a decimal
    number with optional sign; anything else is null."""
    text = _col(c)
    # Most cells hold digits only and need no cleaning.
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast("double")).otherwise(
        _number(strip_key(F.regexp_replace(text, ",", ""))))


def parse_week(c) -> Column:
    """Week of a section title: every 'Week' removed, stripped, read as an
    integer, else 0."""
    text = strip_key(F.replace(_col(c), F.lit(WEEK_WORD), F.lit("")))
    value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
    return F.coalesce(value, F.lit(0))


def parse_ratio(c) -> Column:
    """Made/attempted cell as a number.

    Exactly one '/' with numbers on both sides gives their quotient (0.0 for
    a zero denominator); any other text with '/' gives 0.0; a plain number
    passes; other text gives 0.0; a missing cell (null or blank) stays null.
    """
    text = strip_key(_col(c))
    parts = F.split(text, "/", -1)
    num = _number(strip_key(F.get(parts, 0)))
    den = _number(strip_key(F.get(parts, 1)))
    ratio = F.when((F.size(parts) == 2) & num.isNotNull() & den.isNotNull(),
                   F.coalesce(F.try_divide(num, F.when(den != 0, den)), F.lit(0.0)))
    return (F.when(_col(c).isNull() | (text == ""), F.lit(None).cast("double"))
            .when(F.contains(text, F.lit("/")), F.coalesce(ratio, F.lit(0.0)))
            .otherwise(F.coalesce(_number(text), F.lit(0.0))))


def parse_marked_int(c) -> Column:
    """Longest-return cell: every 't' or 'T' removed, read as a number,
    truncated toward zero; failure or a missing cell gives 0."""
    text = strip_key(F.translate(_col(c), "tT", ""))
    return F.coalesce(_number(text).try_cast("long"), F.lit(0).cast("long"))


def parse_date(c) -> Column:
    """Month/day/four-digit-year text as a date; impossible dates and other
    text give null."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "M/d/yyyy"))


def flatten_header(path) -> Column:
    """Name of a column from its header levels: levels that are empty or
    contain 'Unnamed' are skipped, the rest joined by one space, stripped."""
    kept = F.filter(_col(path), lambda x: (x != "") & ~F.contains(x, F.lit(UNNAMED_MARKER)))
    return strip_key(F.array_join(kept, " "))


def is_ratio_metric(category, metric) -> Column:
    """Scoring columns holding made/attempted ratios."""
    upper = F.upper(_col(metric))
    marked = None
    for marker in RATIO_MARKERS:
        hit = F.contains(upper, F.lit(marker))
        marked = hit if marked is None else (marked | hit)
    return (_col(category) == "scoring") & marked


def is_marked_int_metric(category, metric) -> Column:
    """Longest-return columns of the two return categories."""
    return _col(category).isin("kickoff-returns", "punt-returns") & _col(metric).endswith("Lg")


def clean_stat_value(category, metric, raw) -> Column:
    """Number of a statistics cell by the rule of its column."""
    return (F.when(is_ratio_metric(category, metric), parse_ratio(raw))
            .when(is_marked_int_metric(category, metric), parse_marked_int(raw).cast("double"))
            .otherwise(to_number(raw)))
