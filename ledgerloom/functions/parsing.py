"""Strict parsers for dates, timestamps and numbers. Input in any other format becomes null.

Spark's casts are too lenient for raw data feeds: they accept ``2024`` as a date and ``3d`` or ``NaN``
as a number. Each parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex fragments for an ISO 8601 date-time in extended format, followed by the full date-time and number patterns.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_SECONDS = r":[0-5]\d"
_FRACTION = r"(\.\d+)?"
_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
# Matches any calendar date or date-time, including basic format, hour-only precision and a decimal comma.
_ISO_8601_PATTERN = (
    r"(?!0000)(\d{4})(-?)(\d\d)\2(\d\d)"
    rf"(?:[T ]([01]\d|2[0-3])(?::?([0-5]\d)(?::?([0-5]\d)(?:[.,](\d+))?)?)?{_OFFSET}?)?"
)
_NUMBER_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def plain_date(text: str) -> Column:
    """Parse a valid date in the exact format ``YYYY-MM-DD``."""
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, _DATE)} THEN try_cast({text} AS date) END"
    )


def plain_timestamp(text: str) -> Column:
    """Parse a valid UTC timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``."""
    pattern = f"{_DATE} {_HOUR_MINUTE}{_SECONDS}"
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, pattern)} THEN try_cast({text} || 'Z' AS timestamp) END"
    )


def iso_timestamp(text: str) -> Column:
    """Parse an ISO 8601 calendar date or date-time. The offset defaults to UTC and the time to midnight."""
    return F.expr(iso_timestamp_sql(text))


def iso_timestamp_sql(text: str) -> str:
    """Return ``iso_timestamp`` as a SQL string. Common formats are cast directly; the rest are normalized first."""

    def extract_group(group: int, default: str = "00") -> str:
        return rf"regexp_replace(regexp_extract({text}, r'\A{_ISO_8601_PATTERN}\z', {group}), '^$', '{default}')"

    datetime_pattern = f"{_DATE}[T ]{_HOUR_MINUTE}{_SECONDS}{_FRACTION}"
    format_args = ", ".join(
        [*map(extract_group, (1, 3, 4, 5, 6, 7, 8)), extract_group(9, "Z")]
    )
    return f"""try_cast(CASE
        WHEN {_full_match_sql(text, datetime_pattern + _OFFSET)} THEN {text}
        WHEN {_full_match_sql(text, datetime_pattern)} THEN {text} || 'Z'
        WHEN {_full_match_sql(text, _DATE)} THEN {text} || 'T00:00:00Z'
        WHEN {_full_match_sql(text, _ISO_8601_PATTERN)} THEN format_string('%s-%s-%sT%s:%s:%s.%s%s', {format_args})
    END AS timestamp)"""


def decimal_number(text: str) -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    number = f"try_cast({text} AS double)"
    return F.expr(
        f"CASE WHEN {_full_match_sql(text, f' *{_NUMBER_PATTERN} *')} AND abs({number}) < double('inf') THEN {number} END"
    )


def from_epoch_seconds(seconds: str) -> Column:
    """Convert integer epoch seconds to a timestamp, or null on overflow."""
    return F.expr(f"timestamp_micros(try_multiply({seconds}, 1000000L))")


def from_epoch_millis(milliseconds: str) -> Column:
    """Convert integer epoch milliseconds to a timestamp, or null on overflow."""
    return F.expr(f"timestamp_micros(try_multiply({milliseconds}, 1000L))")
