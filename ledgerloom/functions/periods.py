"""UTC calendar periods: hours, days, weeks (starting Monday), months, quarters and years.

Periods are numbered consecutively, with period 0 containing 1970-01-01. This makes advancing to the
next period and gap filling simple integer arithmetic at every frequency.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

Instant = str | date | datetime

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_SECONDS_PER_DAY = 86_400
# (length, offset) in seconds. The offset is how long before the epoch (a Thursday) period 0 starts.
_FIXED_LENGTH_PERIODS = {
    "h": (3_600, 0),
    "d": (_SECONDS_PER_DAY, 0),
    "w": (7 * _SECONDS_PER_DAY, 3 * _SECONDS_PER_DAY),
}
_MONTHS_PER_PERIOD = {"m": 1, "q": 3, "y": 12}
_DATETIME_PATTERN = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", re.ASCII)


def _day_sql(timestamp: str) -> str:
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


class Frequency(Enum):
    """A calendar frequency, identified by a single-letter code."""

    HOUR = "h"
    DAY = "d"
    WEEK = "w"
    MONTH = "m"
    QUARTER = "q"
    YEAR = "y"

    @classmethod
    def parse(cls, code: str) -> "Frequency":
        """Parse a case-insensitive frequency code; ``m`` always means month."""
        for frequency in cls:
            if code in (frequency.value, frequency.value.upper()):
                return frequency
        raise ValueError(f"frequency must be one of h, d, w, m, q or y, not {code!r}")

    @classmethod
    def parse_all(cls, codes: str | Iterable[str]) -> list["Frequency"]:
        """Parse a single code or a non-empty iterable of codes into a deduplicated list of frequencies."""
        frequencies = list(
            dict.fromkeys(map(cls.parse, [codes] if isinstance(codes, str) else codes))
        )
        if not frequencies:
            raise ValueError("at least one frequency is needed")
        return frequencies

    def number(self, timestamp: str) -> Column:
        """Return the number of the period containing a timestamp."""
        return F.expr(self.number_sql(timestamp))

    def start(self, period: str) -> Column:
        """Return the start timestamp for a period number."""
        return F.expr(self.start_sql(period))

    def truncate(self, timestamp: str) -> Column:
        """Truncate a timestamp to the start of its period."""
        return self.start(self.number_sql(timestamp))

    def number_of(self, instant: Instant) -> int:
        """Return the number of the period containing a Python date, datetime or ISO 8601 string."""
        utc_time = to_utc(instant)
        if self.value in _MONTHS_PER_PERIOD:
            return (
                (utc_time.year - 1970) * 12 + utc_time.month - 1
            ) // _MONTHS_PER_PERIOD[self.value]
        length, offset = _FIXED_LENGTH_PERIODS[self.value]
        return (utc_time - _EPOCH + timedelta(seconds=offset)) // timedelta(
            seconds=length
        )

    def number_sql(self, timestamp: str) -> str:
        """Return ``number`` as a SQL string."""
        if self.value in _MONTHS_PER_PERIOD:
            day = _day_sql(timestamp)
            return f"floor(((year({day}) - 1970) * 12 + month({day}) - 1) / {_MONTHS_PER_PERIOD[self.value]})"
        length, offset = _FIXED_LENGTH_PERIODS[self.value]
        return f"floor((unix_seconds({timestamp}) + {offset}) / {length})"

    def start_sql(self, period: str | int) -> str:
        """Return ``start`` as a SQL string."""
        if self.value in _MONTHS_PER_PERIOD:
            day = f"add_months(DATE '1970-01-01', int({period}) * {_MONTHS_PER_PERIOD[self.value]})"
            return f"timestamp_seconds(unix_date({day}) * {_SECONDS_PER_DAY}L)"
        length, offset = _FIXED_LENGTH_PERIODS[self.value]
        return f"timestamp_seconds(({period}) * {length}L - {offset})"


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(_day_sql(timestamp))


def day_number(timestamp: str) -> Column:
    """Return a timestamp's UTC date as days since the epoch."""
    return Frequency.DAY.number(timestamp)


def day_number_to_date(period: str) -> Column:
    """Convert days since the epoch to a date."""
    return F.expr(f"date_from_unix_date(int({period}))")


def period_number(timestamp: str, freq: str) -> Column:
    """Return the period number of a timestamp, using the per-row frequency in the column ``freq``."""
    cases = " ".join(
        f"WHEN '{unit.value}' THEN {unit.number_sql(timestamp)}" for unit in Frequency
    )
    return F.expr(f"CASE {freq} {cases} END")


def period_start(period: str, freq: str) -> Column:
    """Return the start timestamp of a period, using the per-row frequency in the column ``freq``."""
    cases = " ".join(
        f"WHEN '{unit.value}' THEN {unit.start_sql(period)}" for unit in Frequency
    )
    return F.expr(f"CASE {freq} {cases} END")


def to_utc(instant: Instant) -> datetime:
    """Convert a value to a UTC datetime. Strings must be ISO 8601, and naive values are assumed to be UTC."""
    if isinstance(instant, str):
        instant = datetime.fromisoformat(instant)
    elif not isinstance(instant, datetime):
        instant = datetime(instant.year, instant.month, instant.day)
    return (
        instant.astimezone(timezone.utc)
        if instant.tzinfo
        else instant.replace(tzinfo=timezone.utc)
    )


def to_utc_strict(instant: Instant) -> datetime:
    """Like ``to_utc``, but strings must have the format ``YYYY-MM-DD HH:MM:SS``."""
    if isinstance(instant, str) and not _DATETIME_PATTERN.fullmatch(instant):
        raise ValueError(f"time must be written YYYY-MM-DD HH:MM:SS, not {instant!r}")
    return to_utc(instant)


@dataclass(frozen=True)
class TimeRange:
    """The half-open interval ``[since, until)``. Each bound is a constant SQL expression, or None if unbounded."""

    since: str | None = None
    until: str | None = None

    def covers(self, timestamp: str) -> Column:
        """Check whether a timestamp is in the range. Compares the raw column to allow predicate pushdown."""
        return self._within(
            f"{timestamp} >= {self.since}", f"{timestamp} < {self.until}"
        )

    def touches(self, day: str) -> Column:
        """Check whether a UTC date overlaps the range."""
        first_day, last_day = self.outer_days()
        return self._within(f"{day} >= {first_day}", f"{day} <= {last_day}")

    def outer_days(self) -> tuple[str, str]:
        """Return constant SQL expressions for the first and last UTC dates of the range, null where unbounded."""
        since, until = (
            bound or "timestamp(NULL)" for bound in (self.since, self.until)
        )
        return _day_sql(since), _day_sql(f"timestamp_micros(unix_micros({until}) - 1)")

    def _within(self, lower_predicate: str, upper_predicate: str) -> Column:
        return F.expr(
            f"{lower_predicate if self.since else 'true'} AND {upper_predicate if self.until else 'true'}"
        )


ALL_TIME = TimeRange()


@dataclass(frozen=True)
class Span:
    """An inclusive range of whole periods, numbered ``first`` through ``last``."""

    frequency: Frequency
    first: int
    last: int

    @classmethod
    def between(
        cls, start: Instant, end: Instant | None = None, freq: str = "h"
    ) -> "Span":
        """Build a span from the period of ``start`` (always included) through the period of ``end`` (default: now)."""
        frequency = Frequency.parse(freq)
        first = frequency.number_of(start)
        last = frequency.number_of(datetime.now(timezone.utc) if end is None else end)
        return cls(frequency, first, max(first, last))

    def require(self, frequency: Frequency) -> None:
        """Raise ``ValueError`` unless the span has the frequency that a report requires."""
        if self.frequency is not frequency:
            raise ValueError(
                f"this report needs the frequency {frequency.value}, not {self.frequency.value}"
            )

    def times(self) -> TimeRange:
        """Return the time range covered by the span."""
        return TimeRange(
            self.frequency.start_sql(self.first),
            self.frequency.start_sql(self.last + 1),
        )

    def history(self) -> TimeRange:
        """Return the time range up to the end of the span, with no lower bound."""
        return TimeRange(until=self.times().until)

    def covers(self, timestamp: str) -> Column:
        """Check whether a timestamp is in the span. Compares the raw column to allow predicate pushdown."""
        return self.times().covers(timestamp)

    def reaches(self, timestamp: str) -> Column:
        """Check whether a timestamp is in or before the span."""
        return self.history().covers(timestamp)

    def touches(self, day: Instant) -> bool:
        """Check whether a day, given as a Python value for its starting midnight, overlaps the span."""
        midnight = to_utc(day)
        first, last = (
            self.frequency.number_of(midnight + timedelta(hours=hour))
            for hour in (0, 23)
        )
        return first <= self.last and last >= self.first
