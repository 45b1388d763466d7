"""Tests for calendar period, strict parsing and JSON lookup functions."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.documents import is_absent, json_kind, value_or_default
from ledgerloom.functions.parsing import (
    decimal_number,
    from_epoch_millis,
    iso_timestamp,
    plain_date,
    plain_timestamp,
)
from ledgerloom.functions.periods import Frequency, Span, period_number, period_start
from tests.support import as_tuples, at, make_df


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(
        zip(values, (row[0] for row in as_tuples(df.select(function("value")))))
    )


def expected_period_start(ts: datetime, frequency: Frequency) -> datetime:
    midnight = datetime(ts.year, ts.month, ts.day)
    return {
        "h": midnight.replace(hour=ts.hour),
        "d": midnight,
        "w": midnight - timedelta(days=ts.weekday()),
        "m": midnight.replace(day=1),
        "q": datetime(ts.year, (ts.month - 1) // 3 * 3 + 1, 1),
        "y": datetime(ts.year, 1, 1),
    }[frequency.value]


@pytest.fixture(autouse=True)
def far_from_utc(configure):
    configure({"spark.sql.session.timeZone": "Pacific/Chatham"})


@pytest.mark.parametrize("frequency", Frequency)
def test_periods_use_utc_calendar(spark, frequency):
    timestamps = [
        datetime(1968, 12, 1) + timedelta(hours=977 * step) for step in range(520)
    ]
    timestamps += [
        at(),
        at() - timedelta(microseconds=1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 29, 12),
    ]
    df = make_df(
        spark, "ts timestamp, freq string", [(ts, frequency.value) for ts in timestamps]
    )
    result_df = df.withColumn("period", period_number("ts", "freq")).select(
        frequency.truncate("ts"), period_start("period", "freq"), "period"
    )
    expected_starts = [expected_period_start(ts, frequency) for ts in timestamps]
    assert as_tuples(result_df) == list(
        zip(expected_starts, expected_starts, map(frequency.number_of, timestamps))
    )


@pytest.mark.parametrize("letter", ["", " d", "min", "hd", None, 1])
def test_rejects_invalid_frequency(letter):
    with pytest.raises(ValueError, match="frequency"):
        Frequency.parse(letter)


def test_span_covers_whole_periods_and_is_never_empty():
    assert Span.between("2024-01-31 12:00:00", date(2024, 3, 1), "M") == Span(
        Frequency.MONTH, 648, 650
    )
    assert Span.between("2024-01-01T00:30:00+01:00", "2020-01-01", "y") == Span(
        Frequency.YEAR, 53, 53
    )
    assert (
        Span.between("2024-01-01", freq="y").last
        == datetime.now(timezone.utc).year - 1970
    )


def test_parses_iso_timestamps(spark):
    expected = {
        "2024-01-01": at(),
        "2024-01-01T10:30:15": at("10:30:15"),
        "2024-01-01 10:30:15.250Z": at("10:30:15.250"),
        "2024-01-01T10:30:15.123456789Z": at("10:30:15.123456"),
        "2024-01-01T10:30": at("10:30"),
        "2024-01-01T10:30+01": at("09:30"),
        "2024-01-01T10:30:00-0530": at("16:00"),
        "2024-01-01T00:30:00+01:00": at("23:30", day=0),
        "20240101T101500Z": at("10:15"),
        "20240101": at(),
        "2024-01-01T10": at("10:00"),
        "2024-01-01T10:30:15,25": at("10:30:15.250"),
    }
    invalid = [
        None,
        "",
        "2024",
        "now",
        "10:30:00",
        "2024-02-30",
        "2024-1-1",
        "2024-01-01\n",
        "2024-01-01T25:00:00Z",
    ]
    invalid += ["1704067200", "2024-0101", "20240230", "2024-01-01T00:00:00+99:00"]
    assert apply(
        spark, iso_timestamp, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_plain_date_and_timestamp_require_exact_format(spark):
    inputs = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        " 2024-02-29",
        "2024-01-01 23:59:59",
        "2024-01-01 24:00:00",
    ]
    assert apply(spark, plain_date, inputs) == dict.fromkeys(inputs) | {
        "2024-02-29": date(2024, 2, 29)
    }
    assert apply(spark, plain_timestamp, inputs) == dict.fromkeys(inputs) | {
        "2024-01-01 23:59:59": at("23:59:59")
    }


def test_parses_decimal_numbers(spark):
    expected = {"5.25": 5.25, " -1e2 ": -100.0, "+.5": 0.5, "7.": 7.0}
    invalid = [
        None,
        ".",
        "",
        "NaN",
        "inf",
        "Infinity",
        "3d",
        "1f",
        "1,204.5",
        "1e999",
        "0x1p3",
        "1\n",
        "e5",
    ]
    assert apply(
        spark, decimal_number, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_converts_epoch_milliseconds(spark):
    expected = {1_704_067_200_123: at("00:00:00.123"), 2**62: None}
    assert apply(spark, from_epoch_millis, list(expected), "bigint") == expected


def test_detects_json_value_types(spark):
    expected = {
        '"7"': "string",
        "7": "number",
        "0.5": "number",
        "1e300": "number",
        "false": "boolean",
        "null": "null",
    }
    expected |= {"[]": "nested", '{"a":1}': "nested"}
    assert (
        apply(spark, lambda column: json_kind(f"parse_json({column})"), list(expected))
        == expected
    )


def test_default_applies_only_to_missing_keys(spark):
    def look_up(column):
        document = f"parse_json({column})"
        path = ["a", "b"]
        return F.array(
            value_or_default(document, path, "int", 6),
            is_absent(document, path).cast("int"),
        )

    expected = {
        '{"a":{"b":6}}': [6, 0],
        '{"a":{"b":null}}': [None, 0],
        '{"a":null}': [None, 0],
        "null": [None, 0],
    }
    expected |= {'{"a":{"B":1}}': [6, 1], "{}": [6, 1], None: [6, 1]}
    assert apply(spark, look_up, list(expected)) == expected
