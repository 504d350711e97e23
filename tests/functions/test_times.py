"""Tests for UTC timestamp arithmetic under a non-UTC session time zone."""

from datetime import date

from pyspark.sql.functions import struct, unix_seconds

from tests.support import evaluate_column_function, ts
from tidemark.functions import times

# This local time does not exist in the test session's time zone because of the DST transition.
IN_DAYLIGHT_SAVING_GAP = ts("2024-03-10 02:30")


def test_timestamp_literals_are_normalized_to_utc(spark):
    timestamps = (IN_DAYLIGHT_SAVING_GAP, ts("2024-03-10 04:30+02:00"), None)
    assert tuple(spark.range(1).select(*map(times.at, timestamps)).first()) == (
        timestamps[0],
        timestamps[0],
        None,
    )


def test_floors_to_hour_before_and_after_epoch():
    timestamps = [IN_DAYLIGHT_SAVING_GAP, ts("1969-12-31 23:59:59.999999")]
    hour_starts = [ts("2024-03-10 02:00"), ts("1969-12-31 23:00")]
    assert (
        evaluate_column_function(times.hour_start, [*timestamps, None], "timestamp_ntz")
        == hour_starts
    )
    assert evaluate_column_function(
        times.hour_number, [*timestamps, None], "timestamp_ntz"
    ) == [475_010, -1, None]


def test_as_instant_interprets_timestamps_as_utc():
    seconds = evaluate_column_function(
        lambda col: unix_seconds(times.as_instant(col)),
        [ts("1970-01-02")],
        "timestamp_ntz",
    )
    assert seconds == [86_400]


def test_iso_parsing_returns_wall_time_offset_and_utc_time():
    def parse_components(text):
        wall_time = times.iso_wall_time(text)
        offset = times.iso_offset_minutes(text)
        return struct(wall_time, offset, times.to_utc(wall_time, offset))

    cases = {
        "2024-01-05": (ts("2024-01-05"), None, ts("2024-01-05")),
        "2024-01-05T00:10:00-00:30": (
            ts("2024-01-05 00:10"),
            -30,
            ts("2024-01-05 00:40"),
        ),
        "2024-01-05 00:00:00.9999999Z": (
            ts("2024-01-05 00:00:00.999999"),
            0,
            ts("2024-01-05 00:00:00.999999"),
        ),
        "0001-01-01T00:00:00+01:00": (ts("0001-01-01"), 60, None),
    }
    assert evaluate_column_function(parse_components, cases) == list(cases.values())


def test_malformed_timestamps_parse_to_null():
    texts = [
        "2024-02-30",
        "2024-01-05Z",
        "2024-01-05T10:00",
        "2024-01-05T23:59:60",
        "0000-01-01",
        "now",
        "",
    ]
    assert evaluate_column_function(times.iso_wall_time, texts) == [None] * len(texts)


def test_truncates_to_quarter_and_week_start():
    timestamps = [ts("2024-03-31 23:59:59"), ts("2024-04-01")]
    assert evaluate_column_function(
        times.quarter_start, timestamps, "timestamp_ntz"
    ) == [date(2024, 1, 1), date(2024, 4, 1)]
    assert evaluate_column_function(times.week_start, timestamps, "timestamp_ntz") == [
        date(2024, 3, 25),
        date(2024, 4, 1),
    ]
