"""Tests for column expressions, using Python reference implementations and selected edge cases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, struct

from dockmart import ChangeWindow, DayRange
from dockmart.functions.choices import as_flag, classify, null_as_false, map_codes
from dockmart.functions.measures import cap_quantity, signed_quantity
from dockmart.functions.periods import NO_WINDOW
from dockmart.functions.split_time import SplitTime
from dockmart.functions.text import (
    hash_key,
    is_digits,
    concat_columns,
    format_document_number,
    sorted_texts,
)
from dockmart.functions.times import (
    NEVER_CHANGED,
    format_time,
    hour_start,
    placeholder_as_null,
    latest_change,
    format_datetime,
    add_hours,
    seconds_between,
    week_start,
    whole_hours_between,
)
from tests.odd_tables import DST_GAP_TIME

SPLIT_TIME_SCHEMA = "at_cc int, at_yy int, at_mm int, at_dd int, at_hms int"


def evaluate(
    spark: SparkSession, expression: Column, schema: str, rows: Sequence
) -> list:
    """Evaluate ``expression`` for each row. Single-column rows may be passed as bare values."""
    tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(tuples, schema)
        .select(expression)
        .collect()
    ]


def reference_datetime(
    century: int, year: int, month: int, day: int, hms: int
) -> datetime | None:
    try:
        if century not in range(1, 100) or year not in range(100) or hms < 0:
            return None
        return datetime(
            100 * century + year, month, day, hms // 10000, hms // 100 % 100, hms % 100
        )
    except (TypeError, ValueError):
        return None


def test_split_time_matches_python_datetime(spark: SparkSession) -> None:
    max_int = 2**31 - 1
    rows = list(
        product(
            [None, 0, 1, 19, 20, 99, 100, max_int],
            [-1, 0, 24, 25, 100],
            [0, 2, 3, 13],
            [0, 28, 29, 30, max_int],
            [None, -1, 0, 23000, 93005, 93060, 96000, 235959, 240000, max_int],
        )
    )
    split_time = SplitTime("at_")
    assert evaluate(spark, split_time.time(), SPLIT_TIME_SCHEMA, rows) == [
        reference_datetime(*parts) for parts in rows
    ]
    midnights = [reference_datetime(*parts[:4], 0) for parts in rows]
    assert evaluate(spark, split_time.day(), SPLIT_TIME_SCHEMA, rows) == [
        ts and ts.date() for ts in midnights
    ]


def test_split_time_status_reports_first_validation_error(spark: SparkSession) -> None:
    cases = {
        (20, 25, 8, 12, 93005): "VALID",
        (0, 0, 0, 0, None): "NULL",
        (0, 0, 0, 0, 250000): "NONE",
        (20, 25, 2, 30, 250000): "BAD_DATE",
        (20, 25, 2, 28, 250000): "BAD_TIME",
    }
    assert evaluate(
        spark, SplitTime("at_").status(), SPLIT_TIME_SCHEMA, list(cases)
    ) == list(cases.values())


def test_split_date_range_filter_handles_century_boundary(spark: SparkSession) -> None:
    days = [date(1999, 11, 1) + timedelta(days=offset) for offset in range(120)]
    df = spark.createDataFrame(
        [(*divmod(day.year, 100), day.month, day.day, 0) for day in days],
        SPLIT_TIME_SCHEMA,
    )
    day_range = DayRange(date(1999, 12, 30), date(2000, 2, 2))
    actual = [row["day"] for row in SplitTime("at_").dated(df, day_range).collect()]
    assert actual == [day for day in days if day_range.first <= day <= day_range.last]


def test_change_window_includes_start_and_excludes_end_and_null(
    spark: SparkSession,
) -> None:
    window = ChangeWindow(datetime(2025, 8, 1), datetime(2025, 9, 1))
    epsilon = timedelta(microseconds=1)
    timestamps = [
        window.start - epsilon,
        window.start,
        window.end - epsilon,
        window.end,
        None,
    ]
    assert evaluate(spark, window.holds("at"), "at timestamp_ntz", timestamps) == [
        False,
        True,
        True,
        False,
        False,
    ]
    assert all(evaluate(spark, NO_WINDOW.holds("at"), "at timestamp_ntz", timestamps))


def test_change_window_matches_any_or_all_columns(spark: SparkSession) -> None:
    window = ChangeWindow(datetime(2025, 8, 1), datetime(2025, 9, 1))
    schema = "a timestamp_ntz, b timestamp_ntz"
    rows = [(window.start, window.start), (window.start, None), (window.end, None)]
    assert evaluate(spark, window.holds_any("a", "b"), schema, rows) == [
        True,
        True,
        False,
    ]
    assert evaluate(spark, window.holds_all("a", "b"), schema, rows) == [
        True,
        False,
        False,
    ]


def test_periods_reject_end_before_start() -> None:
    with pytest.raises(ValueError, match="before its start"):
        ChangeWindow(datetime(2025, 8, 2), datetime(2025, 8, 1))
    with pytest.raises(ValueError, match="before its first day"):
        DayRange(date(2025, 8, 2), date(2025, 8, 1))


def test_wall_clock_arithmetic_ignores_daylight_saving(spark: SparkSession) -> None:
    ts = col("at")
    expression = struct(
        hour_start(ts),
        add_hours(ts, -1),
        seconds_between(add_hours(ts, -1), add_hours(ts, 1)),
        whole_hours_between(ts, hour_start(add_hours(ts, 3))),
        week_start(ts),
        format_datetime(ts),
        format_time(ts),
    )
    [actual] = evaluate(spark, expression, "at timestamp_ntz", [DST_GAP_TIME])
    assert tuple(actual) == (
        datetime(2025, 3, 30, 2),
        datetime(2025, 3, 30, 1, 30),
        Decimal(7200),
        2,
        date(2025, 3, 24),
        "2025-03-30 02:30",
        "02:30",
    )


def test_timestamps_on_placeholder_date_become_null(spark: SparkSession) -> None:
    timestamps = [datetime(1, 1, 1), datetime(1, 1, 1, 23, 59), datetime(1, 1, 2), None]
    assert evaluate(
        spark, placeholder_as_null(col("at")), "at timestamp_ntz", timestamps
    ) == [None, None, datetime(1, 1, 2), None]


def test_latest_change_ignores_nulls_and_applies_lower_bound(
    spark: SparkSession,
) -> None:
    recent_ts = datetime(2025, 8, 1)
    rows = [(None, recent_ts), (None, None), (datetime(1800, 1, 1), None)]
    actual = evaluate(
        spark, latest_change("a", "b"), "a timestamp_ntz, b timestamp_ntz", rows
    )
    assert actual == [recent_ts, NEVER_CHANGED, NEVER_CHANGED]


def test_document_numbers_are_padded_or_truncated(spark: SparkSession) -> None:
    rows = [(5, 123), (125, 1234567891), (None, 1)]
    actual = evaluate(
        spark, format_document_number("year", "no"), "year int, no bigint", rows
    )
    assert actual == ["05/000000123", "12/123456789", None]


def test_concat_columns_propagates_nulls_unless_replacement_is_given(
    spark: SparkSession,
) -> None:
    rows = [("a", 1), (None, 1)]
    schema = "text string, number int"
    assert evaluate(spark, concat_columns(["text", "number"], "-"), schema, rows) == [
        "a-1",
        None,
    ]
    assert evaluate(
        spark, concat_columns(["text", "number"], "-", null_as="NA"), schema, rows
    ) == ["a-1", "NA-1"]


def test_hash_key_is_md5_of_prefix_and_text(spark: SparkSession) -> None:
    actual = evaluate(spark, hash_key("a", col("text")), "text string", ["bc", None])
    assert actual == ["900150983cd24fb0d6963f7d28e17f72", None]


def test_is_digits_accepts_only_ascii_digits(spark: SparkSession) -> None:
    actual = evaluate(
        spark,
        is_digits(col("text")),
        "text string",
        ["007", "", "12\n", " 1", "-1", "٣"],
    )
    assert actual == [True, False, False, False, False, False]


def test_sorted_texts_orders_by_position_with_nulls_last(spark: SparkSession) -> None:
    entries = [(None, "a"), (2, "z"), (2, " "), (1, None), None, (-1, "m")]
    expression = sorted_texts(col("entries"), position="seq", text="body")
    [actual] = evaluate(
        spark, expression, "entries array<struct<seq: int, body: string>>", [entries]
    )
    assert actual == ["m", " ", "z", "a"]


def test_signed_quantity_negates_unless_sign_is_plus(spark: SparkSession) -> None:
    rows = [(3, "+"), (3, "-"), (3, " "), (3, None), (None, "+")]
    assert evaluate(spark, signed_quantity(), "qty bigint, sign string", rows) == [
        3,
        -3,
        -3,
        -3,
        0,
    ]


def test_cap_quantity_returns_null_if_either_input_is_null(spark: SparkSession) -> None:
    rows = [(5, 3), (2, 3), (None, 3), (5, None)]
    assert evaluate(spark, cap_quantity(col("a"), col("b")), "a int, b int", rows) == [
        3,
        2,
        None,
        None,
    ]


def test_conditions_apply_in_order_and_treat_null_as_false(spark: SparkSession) -> None:
    number_col = col("number")
    numbers = [20, 5, 0, None]
    label_col = classify(
        {"large": number_col > 10, "positive": number_col > 0}, otherwise="other"
    )
    assert evaluate(spark, label_col, "number int", numbers) == [
        "large",
        "positive",
        "other",
        "other",
    ]
    assert evaluate(spark, ~null_as_false(number_col > 0), "number int", numbers) == [
        False,
        False,
        True,
        True,
    ]
    assert evaluate(spark, as_flag(number_col > 0), "number int", numbers) == [
        "1",
        "1",
        "0",
        "0",
    ]


def test_map_codes_requires_exact_match(spark: SparkSession) -> None:
    code_col, codes = col("code"), ["A", "a", None]
    assert evaluate(
        spark, map_codes(code_col, {"A": "first"}), "code string", codes
    ) == ["first", None, None]
    assert evaluate(
        spark, map_codes(code_col, {"A": "first"}, code_col), "code string", codes
    ) == ["first", "a", None]
