from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import collect_rows, settings, table, collect_formatted_rows
from tillhouse.functions import dates
from tillhouse.functions.numbers import (
    MONEY_TYPE,
    percentage,
    safe_divide,
    threshold_status,
)
from tillhouse.functions.text import mask_email, text_equals_any
from tillhouse.functions.values import checked_cast, literal


def evaluate(spark, schema, rows, expression):
    indexed_df = table(
        spark, f"n int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    return [
        value for _, value in collect_formatted_rows(indexed_df.select("n", expression))
    ]


def test_text_comparison_ignores_only_case_and_trailing_spaces(spark):
    spellings = ["ÉCRAN", "écran  ", " écran", "écran\t", "ecran", None]
    matches = evaluate(
        spark, "s string", [(s,) for s in spellings], text_equals_any("s", "Écran ")
    )
    assert matches == [True, True, False, False, False, None]


def test_mask_email_preserves_first_code_point(spark):
    # The email addresses are synthetic test data.
    emails = ["ann@example.org", "\U0002000b@example.org", " x", "", None]
    masked = evaluate(spark, "e string", [(e,) for e in emails], mask_email("e"))
    assert masked == [
        "aXXX@XXXX.com",
        "\U0002000bXXX@XXXX.com",
        " XXX@XXXX.com",
        "XXX@XXXX.com",
        None,
    ]


def test_safe_divide_rounds_half_away_from_zero_and_returns_null_if_undefined_or_out_of_range(
    spark,
):
    cases = [
        ("2.01", 2),
        ("-2.01", 2),
        ("1.00", 3),
        ("1.00", 0),
        (None, 1),
        ("100000000.00", 1),
    ]
    assert evaluate(
        spark, "a decimal(20,2), b bigint", cases, safe_divide("a", "b", MONEY_TYPE)
    ) == (["1.01", "-1.01", "0.33", None, None, None])


def test_percentage_is_exact_for_large_counts(spark):
    cases = [(2, 3), (1, 2_000_000), (4_999_999, 10**13), (9 * 10**18, 9 * 10**18)]
    percentages = evaluate(spark, "a bigint, b bigint", cases, percentage("a", "b"))
    assert percentages == ["66.6667", "0.0001", "0.0000", "100.0000"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        PySparkException, match="does not fit"
    ):
        evaluate(
            spark, "a decimal(20,2)", [("100000000.00",)], checked_cast("a", MONEY_TYPE)
        )


def test_threshold_status_respects_metric_direction(spark):
    cases = [(1, 1, True), (0, 1, True), (1, 1, False), (2, 1, False), (1, None, True)]
    statuses = evaluate(
        spark,
        "v int, t int, up boolean",
        cases,
        threshold_status("v", "t", F.col("up")),
    )
    assert statuses == ["Passed", "Failed", "Passed", "Failed", "N/A"]


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap_timestamp = literal(datetime(2024, 3, 10, 2, 30, 15, 500))
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result_df = spark.range(1).select(
            dates.hour_start(dst_gap_timestamp),
            dates.add_days(dst_gap_timestamp, -1),
            dates.seconds_between(literal(datetime(2024, 3, 10, 4)), dst_gap_timestamp),
        )
        assert collect_formatted_rows(result_df) == [
            ("2024-03-10 02:00:00", "2024-03-09 02:30:15.000500", "-5384.999500")
        ]


def test_calendar_attributes(spark):
    sunday = literal(date(2023, 10, 1))
    date_funcs = [
        dates.date_key,
        dates.month_key,
        dates.day_name,
        dates.month_name,
        dates.is_weekend,
    ]
    assert collect_rows(
        spark.range(1).select(*[func(sunday) for func in date_funcs])
    ) == [(20231001, 202310, "Sunday", "October", True)]


def test_missing_watermark_precedes_all_timestamps(spark):
    timestamps = [("0001-01-01 00:00:00",), (None,)]
    assert evaluate(
        spark, "t timestamp_ntz", timestamps, dates.is_after_watermark("t", None)
    ) == [True, None]
