"""Tests for type casting, time arithmetic and tokenization."""

from datetime import date

import pytest

from desklake.functions import time
from desklake.functions.casts import cast_scalar
from desklake.functions.text import words
from tests.builders import at, make_dataframe


def evaluate(spark, inputs, column, data_type="string"):
    df = make_dataframe(
        spark, [{"n": n, "x": x} for n, x in enumerate(inputs)], f"n int, x {data_type}"
    )
    return df.orderBy("n").select(column).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    "to, accepted, refused",
    [
        (
            "int",
            {"0": 0, "-7": -7, "007": 7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1\n", "1.0", "", "\u0663"],
        ),
        (
            "bigint",
            {"3000000000": 3 * 10**9, str(-(2**63)): -(2**63)},
            [str(2**63), "1e3", "-", "many"],
        ),
        (
            "boolean",
            {"true": True, "1": True, "false": False, "0": False},
            ["TRUE", "yes", "t", "2", " true", ""],
        ),
        (
            "timestamp",
            {
                "2020-02-29T23:59:59": at("2020-02-29T23:59:59"),
                "2020-03-08T02:30:00.5Z": at("2020-03-08T02:30:00.500"),
                "2020-01-01T00:00:00.123456-11:30": at("2020-01-01T00:00:00.123456"),
            },
            [
                *(
                    "2019-02-29T00:00:00",
                    "2020-01-01T24:00:00",
                    "2020-01-01T00:00:60",
                    "2020-01-01",
                    "soon",
                    "",
                ),
                *(
                    "2020-01-01 00:00:00",
                    "2020-01-01T00:00:00.1234567",
                    "2020-01-01T00:00:00+0100",
                ),
                "0000-01-01T00:00:00",
            ],
        ),
    ],
)
def test_cast_accepts_only_export_format_literals(spark, to, accepted, refused):
    results = evaluate(spark, [*accepted, *refused, None], cast_scalar("x", to))
    assert results == [*accepted.values(), *[None] * (len(refused) + 1)]


def test_strings_are_truncated_by_code_point(spark):
    assert evaluate(spark, ["😀é ab", "", None], cast_scalar("x", "string", 3)) == [
        "😀é ",
        "",
        None,
    ]


def test_age_is_floored_to_minutes_and_null_for_future_timestamps(spark):
    timestamps = [
        at("2020-03-08T01:59:00.000001"),
        at("2020-03-08T04:00"),
        at("2020-03-08T04:00:00.000001"),
        None,
    ]
    ages = evaluate(
        spark,
        timestamps,
        time.age_minutes("x", at("2020-03-08T04:00")),
        "timestamp_ntz",
    )
    assert ages == [120, 0, None, None]


def test_windows_are_aligned_to_midnight(spark):
    timestamps = [
        at("2020-03-08T02:14:59.999999"),
        at("2020-03-08T02:15"),
        at("1969-12-31T23:59"),
    ]
    window_starts = evaluate(
        spark, timestamps, time.window_start("x", 45), "timestamp_ntz"
    )
    assert window_starts == [
        at("2020-03-08T01:30"),
        at("2020-03-08T02:15"),
        at("1969-12-31T23:15"),
    ]


def test_weekly_periods_start_on_monday_and_stop_at_report_time(spark):
    weeks = time.periods_between(
        time.period_start("x", "week"),
        time.last_period(at("2020-03-16"), "week"),
        "week",
    )
    assert evaluate(
        spark, [at("2020-03-08T23:00"), at("2020-03-16")], weeks, "timestamp_ntz"
    ) == [
        [date(2020, 3, 2), date(2020, 3, 9)],
        None,
    ]


def test_tokenizes_multilingual_text(spark):
    tokens = evaluate(
        spark,
        ["Re: VPN-Büro café, room 12 a 0x8007 KB50", "не работает 接続", None],
        words("x"),
    )
    assert tokens == [
        ["re", "vpn", "büro", "café", "room", "12", "0x8007", "kb50"],
        ["не", "работает", "接", "続"],
        [],
    ]
