"""Edge-case tests for column expressions."""

import datetime as dt
import random
from decimal import Decimal
from urllib.parse import unquote
from zoneinfo import ZoneInfo

import pytest

from footfall.functions import jalali, parsing
from footfall.functions.dates import DateRange, local_day, week_start
from footfall.functions.numbers import ratio
from footfall.functions.text import truncate_text, split_part_at, strip
from footfall.functions.urls import percent_decode, without_origin
from tests.support import day, make_df, parse_timestamp, rows


def evaluate(spark, function, values, data_type="string"):
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    return [result for _, result in rows(df.select("position", function("value")))]


@pytest.mark.parametrize(
    ("function", "accepted", "refused"),
    [
        (
            parsing.parse_digits,
            {"07": 7, f"{2**63 - 1}": 2**63 - 1},
            ["-1", "1\n", "۱", "9" * 19],
        ),
        (parsing.parse_integer, {"-4": -4, "+4": 4}, ["1.0", " 1", "n/a"]),
        (parsing.parse_whole_number, {"12.00": 12, "-3": -3}, ["1.5", "1,204", "1e3"]),
        (
            parsing.parse_number,
            {"-1.25": -1.25, "3": 3.0},
            ["1,204", ".5", "NaN", "1d"],
        ),
        (
            parsing.parse_money,
            {"0.995": Decimal("1.00"), "-.005": Decimal("-0.01")},
            ["9" * 17],
        ),
        (
            parsing.parse_date,
            {"2020-02-29": day("2020-02-29")},
            ["2021-02-29", "2021-3-1", "2021"],
        ),
        (
            parsing.parse_compact_date,
            {"20210322": day("2021-03-22")},
            ["20210230", "(other)"],
        ),
        (
            parsing.parse_timestamp,
            {"2021-03-14 02:30:00": parse_timestamp("2021-03-14 02:30")},
            ["2021-03-14 24:00:00", "2021-03-14T02:30:00", "2021-03-14"],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, function, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert evaluate(spark, function, expected) == list(expected.values())


def test_parse_json_object_requires_single_well_formed_object(spark):
    # Synthetic inputs, intentionally malformed.
    malformed = [
        '{"a":"x"}x',
        '{"a":"x","b":{"c":1}',
        "{'a':'x'}",
        '[{"a":"x"}]',
        '{"a":"x","b":NaN}',
    ]
    expected = {' {"b":[1],"a":"\\/"} ': "/", '{"a":7}': "7"} | dict.fromkeys(
        [*malformed, "", None]
    )
    parsed = evaluate(
        spark,
        lambda column: parsing.parse_json_object(column, "a string")["a"],
        expected,
    )
    assert parsed == list(expected.values())


def test_strips_unicode_whitespace_and_truncates_by_code_point(spark):
    values = ["\t\xa0 a b\u3000\n", "😀😀😀😀", "\u200c", " ", None]
    cleaned = evaluate(spark, lambda column: truncate_text(strip(column), 3), values)
    assert cleaned == ["a b", "😀😀😀", "\u200c", "", None]


def test_split_part_at_treats_delimiter_as_literal(spark):
    second_parts = evaluate(
        spark, lambda column: split_part_at(column, ".|", 1), ["a.|b", "a.|", "ab"]
    )
    assert second_parts == ["b", "", None]


def test_ratio_is_null_for_zero_denominator_or_null_operand(spark):
    operands_df = make_df(
        spark, "a bigint, b bigint", [(1, 4), (1, 0), (None, 2), (1, None)]
    )
    assert rows(operands_df.select(ratio("a", "b"))) == [
        (0.25,),
        (None,),
        (None,),
        (None,),
    ]


def test_percent_decode_matches_urllib_unquote(spark):
    rng = random.Random(1)
    tokens = "% + a é 😀 2 %2 %-1 %25 %20 %2B "
    tokens += "%C3 %a9 %E2 %82 %AC %ED %ed %A0 %80 %F0 %9F %F4 %90 %C0"
    urls = [
        "".join(rng.choices(tokens.split(), k=rng.randrange(7))) for _ in range(5000)
    ]
    assert evaluate(spark, percent_decode, urls) == [unquote(url) for url in urls]


def test_without_origin_strips_through_third_or_last_slash(spark):
    urls = ["https://host/a/b/", "https://host", "a/b", "plain"]
    assert evaluate(spark, without_origin, urls) == ["a/b/", "host", "b", "plain"]


def test_local_dates_and_scan_filters_handle_dst(spark):
    start_times = [
        "1969-12-30 18:00",
        "2021-03-13 18:00",
        "2021-03-21 18:00",
        "2021-09-21 18:00",
    ]
    timestamps = [
        parse_timestamp(start_time)
        + dt.timedelta(minutes=30 * step, microseconds=offset)
        for start_time in start_times
        for step in range(60)
        for offset in (-1, 0)
    ]
    local_dates = [
        t.replace(tzinfo=dt.UTC).astimezone(ZoneInfo("Asia/Tehran")).date()
        for t in timestamps
    ]
    assert evaluate(spark, local_day, timestamps, "timestamp_ntz") == local_dates

    dst_range = DateRange(day("2021-03-22"), day("2021-09-21"))
    in_range = [dst_range.first <= date <= dst_range.last for date in local_dates]
    assert (
        evaluate(spark, dst_range.holds_instant, timestamps, "timestamp_ntz")
        == in_range
    )


def test_weeks_start_on_saturday(spark):
    week_starts = evaluate(
        spark, week_start, [day("2021-04-09"), day("2021-04-10")], "date"
    )
    assert week_starts == [day("2021-04-03"), day("2021-04-10")]


def test_jalali_dates_are_contiguous_and_round_trip(spark):
    dates_df = spark.range(73_000).selectExpr(
        "date_add(DATE '1921-03-21', int(id)) AS date"
    )
    date_parts = [
        jalali.jalali_year("date"),
        jalali.jalali_month("date"),
        jalali.jalali_day("date"),
    ]
    calendar = rows(
        dates_df.select("date", *date_parts, jalali.jalali_month_start("date"))
        .toDF("date", "year", "month", "day", "start")
        .withColumn("back", jalali.from_jalali("year", "month", "day"))
    )
    year, month, day_num = 1300, 1, 1
    for date, *actual, month_start, round_trip in calendar:
        assert (actual, (date - month_start).days + 1, round_trip) == (
            [year, month, day_num],
            day_num,
            date,
        )
        is_leap = year % 33 in (1, 5, 9, 13, 17, 22, 26, 30)
        days_in_month = 31 if month <= 6 else 30 if month < 12 or is_leap else 29
        day_num += 1
        if day_num > days_in_month:
            year, month, day_num = year + month // 12, month % 12 + 1, 1

    jalali_by_date = {
        date: (year, month, day_num) for date, year, month, day_num, *_ in calendar
    }
    assert jalali_by_date[day("2021-03-20")] == (1399, 12, 30)
    assert jalali_by_date[day("2024-03-20")] == (1403, 1, 1)
