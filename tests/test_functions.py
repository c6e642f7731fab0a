from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from carrel.functions import dates, labels
from carrel.functions.arithmetic import percent, ratio
from carrel.functions.text import folded, is_blank
from tests.support import make_df, rows_of


def test_ratio_matches_decimal_arithmetic(spark):
    cases = [
        (total, count) for total in range(-60, 61) for count in (1, 3, 7, 8, 40, 200)
    ]
    cases += [(10**14 + 1, 2 * 10**16), (10**14 - 1, 2 * 10**16)]
    result = make_df(spark, "total bigint, count bigint", cases).select(
        ratio("total", "count")
    )
    assert rows_of(result) == [
        (float((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP)),)
        for total, count in cases
    ]


def test_percent_handles_zero_divisor_nulls_and_int_overflow(spark):
    df = make_df(
        spark, "part int, whole int", [(1, 0), (1, None), (None, 1), (2**30, 2**30)]
    )
    assert rows_of(df.select(percent("part", "whole"))) == [
        (None,),
        (None,),
        (None,),
        (100.0,),
    ]


def test_activity_levels_change_at_their_thresholds(spark):
    df = make_df(spark, "loans bigint", [(n,) for n in (0, 1, 9, 10, 49, 50)])
    levels = [
        level for (level,) in rows_of(df.select(labels.activity_level("loans", 10, 50)))
    ]
    assert [labels.ACTIVITY_LEVELS.index(level) for level in levels] == [
        0,
        1,
        1,
        2,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "months",
    [
        [],
        [(2023, 12), (2024, 1), (2024, 3)],
        list(product(range(2015, 2026), (2, 6, 12))),
    ],
)
def test_month_filter_keeps_only_selected_months(spark, months):
    days = [date.fromordinal(date(2023, 11, 25).toordinal() + n) for n in range(420)]
    df = make_df(spark, "start_date date", [(day,) for day in [*days, None]])
    filtered_rows = rows_of(df.filter(dates.started_in_months(months)))
    assert filtered_rows == [(day,) for day in days if (day.year, day.month) in months]


def test_month_filter_rejects_out_of_range_month():
    with pytest.raises(ValueError, match="1 to 12"):
        dates.started_in_year(2025, [13])


def test_first_of_month_crosses_year_boundaries():
    assert dates.first_of_month(date(2025, 1, 31), -1) == date(2024, 12, 1)
    assert dates.first_of_month(date(2025, 12, 5), 1) == date(2026, 1, 1)


def test_utc_hour_and_date_handle_pre_epoch_and_midnight_timestamps(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2025, 11, 2, tzinfo=UTC),
    ]
    df = make_df(spark, "at timestamp", [(ts,) for ts in timestamps])
    assert rows_of(df.select(dates.utc_hour("at"), dates.utc_date("at"))) == [
        (ts.replace(minute=0, second=0, microsecond=0), ts.date()) for ts in timestamps
    ]


def test_folded_only_lowercases_and_strips_accents(spark):
    expected = {
        "Élise": "elise",
        "ÉLISE ": "elise ",
        "ΟΔΥΣΣΕΥΣ": "οδυσσευς",
        "Οδυσσεύς": "οδυσσευς",
        "İpek": "ipek",
        "Øre-Straße": "øre-straße",
        "ガ": "カ",
        "": "",
        None: None,
    }
    df = make_df(spark, "name string", [(name,) for name in expected])
    assert dict(rows_of(df.select("name", folded("name")))) == expected


def test_is_blank_matches_only_null_empty_or_ascii_spaces(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " ": False, " a ": False}
    df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(rows_of(df.select("text", is_blank("text")))) == expected
