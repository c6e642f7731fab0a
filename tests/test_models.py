"""Evaluate models on held-out loans and check for data leakage past the cutoff."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from carrel.models.demand import book_demand_forecast, daily_loan_forecast
from carrel.models.lapse import member_lapse_risk
from carrel.models.loan_length import loan_duration_forecast
from carrel.models.segments import member_segments
from tests.libraries import SMALL_LIBRARY, loans
from tests.support import input_rows, rows_of, write_library


@pytest.fixture(scope="module")
def stored(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def dated(sample):
    return [loan for loan in input_rows(sample, "loans") if loan[3]]


def ids(sample, table) -> set[int]:
    return {row[0] for row in input_rows(sample, table)}


def visits_by_member(sample, dated_loans) -> dict[int, list[date]]:
    member_ids = ids(sample, "members")
    visits = defaultdict(list)
    for _, _, member, start, _ in dated_loans:
        if member in member_ids:
            visits[member].append(start)
    return visits


def test_daily_forecast_ignores_closures_and_outlier_dates(spark, tmp_path):
    days = [date(2023, 9, 1) + timedelta(n) for n in range(731)]
    open_days = [
        day for day in days if day.weekday() != 6 and f"{day:%Y-%m}" != "2024-09"
    ]
    start_dates = [
        *open_days * 20,
        date(2024, 9, 8),
        date(2021, 9, 9),
        date(1970, 1, 1),
    ]
    source = write_library(
        tmp_path, loans=loans(*((1, 1, str(s), None) for s in start_dates))
    )
    for day, _, forecast in rows_of(daily_loan_forecast(spark, source)):
        assert forecast == pytest.approx(0 if day.weekday() == 6 else 20, abs=0.5)


def test_daily_forecast_learns_historical_seasonality_and_is_robust_to_spikes(
    spark, tmp_path
):
    recent = [date(2024, 10, 1) + timedelta(n) for n in range(335)] * 10
    old_septembers = [
        date(year, 9, n) for year in (2017, 2018) for n in range(1, 31)
    ] * 30
    old_augusts = [date(year, 8, n) for year in (2017, 2018) for n in range(1, 32)] * 10
    start_dates = recent + old_septembers + old_augusts + [date(2025, 5, 5)] * 10_000
    source = write_library(
        tmp_path, loans=loans(*((1, 1, str(s), None) for s in start_dates))
    )
    # Only 2017-2018 show September at 3x the baseline of 10; time decay dampens that slightly.
    assert all(
        25 < forecast <= 30
        for *_, forecast in rows_of(daily_loan_forecast(spark, source))
    )


def test_book_forecast_uses_full_loan_history(spark, tmp_path):
    # Every book borrowed in 2005, except book 0, was borrowed again last quarter.
    old_loans = [(book, 1, "2005-05-05", None) for book in range(10) for _ in range(20)]
    recent_loans = [
        (book, 1, "2025-05-05", None) for book in range(1, 10) for _ in range(5)
    ]
    books = [(book, "Title", 1, 1) for book in range(20)]
    source = write_library(
        tmp_path, books=books, loans=loans(*old_loans, *recent_loans)
    )
    forecasts = {row[0]: row[3] for row in rows_of(book_demand_forecast(spark, source))}
    assert forecasts[0] > 3 and forecasts[19] < 0.1


def test_members_with_identical_features_share_one_segment(spark, tmp_path):
    rows = loans(*((1, member, "2025-09-30", None) for member in (1, 2, 3)))
    source = write_library(tmp_path, members=SMALL_LIBRARY["members"], loans=rows)
    assert sorted(rows_of(member_segments(spark, source))) == [
        (n, 1, 1, 1, 0) for n in (1, 2, 3)
    ]
