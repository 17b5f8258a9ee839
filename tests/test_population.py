"""Daily head counts against a day-by-day count over journey rows built here
(midnight starts, inverted and one-instant intervals, a test account)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from verdant.operators.population import DAILY_MEASURE_NAMES, daily_member_counts, snapshot_balances

STATES = {
    "active_cnts": ("initial enrollment", "winback", "technical activation", "technical reactivation", "technical re-activation"),
    "temporary_inactive": ("parental leave", "medical leave", "care giving leave", "disability leave"),
    "revoked": ("cancelled", "deactivated", "deactivate", "suspended"),
    "general_leave": ("general leave",),
    "winbacks": ("winback",),
}

ROWS = [
    ("a@example.org", "initial enrollment", datetime(2020, 1, 1, 0, 0), datetime(2020, 1, 9, 23, 0)),
    ("a@example.org", "general leave", datetime(2020, 1, 10, 8, 30), datetime(2020, 1, 20, 0, 0)),
    ("b@example.org", "winback", datetime(2020, 1, 3, 9, 0), datetime(2020, 1, 3, 12, 0)),  # covers no midnight
    ("c@example.org", "cancelled", datetime(2020, 1, 5, 0, 0), datetime(2020, 1, 5, 0, 0)),  # one instant
    ("d@example.org", "medical leave", datetime(2020, 1, 8, 0, 0), datetime(2020, 1, 6, 0, 0)),  # inverted
    ("e@example.org", "technical re-activation", datetime(2020, 1, 2, 0, 0), datetime(2020, 1, 15, 0, 0)),
    ("test9@example.org", "winback", datetime(2020, 1, 2, 0, 0), datetime(2020, 1, 15, 0, 0)),
    ("f@example.org", "no such state", datetime(2020, 1, 25, 0, 0), datetime(2020, 1, 26, 0, 0)),
]


@pytest.fixture(scope="module")
def journey(spark):
    return spark.createDataFrame(ROWS, "email string, activity_calc string, start_dt timestamp_ntz, lead_date timestamp_ntz")


def brute_force(day: date, skip_test: bool) -> dict[str, int] | None:
    midnight = datetime(day.year, day.month, day.day)
    covering = [r for r in ROWS if r[2] <= midnight <= r[3] and not (skip_test and "test" in r[0])]
    if not covering:
        return None
    return {name: sum(r[1] in states for r in covering) for name, states in STATES.items()}


def test_daily_counts_equal_a_day_by_day_count(journey):
    start, end = date(2020, 1, 1), date(2020, 1, 31)
    got = {r["calendar_date"]: {n: r[n] for n in DAILY_MEASURE_NAMES} for r in daily_member_counts(journey, start, end).collect()}
    want = {}
    for i in range((end - start).days + 1):
        day = start + timedelta(days=i)
        counts = brute_force(day, skip_test=True)
        if counts is not None:
            want[day] = counts
    assert got == want


def test_snapshots_keep_test_accounts_and_give_zeros_on_uncovered_dates(journey):
    dates = [date(2020, 1, 5), date(2020, 1, 12), date(2020, 1, 28)]
    got = {r["snapshot_date"]: {n: r[n] for n in DAILY_MEASURE_NAMES} for r in snapshot_balances(journey, dates).collect()}
    for day in dates:
        assert got[day] == (brute_force(day, skip_test=False) or dict.fromkeys(DAILY_MEASURE_NAMES, 0))
