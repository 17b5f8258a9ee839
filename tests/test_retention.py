"""Running leave counts against a brute-force count over rows built here:
several leaves at one instant, several instants in one day, gaps between days."""

from __future__ import annotations

from datetime import datetime

from verdant.operators.retention import leaves_to_date

ROWS = [
    ("a@example.org", "general leave", datetime(2021, 3, 1, 9, 0)),
    ("b@example.org", "medical leave", datetime(2021, 3, 1, 9, 0)),  # same instant as a
    ("c@example.org", "parental leave", datetime(2021, 3, 1, 17, 45)),
    ("a@example.org", "winback", datetime(2021, 3, 2, 10, 0)),  # not a leave
    ("d@example.org", "care giving leave", datetime(2021, 3, 20, 0, 0)),
    ("e@example.org", "disability leave", datetime(2022, 1, 1, 23, 59)),
    ("f@example.org", "general leave", datetime(2022, 1, 1, 0, 0)),
]


def test_running_leave_count_matches_brute_force(spark):
    journey = spark.createDataFrame(ROWS, "email string, activity_calc string, start_dt timestamp_ntz")
    got = {r["start_dt"]: (r["leaves"], r["leaves_to_date"]) for r in leaves_to_date(journey).collect()}
    leaves = [r for r in ROWS if "leave" in r[1]]
    want = {}
    for _, _, t in leaves:
        at = sum(1 for r in leaves if r[2] == t)
        upto = sum(1 for r in leaves if r[2] <= t)
        want[t] = (at, upto)
    assert got == want
