"""Stages of membership on hand-written plans and journeys. All members are made up."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from verdant.operators.lifecycle import daily_lifecycle_stages, member_profile, stage_at, stage_timeline


def on(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour)


TYPES = [  # email, source_seq, start, plan, expiration
    ("ann", 1, on(1, 1), "6 mo trial", on(6, 29)),
    ("ann", 2, on(2, 1), "2 mo trial", on(4, 1)),  # ends before the trial that still runs
    ("ann", 3, on(8, 1, 9), "carrot", None),
    ("bo", 4, on(1, 1), "carrot", None),
    ("bo", 5, on(3, 1), "park slope", None),
    ("cy", 6, on(1, 1, 1), "apple", None),
]
JOURNEY = [  # email, source_seq, start, plan, state
    ("ann", 3, on(8, 1, 9), "carrot", "initial enrollment"),
    ("bo", 4, on(1, 1), "carrot", "initial enrollment"),
    ("bo", 14, on(4, 1), "park slope", "medical leave"),
    ("cy", 6, on(1, 1, 1), "apple", "initial enrollment"),
    ("cy", 16, on(1, 1, 2), "apple", "suspended"),
]


def tables(spark):
    types = [(*row, row[2].date().replace(day=1)) for row in TYPES]
    journey = [(*row, row[2].date().replace(day=1)) for row in JOURNEY]
    return (
        spark.createDataFrame(journey, "email string, source_seq long, start_dt timestamp_ntz, mem_type string, activity_calc string, month_bucket date"),
        spark.createDataFrame(types, "email string, source_seq long, start_dt timestamp_ntz, type_clean string, trial_expiration timestamp_ntz, month_bucket date"),
    )


def test_timeline_and_daily_counts(spark):
    timeline = stage_timeline(*tables(spark))
    assert sorted(tuple(map(str, r)) for r in timeline.collect() if r.email != "cy") == [
        ("ann", "converted member owner", "2024-08-01 09:00:00", "None"),
        ("ann", "expired trial", "2024-06-29 00:00:00", "2024-08-01 09:00:00"),
        ("ann", "trial", "2024-01-01 00:00:00", "2024-02-01 00:00:00"),
        ("ann", "trial", "2024-02-01 00:00:00", "2024-06-29 00:00:00"),
        ("bo", "active member owner", "2024-01-01 00:00:00", "2024-03-01 00:00:00"),
        ("bo", "on leave", "2024-04-01 00:00:00", "None"),
        ("bo", "partner member", "2024-03-01 00:00:00", "2024-04-01 00:00:00"),
    ]
    days = {}
    for r in daily_lifecycle_stages(timeline, date(2023, 12, 30), date(2024, 8, 3)).collect():
        days.setdefault(r.calendar_date, {})[r.stage] = r.members
    assert min(days) == date(2024, 1, 1) and days[date(2024, 1, 1)] == {"trial": 1, "active member owner": 1}
    assert days[date(2024, 1, 2)] == {"trial": 1, "active member owner": 1, "cancelled membership": 1}
    assert days[date(2024, 6, 28)]["trial"] == days[date(2024, 6, 29)]["expired trial"] == days[date(2024, 8, 1)]["expired trial"] == 1
    assert days[date(2024, 8, 2)] == {"converted member owner": 1, "on leave": 1, "cancelled membership": 1} == days[date(2024, 8, 3)]


def test_profile_counts_each_source_once(spark):
    journey, types = tables(spark)
    timeline = stage_timeline(journey, types)
    assert {r.email: r.stage for r in stage_at(timeline, on(3, 1)).collect()} == {"ann": "trial", "bo": "partner member", "cy": "cancelled membership"}
    visits = spark.createDataFrame([("ann", on(2, 1)), ("ann", on(2, 1)), ("ann", on(2, 2)), ("zoe", on(2, 2)), (None, on(2, 2))], "email string, visit_ts timestamp_ntz")
    contacts = spark.createDataFrame([("ann", "A, Ann", None)], "email string, contact_name string, phone string")
    roster = spark.createDataFrame([(" ANN",), ("ann",), ("",), ("di",)], "email string")
    failures = spark.createDataFrame(
        [("Ann", Decimal("1.50"), on(1, 1)), ("ann ", Decimal("2.00"), on(1, 9)), (None, Decimal("9.00"), on(1, 9))], "donor_email string, amount decimal(12,2), date_received timestamp_ntz"
    )
    rows = {r.email: tuple(r)[1:] for r in member_profile(timeline, types, visits, contacts, roster, failures, on(9, 1)).collect()}
    nothing = (0, Decimal("0.00"), None)
    assert rows == {
        "ann": ("A, Ann", None, "converted member owner", "carrot", 2, 2, on(2, 2), 2, Decimal("3.50"), on(1, 9), True),
        "bo": (None, None, "on leave", "park slope", 0, 0, None, *nothing, False),
        "cy": (None, None, "cancelled membership", "apple", 0, 0, None, *nothing, False),
        "di": (None, None, None, None, 0, 0, None, *nothing, True),
        "zoe": (None, None, None, None, 0, 1, on(2, 2), *nothing, False),
    }
