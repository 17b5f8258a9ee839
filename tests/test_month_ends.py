"""Month-end states of members on rows built here. A member's months outnumber their journey rows many
times, which Spark doesn't expect, so they must never be shipped whole to every task."""

from __future__ import annotations

from datetime import date, datetime

from verdant.operators.flows import member_transitions, month_ends
from verdant.operators.retention import monthly_churn_rate

ROWS = [
    ("a", datetime(2024, 1, 10), datetime(2024, 3, 31), "apple", "initial enrollment"),
    ("a", datetime(2024, 1, 10), datetime(2024, 3, 31), "apple", "initial enrollment"),  # the same once more
    ("a", datetime(2024, 3, 31, 1), datetime(2024, 5, 2), "apple", "cancelled"),
    ("b", datetime(2024, 2, 29), datetime(2024, 2, 29), "beet", "winback"),  # one midnight
    ("b", datetime(2024, 4, 2), datetime(2024, 4, 1), "beet", "winback"),  # ends before it starts
    ("c", datetime(2024, 2, 1), datetime(2024, 3, 15), "beet", "winback"),
]
COLUMNS = "email string, start_dt timestamp_ntz, lead_date timestamp_ntz, mem_type string, activity_calc string"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_churn_is_counted_without_shipping_member_months(spark):
    churn = monthly_churn_rate(spark.createDataFrame(ROWS, COLUMNS), date(2024, 2, 29), date(2024, 5, 31))
    assert "Broadcast" not in plan_of(churn)
    assert sorted(tuple(r) for r in churn.collect()) == [
        (date(2024, 2, 29), "apple", 1, 0, 0.0),
        (date(2024, 3, 31), "apple", 1, 0, 0.0),
        (date(2024, 3, 31), "beet", 2, 1, 0.5),  # b comes back later, c doesn't
        (date(2024, 4, 30), "apple", 1, 1, 1.0),
    ]


def test_member_transitions_without_shipping_member_months(spark):
    types = spark.createDataFrame(
        [("a", (datetime(2023, 12, 1), "2 mo trial")), ("b", None)], "email string, latest_trial struct<start_dt:timestamp_ntz,type_clean:string>"
    )
    rows = member_transitions(spark.createDataFrame(ROWS, COLUMNS), types, month_ends("2024-02", "2024-04"))
    assert "Broadcast" not in plan_of(rows)
    trial = (datetime(2023, 12, 1), "2 mo trial")
    assert sorted(tuple(r) for r in rows.collect()) == [
        (date(2024, 2, 29), "a", "initial enrollment", "initial enrollment", *trial),
        (date(2024, 2, 29), "b", "winback", "None", None, None),
        (date(2024, 2, 29), "c", "winback", "None", None, None),
        (date(2024, 3, 31), "a", "initial enrollment", "initial enrollment", *trial),
        (date(2024, 4, 30), "a", "cancelled", "initial enrollment", *trial),
    ]
