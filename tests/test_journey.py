"""The member journey on hand-written plan and status intervals. All members are made up."""

from __future__ import annotations

from datetime import datetime

from verdant.operators.journey import journey_changes, member_journey

SCHEMA = "email string, source_seq long, type_raw string, type_clean string, start_dt timestamp_ntz, lead_date timestamp_ntz, month_bucket date"


def day(month: int, number: int, hour: int = 0) -> datetime:
    return datetime(2024, month, number, hour)


def intervals(spark, rows):
    full = [(email, seq, raw, clean, start, end, start.date().replace(day=1)) for email, seq, raw, clean, start, end in rows]
    return spark.createDataFrame(full, SCHEMA)


def journey(spark, types, statuses, **settings):
    rows = member_journey(intervals(spark, types), intervals(spark, statuses), **settings).collect()
    assert all(r.total_rows == sum(o.email == r.email for o in rows) for r in rows)
    return {(r.email, r.source_seq): r for r in rows}


def test_statuses_count_inside_plans_other_than_trials(spark):
    types = [
        ("ann", 1, "2 mo trial - Status: New_0", "2 mo trial", day(1, 1), day(2, 1)),
        ("ann", 2, "Carrot Plan - Status: New_1", "carrot", day(2, 2), day(6, 1)),
        ("ann", 3, "Partner - Status: New_2", "park slope", day(6, 2), day(9, 1)),
    ]
    statuses = [
        ("ann", 10, "Status changed from New to Active_0", "technical activation", day(1, 15), day(2, 20)),  # in the trial
        ("ann", 11, "Status changed from Active to General Leave_1", "general leave", day(3, 1), day(4, 1)),
        ("ann", 12, "Status changed from Active to Expired_2", "trial expiration", day(3, 5), day(4, 1)),
        ("ann", 13, "Status changed to Expired_3", "cancelled", day(3, 6), day(4, 1)),
        ("ann", 14, "Status changed from General Leave to Active_4", "winback", day(6, 1), day(7, 1)),  # on the plan's last instant
        ("ann", 15, "Status changed to Cancelled_5", "cancelled", day(6, 1, 5), day(7, 1)),  # between two plans
        ("ann", 16, "Status changed to Cancelled_6", "cancelled", day(7, 1), day(8, 1)),
        ("bo", 17, "Status changed to Cancelled_0", "cancelled", day(7, 1), day(8, 1)),  # no plan at all
    ]
    got = journey(spark, types, statuses)
    assert {k: (r.activity_calc, r.mem_type, r.row_num) for k, r in got.items()} == {
        ("ann", 2): ("initial enrollment", "carrot", 1),
        ("ann", 11): ("general leave", "carrot", 2),
        ("ann", 14): ("winback", "carrot", 3),
        ("ann", 16): ("cancelled", "park slope", 4),
    }
    # Only an enrolment is shortened to 24 hours before the next row.
    assert got["ann", 2].lead_date == day(2, 29) and got["ann", 11].lead_date == day(4, 1)
    assert journey(spark, types, statuses, exclusive=True)["ann", 11].lead_date == day(5, 31)


def test_states_and_texts_of_plan_rows(spark):
    types = [
        ("cy", 1, "Lettuce Plan - Status: Cancelled_0", "lettuce", day(1, 1), day(2, 1)),
        ("cy", 2, "Lettuce Plan - Status: Deceased_1", "lettuce", day(2, 2), day(3, 1)),
        ("cy", 3, "Apple Plan - Status: Deactivated_2", "apple", day(3, 2), day(4, 1)),
        ("cy", 4, "Type changed from Apple Plan to Carrot Plan_3", "carrot", day(4, 2), day(5, 1)),
        ("di", 5, "Avocado Plan - Status: General Leave_0", "avocado", day(1, 1), day(5, 1)),
        ("ed", 6, "Avocado Plan - Status: New_0", "avocado", day(1, 1), day(5, 1)),
    ]
    statuses = [("cy", 7, "Status changed from New to Suspended_0", "suspended", day(1, 5), day(5, 1))]
    got = journey(spark, types, statuses)
    assert [got["cy", k].activity_calc for k in (1, 7, 2, 3, 4)] == ["cancelled", "suspended", "cancelled", "deactivated", "initial enrollment"]
    assert [got["cy", k].mt_cancel_flag for k in (1, 7, 2)] == ["Y", "Y", "N"]
    assert [got["cy", k].text_status_indicator for k in (1, 3, 4)] == ["Cancelled", "Deactivated", None]
    assert got["di", 5].activity_calc == "deactivate"  # a member's only row, which ends at once
    assert got["ed", 6].activity_calc == "initial enrollment" and got["ed", 6].lead_date == day(5, 1)


def test_plan_and_status_rows_are_shuffled_by_member_together(spark):
    types = [("ann", 1, "Carrot Plan - Status: New_0", "carrot", day(1, 1), day(6, 1))]
    statuses = [("ann", 2, "Status changed from Active to General Leave_0", "general leave", day(3, 1), day(4, 1))]
    plan = member_journey(intervals(spark, types), intervals(spark, statuses))._jdf.queryExecution().executedPlan().toString()
    # One shuffle of all rows; the others move summaries of the members who are split.
    assert plan.count("Exchange hashpartitioning(email") == 10, plan


def test_changes_between_two_journeys(spark):
    schema = "email string, start_dt timestamp_ntz, lead_date timestamp_ntz, mem_type string, activity_calc string"
    old_end, new_end = day(8, 2), day(9, 2)
    old = [
        ("ann", day(1, 1), old_end, "carrot", "winback"),  # stays open
        ("bo", day(1, 1), old_end, "apple", "winback"),  # is closed by a new row
        ("cy", day(1, 1), day(2, 1), None, "cancelled"),
        ("cy", day(1, 1), day(2, 1), None, "cancelled"),
        ("di", day(1, 1), day(2, 1), "apple", "winback"),
    ]
    new = [
        ("ann", day(1, 1), new_end, "carrot", "winback"),
        ("bo", day(1, 1), day(8, 9), "apple", "winback"),
        ("bo", day(8, 10), new_end, "apple", "cancelled"),
        ("cy", day(1, 1), day(2, 1), None, "cancelled"),
    ]
    changes = journey_changes(spark.createDataFrame(old, schema), old_end, spark.createDataFrame(new, schema), new_end)
    assert sorted((r.email, r.start_dt, str(r.end_dt), r.change) for r in changes.collect()) == [
        ("bo", day(1, 1), "2024-08-09 00:00:00", "added"),
        ("bo", day(1, 1), "None", "removed"),
        ("bo", day(8, 10), "None", "added"),
        ("di", day(1, 1), "2024-02-01 00:00:00", "removed"),
    ]
    assert "SortAggregate" not in changes._jdf.queryExecution().executedPlan().toString()
