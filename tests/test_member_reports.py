"""Member and shopper reports on hand-written rows. All people and addresses are made up."""

from __future__ import annotations

import random
from datetime import date, datetime

from pyspark.sql import functions as F

from verdant.operators.cleaning import credit_by_account_rule
from verdant.operators.flows import trial_conversion_flow
from verdant.operators.population import head_count_restatement
from verdant.operators.quality import new_plan_members_by_month
from verdant.operators.spells import leave_path_counts, membership_spells
from verdant.plans import catalog, jobs
from verdant.sources.schemas import table_path

END = datetime(2024, 12, 31, 12)


def on(month: int, day: int, hour: int = 0) -> datetime:
    return datetime(2024, month, day, hour)


def journey(spark, members: dict[str, list[tuple[datetime, str]]]):
    """Journey rows from each member's states in order; a row lasts until the next one."""
    rows = []
    for email, states in members.items():
        for k, (start, state) in enumerate(states):
            end = states[k + 1][0] if k + 1 < len(states) else END
            rows.append((email, start, end, state, k + 1, len(rows), start.date().replace(day=1)))
    return spark.createDataFrame(
        rows, "email string, start_dt timestamp_ntz, lead_date timestamp_ntz, activity_calc string, row_num long, source_seq long, month_bucket date"
    )


MEMBERS = {
    # Plan changes and active states in a row are one stretch.
    "ann": [(on(1, 1), "initial enrollment"), (on(1, 1), "initial enrollment"), (on(3, 1), "technical activation"), (on(3, 11), "general leave"),
            (on(4, 1), "medical leave"), (on(5, 1, 6), "winback")],
    "bo": [(on(2, 1), "cancelled"), (on(2, 2), "suspended")],
    "cy": [(on(2, 1), "general leave"), (on(2, 9), "cancelled"), (on(2, 9), "winback"), (on(2, 9), "general leave"), (on(2, 9), "winback"), (on(6, 1), "parental leave")],
    "di": [(on(12, 31), "winback")],
}


def test_membership_spells(spark):
    got = sorted(tuple(r) for r in membership_spells(journey(spark, MEMBERS), END).collect())
    assert got == [
        ("ann", 1, on(1, 1), on(3, 11), "general leave", 70),
        ("ann", 2, on(5, 1, 6), None, None, 244),
        ("cy", 1, on(2, 9), on(2, 9), "general leave", 0),
        ("cy", 2, on(2, 9), on(6, 1), "parental leave", 113),
        ("di", 1, on(12, 31), None, None, 0),
    ]


def test_leave_paths_never_overlap(spark):
    again = MEMBERS | {"ed": [(on(1, 1), "general leave"), (on(2, 1), "winback"), (on(3, 1), "general leave"), (on(4, 1), "winback")]}
    got = {tuple(r.path): (r.returned, r.absences, r.members) for r in leave_path_counts(journey(spark, again)).collect()}
    assert got == {
        ("general leave", "medical leave", "winback"): (True, 1, 1),
        ("general leave", "cancelled", "winback"): (True, 1, 1),
        ("general leave", "winback"): (True, 3, 2),
        ("parental leave",): (False, 1, 1),
    }


def test_activity_is_credited_by_the_account_list(spark):
    activity = [
        (1, "Office@Example.org ", "ann@example.org"),  # entered by staff for a member
        (2, "office@example.org", " "),  # by staff for nobody
        (3, "bo@example.org", "ann@example.org"),  # by a member
        (4, None, "DESK@example.org"),
        (5, "desk@example.org", "ann@example.org"),  # a listed account that isn't staff
        (6, None, None),
    ]
    accounts = [(9, "office@example.org", "shared"), (2, " OFFICE@example.org", "staff"), (3, "desk@example.org", "shared"), (4, "", "test")]
    got = credit_by_account_rule(
        spark.createDataFrame(activity, "source_seq long, source_email string, target_email string"),
        spark.createDataFrame(accounts, "account_id long, email string, kind string"),
    )
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "ann@example.org", "office@example.org", None),
        (2, None, "office@example.org", None),
        (3, "bo@example.org", None, None),
        (4, "desk@example.org", None, "shared"),
        (5, "desk@example.org", None, "shared"),
        (6, None, None, None),
    ]


def test_a_late_event_restates_earlier_days(spark):
    before = {"ann": [(on(1, 1), "initial enrollment")], "bo": [(on(1, 1), "initial enrollment")]}
    after = before | {"ann": [(on(1, 1), "initial enrollment"), (on(1, 5, 3), "general leave")]}
    found = head_count_restatement(journey(spark, before), journey(spark, after), date(2024, 1, 7)).collect()
    assert sorted((str(r.calendar_date), r.measure, r.reported, r.restated, r.change) for r in found) == [
        ("2024-01-06", "active_cnts", 2, 1, -1), ("2024-01-06", "general_leave", 0, 1, 1),
        ("2024-01-07", "active_cnts", 2, 1, -1), ("2024-01-07", "general_leave", 0, 1, 1),
    ]


def test_sign_ups_and_trial_conversions(spark):
    schema = "email string, type_raw string, type_clean string, start_dt timestamp_ntz"
    first = [("ann", "Carrot - Status: New_0", "carrot", on(1, 1)), ("ann", "Carrot - Status: NEW_1", "carrot", on(1, 9)), ("bo", "Changed", "carrot", on(1, 9))]
    second = [("bo", "Carrot - Status: New_0", "carrot", on(1, 9)), ("bo", "Apple - new_1", "apple", on(2, 9))]
    got = new_plan_members_by_month(spark.createDataFrame(first, schema), spark.createDataFrame(second, schema))
    assert sorted(tuple(r) for r in got.collect()) == [("2024-01", "carrot", 1, 1), ("2024-02", "apple", 0, 1)]

    months = [date(2024, 1, 31), date(2024, 2, 29)]
    flows = spark.createDataFrame([(m, 7, 0) for m in months], "month_end date, leave long, trial_conversion long")
    enrolled = "initial enrollment"
    members = [
        (months[0], "ann", enrolled, "None", on(1, 31, 23)),
        (months[0], "bo", enrolled, "None", on(2, 1)),  # the trial came later
        (months[0], "cy", enrolled, "None", None),  # never had a trial
        (months[0], "di", enrolled, "winback", on(1, 1)),
        (months[0], "ed", "winback", "None", on(1, 1)),
    ]
    rows = spark.createDataFrame(members, "current_month date, email string, curr_activity_calc string, prev_activity_calc string, last_trial_start timestamp_ntz")
    assert sorted(tuple(r) for r in trial_conversion_flow(flows, rows).collect()) == [(months[0], 7, 1), (months[1], 7, 0)]


def test_exported_call_list_reads_back(spark, data_dir):
    root = str(data_dir / "sf0.001")
    found, path = jobs.lapsed_shoppers_job(spark, catalog.refreshed(spark, root), table_path(root, "shop_visits"), table_path(root, "contact_directory"))
    back = spark.read.option("header", True).csv(path)
    assert path.endswith("lapsed_shoppers_20250802") and back.columns == found.columns
    assert {(r.email, int(r.trips), r.phone) for r in back.collect()} == {(r.email, r.trips, r.phone) for r in found.collect()} != set()


def test_repeated_matrix_pairs_are_reported(spark, data_dir, caplog):
    path = table_path(str(data_dir / "sf0.001"), "flow_matrix")
    matrix = jobs.flow_matrix(spark, path)
    assert matrix.duplicates.count() == 1
    assert matrix.cells.groupBy("curr_state", "prev_state", "category").count().filter(F.col("count") > 1).isEmpty()
