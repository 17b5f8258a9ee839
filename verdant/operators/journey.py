"""The member journey: full-plan intervals and the status intervals that fall
inside a member's non-trial plans, stacked into one table with a derived
activity state per row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, member_key, ts_lit
from verdant.functions.rules import DEFAULT_RULES, SINGLE_RECORD_ENDINGS, Rules
from verdant.functions.sequencing import BUCKET, carry_last_anchor, ordered_within, split_alike

JOURNEY_COLUMNS = (
    "email",
    "start_dt",
    "lead_date",
    "activity",
    "mem_type",
    "type_raw",
    "mt_cancel_flag",
    "activity_calc",
    "text_status_indicator",
    "row_num",
    "total_rows",
    "source_seq",
)


def cancel_flag(type_raw: Column) -> Column:
    return F.when(F.lower(type_raw).contains("cancelled"), F.lit("Y")).otherwise(F.lit("N"))


def status_indicator(type_raw: Column) -> Column:
    """Trimmed text after 'Status:' less the trailing _n sequence suffix."""
    after = F.regexp_extract(type_raw, r"Status:(.*)$", 1)
    return F.when(type_raw.contains("Status:"), F.trim(F.regexp_replace(after, r"_[0-9]+$", "")))


def plan_state(type_raw: Column) -> Column:
    return (
        F.when(type_raw.contains("Status: Cancelled") | type_raw.contains("Status: Deceased"), F.lit("cancelled"))
        .when(type_raw.contains("Status: Deactivated"), F.lit("deactivated"))
        .otherwise(F.lit("initial enrollment"))
    )


def plans_and_statuses(types: DataFrame, statuses: DataFrame, plan_filter: Column) -> DataFrame:
    """The plan rows selected by ``plan_filter``, and the status rows whose start lies in
    [start_dt, lead_date] of one of them, with that plan's fields in a struct column ``plan``.

    A member's plan intervals never overlap (each ends before the next plan
    event), so the only candidate for a status is the latest selected plan
    starting at or before it. That makes the interval join an as-of lookup in
    one ordered pass per (member, bucket), with no pairing of a member's rows.
    The plan rows come back from the same pass, so that both kinds can be
    ordered together where they already are.
    """
    anchors = types.filter(plan_filter).select(
        "email",
        BUCKET,
        F.col("start_dt").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("source_seq").alias("_seq"),
        F.lit(True).alias("_is_plan"),
        F.col("start_dt").alias("plan_start"),
        F.col("lead_date").alias("plan_end"),
        F.col("type_clean").alias("plan_type"),
        F.col("type_raw").alias("plan_raw"),
        F.col("source_seq").alias("plan_seq"),
        *[F.lit(None).cast(t).alias(c) for c, t in _STATUS_FIELDS],
    )
    probes = statuses.select(
        "email",
        BUCKET,
        F.col("start_dt").alias("_t"),
        F.lit(1).alias("_kind"),
        F.col("source_seq").alias("_seq"),
        F.lit(False).alias("_is_plan"),
        *[F.lit(None).cast(t).alias(c) for c, t in _PLAN_FIELDS],
        *[F.col(src).alias(c) for (c, _), src in zip(_STATUS_FIELDS, _STATUS_SOURCES)],
    )
    payload = [c for c, _ in _PLAN_FIELDS]
    looked_up = carry_last_anchor(
        anchors.unionByName(probes), ["email"], ["_t", "_kind", "_seq"], "_is_plan", payload, "plan"
    )
    return looked_up.filter(F.col("_is_plan") | (F.col("_t") <= F.col("plan.plan_end")))


def statuses_within_plans(types: DataFrame, statuses: DataFrame, plan_filter: Column) -> DataFrame:
    """Only the status rows of ``plans_and_statuses``."""
    return plans_and_statuses(types, statuses, plan_filter).filter(~F.col("_is_plan"))


_PLAN_FIELDS = (
    ("plan_start", "timestamp_ntz"),
    ("plan_end", "timestamp_ntz"),
    ("plan_type", "string"),
    ("plan_raw", "string"),
    ("plan_seq", "bigint"),
)
_STATUS_FIELDS = (
    ("s_start", "timestamp_ntz"),
    ("s_end", "timestamp_ntz"),
    ("s_type", "string"),
    ("s_raw", "string"),
    ("s_seq", "bigint"),
)
_STATUS_SOURCES = ("start_dt", "lead_date", "type_clean", "type_raw", "source_seq")


def member_journey(
    types: DataFrame, statuses: DataFrame, rules: Rules = DEFAULT_RULES, exclusive: bool = False
) -> DataFrame:
    """Stack full-plan rows and in-plan status rows and derive each row's state.

    Plan rows: full plans, state 'cancelled', 'deactivated' or 'initial enrollment'
    from their text. Status rows: statuses inside a non-trial plan, except
    trial-related states and moves to Expired; they keep their label. An
    enrolment followed by another row ends 24 hours before it (every row does
    with ``exclusive``). A member's only row, an enrolment whose status text is
    cancelled, deactivated, general leave or expired, becomes 'deactivate'.
    """
    types, statuses = split_alike("start_dt", types, statuses)
    is_trial_plan = F.col("type_clean").isin(list(rules.trials))
    usable_statuses = statuses.filter(
        ~F.lower("type_clean").contains("trial") & ~F.lower("type_raw").contains("to expired")
    )
    found = plans_and_statuses(types, usable_statuses, ~is_trial_plan)
    is_plan = F.col("_is_plan")

    def either(plan_value: Column | str, status_value: str) -> Column:
        plan_value = F.col(plan_value) if isinstance(plan_value, str) else plan_value
        return F.when(is_plan, plan_value).otherwise(F.col(status_value))

    stacked = found.filter(~is_plan | F.col("plan_type").isin(list(rules.full))).select(
        "email",
        BUCKET,
        F.col("_t").alias("start_dt"),
        either("plan_end", "s_end").alias("lead_date"),
        either("plan_type", "s_type").alias("activity"),
        either("plan_type", "plan.plan_type").alias("mem_type"),
        either("plan_raw", "s_raw").alias("type_raw"),
        cancel_flag(either("plan_raw", "plan.plan_raw")).alias("mt_cancel_flag"),
        either(plan_state(F.col("plan_raw")), "s_type").alias("activity_calc"),
        F.col("_seq").alias("source_seq"),
    ).withColumn("text_status_indicator", status_indicator(F.col("type_raw")))
    ordered = ordered_within(
        stacked,
        ["email"],
        ["start_dt", "source_seq"],
        number="row_num",
        number_base=1,
        leads={"_next_start": "start_dt"},
        total="total_rows",
    )
    shortened = F.timestamp_add("HOUR", F.lit(-24), F.col("_next_start"))
    closes = F.col("_next_start").isNotNull()
    if not exclusive:
        closes = closes & (F.col("activity_calc") == "initial enrollment")
    recode = (
        (F.col("total_rows") == 1)
        & (F.col("activity_calc") == "initial enrollment")
        & F.lower(F.trim("text_status_indicator")).isin(list(SINGLE_RECORD_ENDINGS))
    )
    return ordered.withColumns(
        {
            "lead_date": F.when(closes, shortened).otherwise(F.col("lead_date")),
            "activity_calc": F.when(recode, F.lit("deactivate")).otherwise(F.col("activity_calc")),
        }
    ).select(*JOURNEY_COLUMNS, BUCKET)


def prevailing_status_view(types: DataFrame, statuses: DataFrame) -> DataFrame:
    """Older journey view: status values for statuses inside any plan interval,
    plus every plan row with its own values; distinct rows."""
    matched = statuses_within_plans(types, statuses, F.lit(True)).select(
        "email",
        F.col("s_start").alias("start_dt"),
        F.col("s_end").alias("lead_date"),
        F.col("s_type").alias("state"),
        F.lit("status").alias("origin"),
    )
    plans = types.select(
        "email", "start_dt", "lead_date", F.col("type_clean").alias("state"), F.lit("type").alias("origin")
    )
    return matched.unionByName(plans).distinct()


def member_history(
    journey: DataFrame, members: DataFrame | Sequence[str], window_from: date, window_to: date
) -> DataFrame:
    """Journey rows of chosen members whose interval overlaps [from, to], in order.

    ``members`` is a list of e-mails or a DataFrame with an ``email`` column;
    both are compared after trim and lower-case.
    """
    if isinstance(members, DataFrame):
        chosen = members.select(member_key("email").alias("email")).filter(F.col("email").isNotNull()).distinct()
        rows = journey.join(chosen, "email", "left_semi")
    else:
        wanted = sorted({m.strip().lower() for m in members})
        rows = journey.filter(F.col("email").isin(wanted))
    overlaps = (F.col("start_dt") < date_lit(window_to).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")) & (
        F.col("lead_date") >= date_lit(window_from).cast("timestamp_ntz")
    )
    return (
        rows.filter(overlaps)
        .select("email", "start_dt", "lead_date", "activity_calc", "mem_type", "row_num")
        .orderBy("email", "row_num")
    )


def journey_changes(before: DataFrame, before_end: datetime, after: DataFrame, after_end: datetime) -> DataFrame:
    """Rows that only one of two journeys has: 'removed' are in `before`, 'added' in `after`.

    A row that reaches to its journey's own end is open: it ends nowhere, so it is no change when
    it merely stays open. Both journeys meet in one grouping, where nulls are equal."""
    compared = ["email", "start_dt", "end_dt", "mem_type", "activity_calc"]

    def rows(journey: DataFrame, end: datetime, added: int) -> DataFrame:
        closed = F.nullif(F.col("lead_date"), ts_lit(end))
        return journey.withColumn("end_dt", closed).select(*compared, F.lit(added).alias("added"))

    # Sides are numbers, which Spark groups by hashing; words would be sorted first.
    both = rows(before, before_end, 0).unionByName(rows(after, after_end, 1))
    sides = both.groupBy(*compared).agg(F.min("added").alias("_least"), F.max("added").alias("_most"))
    change = F.when(F.col("_most") == 1, F.lit("added")).otherwise(F.lit("removed"))
    return sides.filter("_least = _most").select(*compared, change.alias("change"))
