"""Stages of membership, from trial to owner: a timeline for each person, daily counts, and the profile table.

A person's latest plan, trial or journey row decides their stage until the next one starts, so the
timeline is one ordered pass over the rows and has at most two pieces for each of them.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, first_covered_day, member_key, ts_lit
from verdant.functions.rules import AS_OF, CALENDAR_START, DEFAULT_RULES, INACTIVE, Rules
from verdant.functions.sequencing import BUCKET, key_aggregates, ordered_within, running_max
from verdant.operators.population import calendar_days

STAGES = ("trial", "expired trial", "on leave", "cancelled membership", "partner member", "converted member owner", "active member owner")
ORDER = ("start_dt", "source_seq")


def stage_timeline(journey: DataFrame, types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(email, stage, since, until): `until` is exclusive, and null for a person's current stage."""
    is_trial = F.col("plan").isin(list(rules.trials))
    plans = types.select("email", BUCKET, *ORDER, F.col("type_clean").alias("plan"), "trial_expiration")
    trials = running_max(plans.filter(is_trial), ["email"], ORDER, "trial_expiration", "trial_end").drop("trial_expiration")
    partners = plans.filter(F.col("plan").isin(list(rules.partner))).drop("trial_expiration")
    owned = journey.select("email", BUCKET, *ORDER, F.col("mem_type").alias("plan"), F.col("activity_calc").alias("state"), F.lit(True).alias("in_journey"))
    rows = owned.unionByName(trials, allowMissingColumns=True).unionByName(partners, allowMissingColumns=True)
    firsts = {"first_trial": F.min(F.when(is_trial, F.col("start_dt"))), "first_owned": F.min(F.when(F.col("in_journey"), F.col("start_dt")))}
    rows = ordered_within(key_aggregates(rows, ["email"], firsts), ["email"], ORDER, leads={"until": "start_dt"})

    settled = (
        F.when(F.col("state").isin(list(INACTIVE)), F.when(F.col("state").contains("leave"), "on leave").otherwise("cancelled membership"))
        .when(F.col("plan").isin(list(rules.partner)), "partner member")
        .when(F.col("first_trial") < F.col("first_owned"), "converted member owner")
        .otherwise("active member owner")
    )

    def piece(stage: Column, since: Column, until: Column) -> Column:
        return F.struct(stage.alias("stage"), since.alias("since"), until.alias("until"))

    start, until, end = F.col("start_dt"), F.col("until"), F.col("trial_end")
    running = piece(F.lit("trial"), start, F.least(until, end))
    expired = piece(F.lit("expired trial"), F.greatest(start, end), until)
    pieces = F.when(is_trial & F.col("in_journey").isNull(), F.array(running, expired)).otherwise(F.array(piece(settled, start, until)))
    return rows.select("email", F.explode(pieces).alias("p")).select("email", "p.*").filter("until is null or since < until")


def stage_at(timeline: DataFrame, moment: datetime) -> DataFrame:
    """(email, stage) of everyone who has a stage at that moment."""
    at = ts_lit(moment)
    return timeline.filter((F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at))).select("email", "stage")


def daily_lifecycle_stages(timeline: DataFrame, start: date = CALENDAR_START, end: date = AS_OF.date()) -> DataFrame:
    """People in each stage at the midnight of each day in [start, end]; everyone is in one stage at a time.

    Each piece of the timeline adds one on its first day and takes it back after its last."""
    spans = timeline.select(
        "stage",
        F.greatest(first_covered_day("since"), date_lit(start)).alias("first"),
        F.coalesce(first_covered_day("until"), F.date_add(date_lit(end), 1)).alias("after"),
    ).filter("first < after")
    edges = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("n")), F.struct(F.col("after").alias("day"), F.lit(-1).alias("n"))))
    changes = spans.select("stage", edges.alias("e")).groupBy("stage", F.col("e.day").alias("calendar_date")).agg(F.sum("e.n").alias("n"))
    days = calendar_days(timeline.sparkSession, start, end).select("calendar_date", F.explode(F.array(*map(F.lit, STAGES))).alias("stage"))
    so_far = Window.partitionBy("stage").orderBy("calendar_date")  # one row for each day
    counted = days.join(changes, ["calendar_date", "stage"], "left").withColumn("members", F.coalesce(F.sum("n").over(so_far), F.lit(0)))
    return counted.filter("members > 0").select("calendar_date", "stage", "members")


def member_profile(
    timeline: DataFrame, types: DataFrame, visits: DataFrame, contacts: DataFrame, roster: DataFrame, failures: DataFrame,
    as_of: datetime = AS_OF, rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One row per known person with stage, plan, trials, visits, failed payments and contact details.

    Each source is first reduced to one row per address, so none multiplies another's counts; they
    then meet in a single grouping."""
    plans = types.groupBy("email").agg(
        F.max_by("type_clean", F.struct(*ORDER)).alias("plan"), F.count_if(F.col("type_clean").isin(list(rules.trials))).alias("trials")
    )
    trips = visits.select("email", "visit_ts").distinct().groupBy("email").agg(F.count("visit_ts").alias("trips"), F.max("visit_ts").alias("last_visit"))
    failed = failures.groupBy(member_key("donor_email").alias("email")).agg(
        F.count(F.lit(1)).alias("failed_payments"),
        F.sum("amount").cast("decimal(22,2)").alias("failed_amount"),
        F.max("date_received").cast("timestamp_ntz").alias("last_failure"),
    )
    listed = roster.select(member_key("email").alias("email"), F.lit(True).alias("on_roster")).distinct()
    parts = [plans, trips, failed, listed, contacts.select("email", "contact_name", "phone"), stage_at(timeline, as_of)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    wanted = ("contact_name", "phone", "stage", "plan", "trials", "trips", "last_visit", "failed_payments", "failed_amount", "last_failure", "on_roster")
    merged = rows.filter("email <> ''").groupBy("email").agg(*(F.max(c).alias(c) for c in wanted))
    return merged.fillna(0, ["trials", "trips", "failed_payments", "failed_amount"]).fillna(False, ["on_roster"])
