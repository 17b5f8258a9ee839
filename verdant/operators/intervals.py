"""Validity intervals built from classified plan and status events.

An interval runs from an event's start to 24 hours before the member's next
event of the same kind (it may end before it starts when two events fall within
a day); the member's last interval runs to the run time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import ts_lit
from verdant.functions.rules import (
    AS_OF,
    DEFAULT_RULES,
    SIX_MONTH_TRIAL_DAYS,
    TRIAL_POLICY_CHANGE,
    TWO_MONTH_TRIAL_DAYS_AFTER,
    TWO_MONTH_TRIAL_DAYS_BEFORE,
    Rules,
)
from verdant.functions.sequencing import BUCKET, key_aggregates, ordered_within

STATUS_INTERVAL_COLUMNS = (
    "email",
    "source_seq",
    "type",
    "type_raw",
    "type_clean",
    "start_dt",
    "lead_date",
    "ingest_date",
)
TYPE_INTERVAL_COLUMNS = STATUS_INTERVAL_COLUMNS + ("trial_expiration", "latest_trial")


def restitch_ends(rows: DataFrame, last_end: Column) -> DataFrame:
    """lead_date = next start (by start_dt, source_seq) minus 24 hours, or `last_end`."""
    nexted = ordered_within(rows, ["email"], ["start_dt", "source_seq"], leads={"_next_start": "start_dt"})
    return nexted.withColumn(
        "lead_date", F.coalesce(F.timestamp_add("HOUR", F.lit(-24), F.col("_next_start")), last_end)
    ).drop("_next_start")


def trial_expiration(type_clean: Column, start_dt: Column) -> Column:
    """End of a trial: 180 days for a six-month trial; 30 days for a two-month
    trial started before the policy change, 60 after; null for other plans."""
    two_month_days = F.when(start_dt < ts_lit(TRIAL_POLICY_CHANGE), F.lit(TWO_MONTH_TRIAL_DAYS_BEFORE)).otherwise(
        F.lit(TWO_MONTH_TRIAL_DAYS_AFTER)
    )
    return F.when(type_clean == "6 mo trial", F.timestamp_add("DAY", F.lit(SIX_MONTH_TRIAL_DAYS), start_dt)).when(
        type_clean == "2 mo trial", F.timestamp_add("DAY", two_month_days, start_dt)
    )


def attach_latest_trial(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Put the member's latest-starting trial (start_dt, type_clean) on all their rows."""
    is_trial = F.col("type_clean").isin(list(rules.trials))
    latest = F.max(F.when(is_trial, F.struct("start_dt", "source_seq", "type_clean")))
    with_latest = key_aggregates(types, ["email"], {"_latest": latest})
    return with_latest.withColumn(
        "latest_trial",
        F.when(
            F.col("_latest").isNotNull(),
            F.struct(F.col("_latest.start_dt").alias("start_dt"), F.col("_latest.type_clean").alias("type_clean")),
        ),
    ).drop("_latest")


def with_trial_columns(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = types.withColumn("trial_expiration", trial_expiration(F.col("type_clean"), F.col("start_dt")))
    return attach_latest_trial(out, rules)


def build_status_intervals(status_events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Status validity intervals; plan events play no part."""
    stitched = restitch_ends(status_events, ts_lit(as_of))
    return stitched.withColumn("ingest_date", ts_lit(as_of)).select(*STATUS_INTERVAL_COLUMNS, BUCKET)


def build_type_intervals(type_events: DataFrame, as_of: datetime = AS_OF, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan validity intervals with trial expiry and the member's latest trial."""
    stitched = restitch_ends(type_events, ts_lit(as_of)).withColumn("ingest_date", ts_lit(as_of))
    return with_trial_columns(stitched, rules).select(*TYPE_INTERVAL_COLUMNS, BUCKET)


def backfill_latest_trial(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stand-alone expiry rule: non-trial rows get the member's trial with the
    greatest (trial_expiration, start_dt, source_seq); trial rows get null."""
    is_trial = F.col("type_clean").isin(list(rules.trials))
    best = F.max(F.when(is_trial, F.struct("trial_expiration", "start_dt", "source_seq", "type_clean")))
    with_best = key_aggregates(types, ["email"], {"_best": best})
    value = F.struct(F.col("_best.start_dt").alias("start_dt"), F.col("_best.type_clean").alias("type_clean"))
    return with_best.select(
        "source_seq",
        "email",
        "type_clean",
        "start_dt",
        F.when(~is_trial & F.col("_best").isNotNull(), value).alias("latest_trial_by_expiry"),
    )
