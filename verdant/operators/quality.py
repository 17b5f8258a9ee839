"""Data-quality checks and reconciliations; each returns a DataFrame of findings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import covers, date_lit, epoch_micros, member_key, week_start_sunday, year_month
from verdant.functions.rules import ACTIVE, FULL
from verdant.functions.sequencing import key_aggregates


def profile_table(df: DataFrame, key: str = "email", ts: str = "activity_ts") -> DataFrame:
    """Rows, distinct members, time range and rows per member."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("members"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
    ).withColumn("rows_per_member_mean", (F.col("rows") / F.col("members")).cast("double"))


def value_distribution(df: DataFrame, column: str = "activity_type", top: int = 15) -> DataFrame:
    """The `top` most frequent values of a column (null counted as a value; ties
    by value, null first), with the number of distinct non-null values and the
    distinct subjects per value."""
    per_value = df.groupBy(F.col(column).cast("string").alias("value")).agg(
        F.count(F.lit(1)).alias("freq"), F.count_distinct("subject").alias("subjects")
    )
    ranked = per_value.orderBy(F.col("freq").desc(), F.col("value").asc_nulls_first()).limit(top)
    distinct_values = df.agg(F.count_distinct(column)).scalar()
    return ranked.select("value", "freq", distinct_values.alias("distinct_values"), "subjects")


def render_key(columns: Sequence[Column]) -> Column:
    """Key values joined by '|', null rendered as ''."""
    return F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])


def duplicate_keys(table_name: str, df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Key values occurring more than once (nulls equal), with their counts."""
    named = df.select(*[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    cols = [F.col(f"_k{i}") for i in range(len(keys))]
    return (
        named.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), render_key(cols).alias("key"), "occurrences")
    )


GRAINS = {"minute": "minute", "day": "day"}


def simultaneous_entries(intervals: DataFrame, grain: str = "minute") -> DataFrame:
    """Interval rows sharing a member and a start truncated to the grain."""
    unit = GRAINS[grain]
    keyed = intervals.withColumn("_at", F.date_trunc(unit, "start_dt"))
    groups = (
        keyed.groupBy("email", "_at").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    )
    return keyed.join(groups, ["email", "_at"]).select("email", "source_seq", "start_dt", "type_clean", "group_size")


def trace_to_source(clashes: DataFrame, raw_checked: DataFrame) -> DataFrame:
    """Who entered each clashing row: raw rows of the same member and time whose
    subject equals the row's type_raw less its '_n' suffix."""
    left = clashes.select(
        "source_seq",
        "email",
        F.col("start_dt").alias("_ts"),
        F.regexp_replace("type_raw", r"_[0-9]+$", "").alias("_subject"),
    )
    right = raw_checked.select(
        "email",
        F.col("activity_ts").alias("_ts"),
        F.col("subject").alias("_subject"),
        F.col("source_seq").alias("raw_seq"),
        "source_email",
        "assignee_name",
    )
    return left.join(right, ["email", "_ts", "_subject"], "left").select(
        "source_seq", "raw_seq", "source_email", "assignee_name"
    )


def compare_extracts(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows per Sunday-start week and activity type in two extracts, for weeks
    inside both extracts' time ranges."""

    def weekly(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(week_start_sunday("activity_ts").alias("week"), "activity_type").agg(
            F.count(F.lit(1)).alias(name)
        )

    a_lo, a_hi = a.agg(F.min("activity_ts")).scalar(), a.agg(F.max("activity_ts")).scalar()
    b_lo, b_hi = b.agg(F.min("activity_ts")).scalar(), b.agg(F.max("activity_ts")).scalar()
    joined = weekly(a, "rows_a").join(weekly(b, "rows_b"), ["week", "activity_type"], "full")
    lo, hi = F.to_date(F.greatest(a_lo, b_lo)), F.to_date(F.least(a_hi, b_hi))
    return (
        joined.filter((F.col("week") >= lo) & (F.date_add("week", 6) <= hi))
        .select(
            "week",
            "activity_type",
            F.coalesce("rows_a", F.lit(0)).alias("rows_a"),
            F.coalesce("rows_b", F.lit(0)).alias("rows_b"),
        )
    )


def interval_anomalies(journey: DataFrame) -> DataFrame:
    """Inverted journey rows per whole hours of inversion; hours = -1 counts normal rows."""
    inverted = F.col("lead_date") < F.col("start_dt")
    hours = F.floor((epoch_micros("start_dt") - epoch_micros("lead_date")) / F.lit(3_600_000_000))
    return journey.groupBy(F.when(inverted, hours).otherwise(F.lit(-1)).cast("bigint").alias("hours")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def journey_coverage(types: DataFrame, journey: DataFrame) -> DataFrame:
    """Members with a full-plan row in history but no journey row."""
    full = types.filter(F.col("type_clean").isin(list(FULL))).select("email").distinct()
    return full.join(journey.select("email").distinct(), "email", "left_anti")


def conflicting_enrollments(journey: DataFrame) -> DataFrame:
    text = F.lower("type_raw")
    return journey.filter(
        (F.col("activity_calc") == "initial enrollment")
        & (F.col("total_rows") > 1)
        & (text.contains("cancelled") | text.contains("deactivated"))
    ).select("email", "source_seq", "start_dt", "type_raw", "total_rows")


def _active_on(day: date) -> Column:
    return covers("start_dt", "lead_date", date_lit(day)) & F.col("activity_calc").isin(list(ACTIVE))


def inactive_member_history(journey: DataFrame, day: date) -> DataFrame:
    """All journey rows of members with no active row covering `day`."""
    marked = key_aggregates(journey, ["email"], {"_active": F.count_if(_active_on(day))})
    return marked.filter(F.col("_active") == 0).select("email", "source_seq", "start_dt", "lead_date", "activity_calc")


def reconcile_roster(journey: DataFrame, roster: DataFrame, day: date, skip_type: str = "Zucchini Plan") -> DataFrame:
    """Roster members the journey lacks ('missing') or shows without an active row
    on `day` ('inactive'), with their last journey row."""
    people = (
        roster.select("contact_id", member_key("email").alias("email"), F.trim("membership_type").alias("membership_type"))
        .filter(F.col("email").isNotNull() & ~F.col("membership_type").eqNullSafe(F.lit(skip_type)))
        .groupBy("email")
        .agg(F.min(F.struct("contact_id", "membership_type")).alias("_r"))
        .select("email", F.col("_r.membership_type").alias("membership_type"))
    )
    summary = journey.groupBy("email").agg(
        F.count_if(_active_on(day)).alias("_active"),
        F.max(F.struct("start_dt", "source_seq", "activity_calc")).alias("_last"),
    )
    joined = people.join(summary, "email", "left")
    finding = F.when(F.col("_last").isNull(), F.lit("missing")).when(F.col("_active") == 0, F.lit("inactive"))
    return joined.select(
        "email",
        "membership_type",
        finding.alias("finding"),
        F.col("_last.activity_calc").alias("last_state"),
        F.col("_last.start_dt").alias("last_start"),
    ).filter(F.col("finding").isNotNull())


def reconcile_reports(memberships: DataFrame, signups: DataFrame, by_day: bool = False) -> DataFrame:
    """Membership-report rows matched to sign-up activity by e-mail (and day)."""
    left = memberships.filter(F.col("email").isNotNull()).select("email", F.to_date("start_date").alias("_day"))
    right = signups.select("email", F.to_date("activity_ts").alias("_day"))
    keys = ["email", "_day"] if by_day else ["email"]
    left_keys, right_keys = left.select(*keys).distinct(), right.select(*keys).distinct()
    rows = F.count(F.lit(1))
    matched = left.join(right_keys, keys, "left_semi").agg(rows).scalar()
    unmatched = left.join(right_keys, keys, "left_anti").agg(rows).scalar()
    unmatched_right = right.join(left_keys, keys, "left_anti").agg(rows).scalar()
    return memberships.sparkSession.range(1).select(
        matched.alias("matched_left"), unmatched.alias("unmatched_left"), unmatched_right.alias("unmatched_right")
    )


def type_status_crosstab(memberships: DataFrame, min_count: int = 10) -> DataFrame:
    return (
        memberships.groupBy("membership_type", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > min_count)
    )


def new_plan_members_by_month(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct members who signed up newly for a plan, per month, in the plan intervals of two extracts."""
    a, b = (
        types.filter(F.lower("type_raw").contains("new")).select(
            year_month("start_dt").alias("month"),
            F.col("type_clean").alias("plan"),
            F.when(F.lit(first), F.col("email")).alias("a"),
            F.when(F.lit(not first), F.col("email")).alias("b"),
        )
        for types, first in ((a, True), (b, False))
    )
    # Distinct first, so that each grouping combines before it shuffles.
    members = a.unionByName(b).distinct()
    return members.groupBy("month", "plan").agg(F.count("a").alias("members_log"), F.count("b").alias("members_update"))
