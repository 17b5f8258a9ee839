"""Trial starts, conversions and trial histories, over merged plan history
(``types``) and the member journey."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, year_month
from verdant.functions.rules import DEFAULT_RULES, TIER_RANKS, Rules
from verdant.functions.sequencing import BUCKET, next_anchor_after, ordered_within
from verdant.functions.expressions import epoch_micros, member_key

TRIAL_SINCE = date(2019, 6, 1)
ENROLMENT_SINCE = date(2020, 1, 1)


def is_trial(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("type_clean").isin(list(rules.trials))


def trial_rows(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return types.filter(is_trial(rules))


def monthly_trial_starts(types: DataFrame, since: date = TRIAL_SINCE) -> DataFrame:
    return (
        trial_rows(types)
        .filter(F.col("start_dt") >= date_lit(since).cast("timestamp_ntz"))
        .groupBy(year_month("start_dt").alias("month"))
        .agg(F.count_distinct("email").alias("members"))
    )


def trial_conversions(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Plan rows other than trials and partner plans, of members with a trial,
    with calendar days from the latest trial (negative when the plan came first)."""
    return types.filter(
        ~is_trial(rules) & ~F.col("type_clean").isin(list(rules.partner)) & F.col("latest_trial").isNotNull()
    ).select(
        "email",
        "source_seq",
        "type_clean",
        "start_dt",
        F.col("latest_trial.start_dt").alias("trial_start"),
        F.col("latest_trial.type_clean").alias("trial_type"),
        F.datediff(F.to_date("start_dt"), F.to_date("latest_trial.start_dt")).alias("days"),
    )


def conversion_rate_by_month(types: DataFrame) -> DataFrame:
    """Per month of trial starts: distinct starters, distinct converters credited
    to the month of their latest trial, and their ratio."""
    starters = trial_rows(types).groupBy(year_month("start_dt").alias("month")).agg(
        F.count_distinct("email").alias("starters")
    )
    converters = (
        trial_conversions(types)
        .groupBy(year_month("trial_start").alias("month"))
        .agg(F.count_distinct("email").alias("converters"))
    )
    return starters.join(converters, "month", "left").select(
        "month",
        "starters",
        F.coalesce("converters", F.lit(0)).alias("converters"),
        (F.coalesce("converters", F.lit(0)) / F.col("starters")).cast("double").alias("rate"),
    )


def trial_after_membership(types: DataFrame) -> DataFrame:
    """All plan rows of members who held a plan before their latest trial."""
    members = trial_conversions(types).filter(F.col("days") < 0).select("email").distinct()
    return types.join(members, "email", "left_semi").select("email", "source_seq", "type_clean", "start_dt", "lead_date")


def repeat_trials_by_year(types: DataFrame, since: date = TRIAL_SINCE) -> DataFrame:
    per_member = (
        trial_rows(types)
        .filter(F.col("start_dt") >= date_lit(since).cast("timestamp_ntz"))
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("n"), F.max("start_dt").alias("last"))
        .filter(F.col("n") > 1)
    )
    return per_member.groupBy(F.year("last").alias("year")).agg(F.count(F.lit(1)).alias("members"))


def trial_rollover_series(types: DataFrame) -> DataFrame:
    """Distinct members per month, trial type and sequence; only a member's second
    trial is a 'rollover'."""
    ranked = ordered_within(trial_rows(types), ["email"], ["start_dt", "source_seq"], number="_rank", number_base=1)
    return (
        ranked.withColumn("sequence", F.when(F.col("_rank") == 2, "rollover").otherwise("initial"))
        .groupBy(year_month("start_dt").alias("month"), "type_clean", "sequence")
        .agg(F.count_distinct("email").alias("members"))
    )


def superseded_trials(types: DataFrame, grain: str = "month") -> DataFrame:
    """Trials whose date is not that of the member's latest trial, per month or year."""
    fmt = {"month": "yyyy-MM", "year": "yyyy"}[grain]
    return (
        trial_rows(types)
        .filter(F.to_date("start_dt") != F.to_date("latest_trial.start_dt"))
        .groupBy(F.date_format("start_dt", fmt).alias("period"))
        .agg(F.count(F.lit(1)).alias("trials"))
    )


def trial_meta(types: DataFrame) -> DataFrame:
    """Per member with a trial: counts and last starts of each trial length, the
    days between those, the later type and its calendar-month expiry."""
    six, two = F.col("type_clean") == "6 mo trial", F.col("type_clean") == "2 mo trial"
    per_member = trial_rows(types).groupBy("email").agg(
        F.count_if(six).alias("six_mo_cnt"),
        F.count_if(two).alias("two_mo_cnt"),
        F.max(F.when(six, F.col("start_dt"))).alias("last_trial_start_6"),
        F.max(F.when(two, F.col("start_dt"))).alias("last_trial_start_2"),
    )
    l6, l2 = F.col("last_trial_start_6"), F.col("last_trial_start_2")
    last_type = F.when(l2.isNull() | (l6 > l2), F.lit("6 mo trial")).when(l6.isNull() | (l2 > l6), F.lit("2 mo trial"))
    expiry = F.when(last_type == "6 mo trial", F.timestamp_add("MONTH", F.lit(6), l6)).when(
        last_type == "2 mo trial", F.timestamp_add("MONTH", F.lit(2), l2)
    )
    return per_member.select(
        "email",
        "six_mo_cnt",
        "two_mo_cnt",
        "last_trial_start_6",
        "last_trial_start_2",
        F.abs(F.datediff(F.to_date(l6), F.to_date(l2))).alias("date_diff"),
        last_type.alias("last_trial_type"),
        expiry.alias("last_expiration_date"),
    )


def _member_trial_summary(types: DataFrame) -> DataFrame:
    return trial_rows(types).groupBy("email").agg(
        F.count(F.lit(1)).alias("trial_count"),
        F.max("start_dt").alias("last_trial_start"),
        F.max(F.col("type_clean") == "6 mo trial").alias("_had_six"),
    )


def enrollment_trial_origin(journey: DataFrame, types: DataFrame, since: date = ENROLMENT_SINCE) -> DataFrame:
    """Each enrolment since `since` with the member's trial count, last trial start
    and longest trial held ('no trial' when none)."""
    enrolments = journey.filter(
        (F.col("activity_calc") == "initial enrollment") & (F.col("start_dt") >= date_lit(since).cast("timestamp_ntz"))
    )
    summary = _member_trial_summary(types)
    return enrolments.join(summary, "email", "left").select(
        "email",
        "source_seq",
        "start_dt",
        F.coalesce("trial_count", F.lit(0)).cast("bigint").alias("trial_count"),
        "last_trial_start",
        F.when(F.col("_had_six"), F.lit("6 mo trial"))
        .when(F.col("trial_count") > 0, F.lit("2 mo trial"))
        .otherwise(F.lit("no trial"))
        .alias("trial_type"),
    )


def signup_trial_share(origin: DataFrame) -> DataFrame:
    """Enrolments per month and trial origin, and the month's share through a trial."""
    counts = origin.groupBy(year_month("start_dt").alias("month"), "trial_type").agg(
        F.count(F.lit(1)).alias("enrolments"),
    )
    month = Window.partitionBy("month")
    through_trial = F.sum(F.when(F.col("trial_type") != "no trial", F.col("enrolments")).otherwise(0)).over(month)
    return counts.select(
        "month",
        F.substring("month", 1, 4).cast("int").alias("year"),
        F.substring("month", 6, 2).cast("int").alias("month_num"),
        "trial_type",
        "enrolments",
        (through_trial / F.sum("enrolments").over(month)).cast("double").alias("trial_share"),
    )


def trial_outcomes(types: DataFrame, journey: DataFrame) -> DataFrame:
    """Each trial with the member's trial count and each enrolment of the member.

    By definition the output holds one row per (trial, enrolment) of a member."""
    trials = trial_rows(types)
    counts = trials.groupBy("email").agg(F.count(F.lit(1)).alias("member_trials"))
    enrolments = journey.filter(F.col("activity_calc") == "initial enrollment").select(
        "email", F.col("start_dt").alias("enrollment_start")
    )
    return (
        trials.join(counts, "email")
        .join(enrolments, "email", "left")
        .select(
            "email",
            F.col("source_seq").alias("trial_seq"),
            F.col("start_dt").alias("trial_start"),
            F.col("type_clean").alias("trial_type"),
            "member_trials",
            "enrollment_start",
        )
    )


def trial_journey_paths(types: DataFrame, depth: int = 3) -> DataFrame:
    """Member counts of the first `depth` plan steps of members who had a trial."""
    members = trial_rows(types).select("email").distinct()
    plans = types.join(members, "email", "left_semi")
    ranked = ordered_within(plans, ["email"], ["start_dt", "source_seq"], number="_step", number_base=1).filter(
        F.col("_step") <= depth
    )
    steps = ranked.groupBy("email").agg(
        *[F.max(F.when(F.col("_step") == k, F.col("type_clean"))).alias(f"step{k}") for k in range(1, depth + 1)]
    )
    return steps.groupBy(*[f"step{k}" for k in range(1, depth + 1)]).agg(F.count(F.lit(1)).alias("members"))


COHORTS = ("ever_trial", "trial_only", "trial_plus", "ever_partner")


def cohort_history(types: DataFrame, cohort: str = "ever_trial", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All plan rows of members in a cohort: ever on trial, trial only, trial plus
    other plans, or ever at a partner co-op."""
    trial, partner = is_trial(rules), F.col("type_clean").isin(list(rules.partner))
    flags = types.groupBy("email").agg(
        F.max(trial).alias("any_trial"), F.min(trial).alias("all_trial"), F.max(partner).alias("any_partner")
    )
    condition = {
        "ever_trial": F.col("any_trial"),
        "trial_only": F.col("all_trial"),
        "trial_plus": F.col("any_trial") & ~F.col("all_trial"),
        "ever_partner": F.col("any_partner"),
    }[cohort]
    members = flags.filter(condition).select("email")
    return types.join(members, "email", "left_semi").select("email", "source_seq", "type_clean", "start_dt", "lead_date")


def tier_rank(membership_type: Column) -> Column:
    expr = None
    for name, rank in TIER_RANKS:
        cond = membership_type == name
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr


def member_tier_sets(memberships: DataFrame) -> DataFrame:
    """The set of tier ranks each member has held; more than one means an upgrade."""
    ranked = memberships.select(
        member_key("email").alias("email"), tier_rank(F.trim("membership_type")).alias("rank")
    ).filter(F.col("email").isNotNull() & F.col("rank").isNotNull())
    return ranked.groupBy("email").agg(F.array_sort(F.collect_set(F.col("rank").cast("int"))).alias("tiers")).select(
        "email", "tiers", (F.size("tiers") > 1).alias("upgraded")
    )


def conversion_by_trial_path(types: DataFrame) -> DataFrame:
    """Conversion rate by month of first trial for members with two-month trials
    only, six-month only, or both ('extended')."""
    converted = (
        trial_conversions(types).filter(F.col("days") >= 0).select("email").distinct().withColumn("_conv", F.lit(True))
    )
    per_member = trial_rows(types).groupBy("email").agg(
        F.max(F.col("type_clean") == "2 mo trial").alias("_two"),
        F.max(F.col("type_clean") == "6 mo trial").alias("_six"),
        F.min("start_dt").alias("_first"),
    )
    path = F.when(F.col("_two") & F.col("_six"), "extended").when(F.col("_six"), "6 mo only").otherwise("2 mo only")
    joined = per_member.join(converted, "email", "left").select(
        year_month("_first").alias("month"), path.alias("path"), F.coalesce("_conv", F.lit(False)).alias("_conv")
    )
    return joined.groupBy("month", "path").agg(
        F.count(F.lit(1)).alias("members"), F.count_if("_conv").alias("converters")
    ).withColumn("rate", (F.col("converters") / F.col("members")).cast("double"))


def trial_gaps(types: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days since the member's previous trial, and from each trial's expiry to the
    member's next full plan starting after the trial."""
    trials = ordered_within(trial_rows(types, rules), ["email"], ["start_dt", "source_seq"], number="_n")
    previous = trials.select("email", (F.col("_n") + 1).alias("_n"), F.col("start_dt").alias("_prev_start"))
    with_prev = trials.join(previous, ["email", "_n"], "left")
    full_plan = ~is_trial(rules) & ~F.col("type_clean").isin(list(rules.partner))
    candidates = types.filter(is_trial(rules) | full_plan).select(
        "email", BUCKET, "start_dt", "source_seq", epoch_micros("start_dt").alias("_t"), full_plan.alias("_is_plan")
    )
    nexts = next_anchor_after(candidates, ["email"], "_t", "_is_plan", "start_dt", "_next_plan").select(
        "source_seq", "_next_plan"
    )
    return with_prev.join(nexts, "source_seq", "left").select(
        "email",
        "source_seq",
        "start_dt",
        F.datediff(F.to_date("start_dt"), F.to_date("_prev_start")).alias("days_since_prev_trial"),
        F.datediff(F.to_date("_next_plan"), F.to_date("trial_expiration")).alias("days_expiry_to_signup"),
    )
