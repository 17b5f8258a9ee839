"""Month-end state transitions and the account-flow totals built on them.

A member's state at a month end is the activity of every journey row covering
that day. Each state counts at its own month end and as the previous state of
the next one, and the two meet in one grouping by member and month, so no step
pairs rows across months and a member's pairs are bounded by their distinct states.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, first_covered_day, last_covered_day
from verdant.functions.rules import AS_OF, BALANCE_PAIRS, BALANCES, BUCKET_WORDS, FULL
from verdant.functions.sizing import broadcast_if_small
from verdant.operators.population import month_end_rows

NONE_STATE = "None"


def _month_end(year: int, month: int) -> date:
    nxt = date(year + month // 12, month % 12 + 1, 1)
    return date.fromordinal(nxt.toordinal() - 1)


def month_ends(first_month: str, last_month: str) -> list[date]:
    """Month-end dates of the yyyy-MM months from `first_month` to `last_month`."""
    y, m = map(int, first_month.split("-"))
    ly, lm = map(int, last_month.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(_month_end(y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def default_months(as_of: datetime = AS_OF, count: int = 12) -> tuple[str, str]:
    """The `count` months ending at the last complete month before `as_of`."""
    y, m = as_of.year, as_of.month - 1
    if m == 0:
        y, m = y - 1, 12
    fy, fm = y, m - (count - 1)
    while fm <= 0:
        fy, fm = fy - 1, fm + 12
    return f"{fy:04d}-{fm:02d}", f"{y:04d}-{m:02d}"


def _previous_end(d: date) -> date:
    return date.fromordinal(date(d.year, d.month, 1).toordinal() - 1)


def member_transitions_rows(journey: DataFrame, ends: Sequence[date]) -> DataFrame:
    """One row per (current_month, email, current state, previous state); a member
    with no state at the previous month end gets the previous state 'None'."""
    lo, hi = _previous_end(min(ends)), max(ends)
    states = month_end_rows(journey, lo, hi, [F.col("activity_calc").alias("state")])
    none, following = F.lit(None).cast("string"), F.last_day(F.add_months("month_end", 1))
    sides = F.inline(
        F.array(
            F.struct(F.col("month_end").alias("current_month"), F.col("state").alias("curr"), none.alias("prev")),
            F.struct(following.alias("current_month"), none.alias("curr"), F.col("state").alias("prev")),
        )
    )
    months = states.select("email", sides).filter(F.col("current_month").between(date_lit(min(ends)), date_lit(hi)))
    paired = months.groupBy("current_month", "email").agg(F.collect_set("curr").alias("curr"), F.collect_set("prev").alias("prev"))
    return paired.select("current_month", "email", F.explode("curr").alias("curr_activity_calc"), "prev").select(
        "current_month", "email", "curr_activity_calc", F.explode_outer("prev").alias("prev_activity_calc")
    ).fillna(NONE_STATE, ["prev_activity_calc"])


def state_transitions(journey: DataFrame, ends: Sequence[date]) -> DataFrame:
    """Distinct members per (month end, current state, previous state)."""
    return (
        member_transitions_rows(journey, ends)
        .groupBy("current_month", "curr_activity_calc", "prev_activity_calc")
        .agg(F.count("email").alias("unq_email"))
    )


def _months_frame(spark: SparkSession, ends: Sequence[date]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in sorted(set(ends))], "month_end date")


def account_flows(transitions: DataFrame, matrix: DataFrame, categories: Sequence[str], ends: Sequence[date]) -> DataFrame:
    """Nine flow totals per month end: member counts times the category weights.

    The matrix is the category sheet (states x states x categories); it is
    broadcast when its size check passes, else joined by shuffle. Pairs outside
    the matrix add nothing; months with no transitions give zeros.
    """
    weighted = transitions.join(
        broadcast_if_small(matrix),
        (transitions.curr_activity_calc == matrix.curr_state) & (transitions.prev_activity_calc == matrix.prev_state),
    ).select("current_month", "category", (F.col("unq_email") * F.col("weight")).alias("n"))
    totals = weighted.groupBy("current_month").pivot("category", list(categories)).agg(F.sum("n"))
    months = _months_frame(transitions.sparkSession, ends)
    return months.join(totals, months.month_end == totals.current_month, "left").select(
        "month_end", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("bigint").alias(c) for c in categories]
    ).orderBy("month_end")


def orphan_transitions(transitions: DataFrame, matrix: DataFrame) -> DataFrame:
    """State pairs seen in transitions that the matrix lacks, with months and members."""
    pairs = matrix.select(
        F.col("curr_state").alias("curr_activity_calc"), F.col("prev_state").alias("prev_activity_calc")
    ).distinct()
    return (
        transitions.join(broadcast_if_small(pairs), ["curr_activity_calc", "prev_activity_calc"], "left_anti")
        .groupBy("curr_activity_calc", "prev_activity_calc")
        .agg(
            F.count_distinct("current_month").alias("months"),
            F.sum("unq_email").cast("bigint").alias("members"),
        )
    )


def rule_based_balances(transitions: DataFrame, ends: Sequence[date]) -> DataFrame:
    """Leave, active, winback, suspended and reactivated balances from the 31
    fixed (current, previous) pairs; reported_active = active + winback + reactivated."""
    spark = transitions.sparkSession
    pairs = spark.createDataFrame(list(BALANCE_PAIRS), "balance string, curr_activity_calc string, prev_activity_calc string")
    sums = (
        transitions.join(F.broadcast(pairs), ["curr_activity_calc", "prev_activity_calc"])
        .groupBy("current_month")
        .pivot("balance", list(BALANCES))
        .agg(F.sum("unq_email"))
    )
    months = _months_frame(spark, ends)
    out = months.join(sums, months.month_end == sums.current_month, "left").select(
        "month_end", *[F.coalesce(F.col(b), F.lit(0)).cast("bigint").alias(b) for b in BALANCES]
    )
    return out.withColumn("reported_active", F.col("active") + F.col("winback") + F.col("reactivated"))


def bucket_of(mem_type, activity_calc):
    """Coarse membership bucket of a journey row, null when it has none."""
    expr = None
    for word, label in BUCKET_WORDS:
        cond = activity_calc.contains(word)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(F.when(mem_type.isin(list(FULL)), expr), F.when(mem_type == "carrot", F.lit("trial activity")))


def bucket_comparison(journey: DataFrame, d1: date, d2: date) -> DataFrame:
    """Covering-row counts per coarse bucket at two dates, buckets present at both."""
    day1, day2 = date_lit(d1), date_lit(d2)
    first, last = first_covered_day("start_dt"), last_covered_day("lead_date")
    at1 = (first <= day1) & (day1 <= last)
    at2 = (first <= day2) & (day2 <= last)
    return (
        journey.filter(at1 | at2)
        .withColumn("bucket", bucket_of(F.col("mem_type"), F.col("activity_calc")))
        .filter(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count_if(at1).alias("count_d1"), F.count_if(at2).alias("count_d2"))
        .filter((F.col("count_d1") > 0) & (F.col("count_d2") > 0))
    )


def member_transitions(journey: DataFrame, types: DataFrame, ends: Sequence[date]) -> DataFrame:
    """Member-level month-end transitions with each member's latest trial."""
    # Both sides are grouped by member already, and a member's months outnumber what Spark expects of them.
    trials = types.groupBy("email").agg(F.max("latest_trial").alias("lt")).hint("shuffle_hash")
    return member_transitions_rows(journey, ends).join(trials, "email", "left").select(
        "current_month",
        "email",
        "curr_activity_calc",
        "prev_activity_calc",
        F.col("lt.start_dt").alias("last_trial_start"),
        F.col("lt.type_clean").alias("last_trial_type"),
    )


def flow_tie_out(flows: DataFrame) -> DataFrame:
    """Month-to-month change of active plus winback balances against net flows."""
    w = Window.orderBy("month_end")
    balance = F.col("active") + F.col("winback")
    net = F.col("new_signup") + F.col("new_winback") + F.col("re_activation") - F.col("new_cancel_suspended") - F.col("new_leave")
    with_delta = flows.select(
        "month_end", (balance - F.lag(balance).over(w)).alias("delta"), net.alias("net_flow")
    )
    return with_delta.filter(F.col("delta").isNotNull()).select(
        "month_end",
        F.col("delta").cast("bigint").alias("delta"),
        F.col("net_flow").cast("bigint").alias("net_flow"),
        (F.col("delta") - F.col("net_flow")).cast("bigint").alias("gap"),
    )


def trial_conversion_flow(flows: DataFrame, member_rows: DataFrame) -> DataFrame:
    """Account flows whose trial_conversion counts members instead of matrix weights.

    Counted per month end are the members who enrolled since the last one, out of no state, and
    whose latest trial began by then. `member_rows` comes from `member_transitions`."""
    enrolled = (F.col("curr_activity_calc") == "initial enrollment") & (F.col("prev_activity_calc") == NONE_STATE)
    converted = (
        member_rows.filter(enrolled & (F.to_date("last_trial_start") <= F.col("current_month")))
        .groupBy(F.col("current_month").alias("month_end"))
        .agg(F.count_distinct("email").alias("_converted"))
    )
    return flows.join(converted, "month_end", "left").withColumn("trial_conversion", F.coalesce("_converted", F.lit(0))).drop("_converted")
