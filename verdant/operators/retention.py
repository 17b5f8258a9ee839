"""Churn, good standing, leaves and winbacks, and first-tenure survival.

Per-member questions are answered with groupings (partial aggregation keeps a
hot member cheap) or with the bucketed helpers of
``verdant.functions.sequencing``; no step pairs a member's rows with each
other.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import (
    covers,
    date_lit,
    epoch_micros,
    ts_lit,
    whole_days_between,
)
from verdant.functions.rules import (
    ACTIVE,
    AS_OF,
    CALENDAR_START,
    INACTIVE,
    LABELLED_WINBACK,
    PARTNER,
    WINBACK_SERIES_INACTIVE,
)
from verdant.functions.sequencing import BUCKET, key_aggregates, next_anchor_after
from verdant.operators.population import calendar_end, daily_counts, month_end_rows

CHURN_CATEGORIES = ("active throughout", "churners", "irrelevant")


def is_leave(c: str = "activity_calc"):
    return F.col(c).contains("leave")


def churn_at_date(journey: DataFrame, day: date, days: int = 30) -> DataFrame:
    """Pairs of a member's rows at d - n and at d, counted as 'active throughout',
    'churners' or 'irrelevant'. Unmatched rows pair with an absent side.

    Pair counts are products of per-member counts, so no pairs are formed.
    """
    d0 = day - timedelta(days=days)
    at0 = covers("start_dt", "lead_date", date_lit(d0))
    at1 = covers("start_dt", "lead_date", date_lit(day))
    active = F.col("activity_calc").isin(list(ACTIVE))
    inactive = F.col("activity_calc").isin(list(INACTIVE))
    per_member = journey.groupBy("email").agg(
        F.count_if(at0).alias("n0"),
        F.count_if(at0 & active).alias("a0"),
        F.count_if(at1).alias("n1"),
        F.count_if(at1 & active).alias("a1"),
        F.count_if(at1 & inactive).alias("i1"),
        F.max(F.col("start_dt") > date_lit(day).cast("timestamp_ntz")).alias("later"),
    )
    n0, a0, n1, a1, i1 = (F.col(c) for c in ("n0", "a0", "n1", "a1", "i1"))
    both = (n0 > 0) & (n1 > 0)
    gone = (n0 > 0) & (n1 == 0)
    churn_gone = F.when(F.coalesce(F.col("later"), F.lit(False)), F.lit(0)).otherwise(a0)
    scored = per_member.select(
        F.when(both, a0 * a1).otherwise(0).alias("active throughout"),
        F.when(both, a0 * i1).when(gone, churn_gone).otherwise(0).alias("churners"),
        F.when(both, n0 * n1 - a0 * a1 - a0 * i1)
        .when(gone, n0 - churn_gone)
        .when(n1 > 0, n1)
        .otherwise(0)
        .alias("irrelevant"),
    )
    totals = scored.agg(*[F.sum(F.col(f"`{c}`")).alias(c) for c in CHURN_CATEGORIES])
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("category"), F.coalesce(F.col(f"`{c}`"), F.lit(0)).alias("rows")) for c in CHURN_CATEGORIES])
    )
    return totals.select(stacked.alias("s")).select("s.category", F.col("s.rows").cast("bigint").alias("rows"))


def monthly_churn_rate(journey: DataFrame, first: date, last: date) -> DataFrame:
    """Per month end and plan, the members active at the month end before and the share lost since.

    A member is lost who has no active row at the month end and either an inactive one, or no
    row at all then or later. Changing plan is not churn; a member active in two plans counts in both.
    """
    before = first.replace(day=1) - timedelta(days=1)
    facts = [
        F.col("mem_type").alias("plan"),
        F.col("activity_calc").isin(list(ACTIVE)).alias("active"),
        F.col("activity_calc").isin(list(INACTIVE)).alias("inactive"),
    ]
    at_end = month_end_rows(journey, before, last, facts, [F.max("start_dt").alias("latest")])
    # A row tells the member's state at its month end, and the plan that they may be lost from by the next one.
    none, following = F.lit(None), F.last_day(F.add_months("month_end", 1))
    sides = F.inline(
        F.array(
            F.struct("month_end", "active", "inactive", none.cast("struct<plan:string>").alias("was_in")),
            F.struct(
                following.alias("month_end"),
                none.cast("boolean").alias("active"),
                none.cast("boolean").alias("inactive"),
                F.when(F.col("active"), F.struct("plan")).alias("was_in"),
            ),
        )
    )
    months = at_end.select("email", "latest", sides).filter(F.col("month_end") <= date_lit(last))
    state = months.groupBy("email", "month_end").agg(
        F.max("latest").alias("latest"),
        F.bool_or("active").alias("active"),
        F.bool_or("inactive").alias("inactive"),
        F.collect_set("was_in").alias("was_in"),
    )
    gone = F.col("active").isNull() & (F.col("latest") <= F.col("month_end").cast("timestamp_ntz"))
    lost = ~F.coalesce("active", F.lit(False)) & (F.coalesce("inactive", F.lit(False)) | gone)
    members = state.select("month_end", lost.alias("lost"), F.explode("was_in").alias("_in"))
    counts = members.groupBy("month_end", F.col("_in.plan").alias("plan")).agg(
        F.count(F.lit(1)).alias("active_before"), F.count_if("lost").alias("churners")
    )
    return counts.withColumn("churn_rate", F.col("churners") / F.col("active_before"))


def add_months_ts(ts: datetime, months: int) -> datetime:
    y, m = ts.year, ts.month + months
    while m <= 0:
        y, m = y - 1, m + 12
    while m > 12:
        y, m = y + 1, m - 12
    last = (date(y + m // 12, m % 12 + 1, 1) - timedelta(days=1)).day
    return ts.replace(year=y, month=m, day=min(ts.day, last))


def good_standing(journey: DataFrame, as_of: datetime = AS_OF, months: int = 6) -> DataFrame:
    """Members (test accounts skipped) with rows ending after as_of minus `months`
    calendar months and no inactive state among those rows."""
    cut = ts_lit(add_months_ts(as_of, -months))
    recent = journey.filter((F.col("lead_date") > cut) & ~F.col("email").contains("test"))
    return (
        recent.groupBy("email")
        .agg(F.count_if(F.col("activity_calc").isin(list(INACTIVE))).alias("_bad"))
        .filter(F.col("_bad") == 0)
        .select("email")
    )


def _member_state_lists(journey: DataFrame) -> DataFrame:
    """Each member's states in (start_dt, source_seq) order, with their start times.

    Sorted per (member, month) first, then the month lists are concatenated
    in month order, so the sorting work of a busy member is spread out."""
    item = F.struct("start_dt", "source_seq", F.col("activity_calc").alias("state"))
    monthly = journey.groupBy("email", BUCKET).agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return monthly.groupBy("email").agg(
        F.flatten(
            F.transform(F.array_sort(F.collect_list(F.struct(BUCKET, "_items"))), lambda m: m["_items"])
        ).alias("_all")
    )


def post_leave_paths(journey: DataFrame) -> DataFrame:
    """For each leave row, the member's later states and all their states."""
    leaves = journey.filter(is_leave()).select(
        "email", F.col("start_dt").alias("leave_start"), F.col("activity_calc").alias("leave_state")
    )
    with_leaves = journey.join(leaves.select("email").distinct(), "email", "left_semi")
    lists = _member_state_lists(with_leaves)
    joined = leaves.join(lists, "email")
    return joined.select(
        "email",
        "leave_start",
        "leave_state",
        F.transform(F.filter("_all", lambda x: x["start_dt"] > F.col("leave_start")), lambda x: x["state"]).alias(
            "later_states"
        ),
        F.transform("_all", lambda x: x["state"]).alias("all_states"),
    )


def winback_after_leave(journey: DataFrame) -> DataFrame:
    """Leave rows followed (strictly later) by a winback of the same member, and the rest."""
    last_winback = F.max(F.when(F.col("activity_calc") == "winback", F.col("start_dt")))
    leaves = key_aggregates(journey.filter(is_leave() | (F.col("activity_calc") == "winback")), ["email"], {"_last_wb": last_winback})
    followed = F.coalesce(F.col("_last_wb") > F.col("start_dt"), F.lit(False))
    return leaves.filter(is_leave()).agg(
        F.count_if(followed).alias("with_winback"), F.count_if(~followed).alias("without_winback")
    )


def leaves_to_date(journey: DataFrame) -> DataFrame:
    """Running count of leave rows; rows at the same instant count together.

    Leaves are first counted per instant. The running sum is then taken inside
    each day (a day holds at most 1,440 minute instants) and offset by the
    total of all earlier days, a running sum over one row per day, so no
    single task orders all instants."""
    per_instant = (
        journey.filter(is_leave())
        .groupBy("start_dt")
        .agg(F.count(F.lit(1)).alias("leaves"))
        .withColumn("_day", F.to_date("start_dt"))
    )
    earlier_days = (
        per_instant.groupBy("_day")
        .agg(F.sum("leaves").alias("_day_leaves"))
        .select(
            "_day",
            F.coalesce(
                F.sum("_day_leaves").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_before"),
        )
    )
    within_day = Window.partitionBy("_day").orderBy("start_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_instant.join(earlier_days, "_day").select(
        "start_dt",
        "leaves",
        (F.col("_before") + F.sum("leaves").over(within_day)).cast("bigint").alias("leaves_to_date"),
    )


def daily_winbacks(journey: DataFrame, start: date = CALENDAR_START, end: date | None = None) -> DataFrame:
    """Per covered day: active rows, inactive rows, active rows of members with an
    earlier leave, and rows labelled as winbacks."""
    first_leave = F.min(F.when(is_leave(), F.col("start_dt")))
    marked = key_aggregates(journey, ["email"], {"_first_leave": first_leave})
    active = F.col("activity_calc").isin(list(ACTIVE))
    measures = {
        "active": active,
        "inactive": F.col("activity_calc").isin(list(WINBACK_SERIES_INACTIVE)),
        "active_after_leave": active & F.coalesce(F.col("_first_leave") < F.col("start_dt"), F.lit(False)),
        "labelled_winback": F.col("activity_calc").isin(list(LABELLED_WINBACK)),
    }
    return daily_counts(marked, measures, start, end or calendar_end())


def time_to_winback(journey: DataFrame) -> DataFrame:
    """Per leave row, the member's first winback starting strictly later and the
    whole days in between (both null when there is none)."""
    rows = journey.filter(is_leave() | (F.col("activity_calc") == "winback")).select(
        "email",
        BUCKET,
        "start_dt",
        "activity_calc",
        epoch_micros("start_dt").alias("_t"),
        (F.col("activity_calc") == "winback").alias("_is_wb"),
    )
    found = next_anchor_after(rows, ["email"], "_t", "_is_wb", "start_dt", "winback_start")
    return found.filter(is_leave()).select(
        "email",
        F.col("start_dt").alias("leave_start"),
        F.col("activity_calc").alias("leave_state"),
        "winback_start",
        whole_days_between("start_dt", "winback_start").alias("days"),
    )


def first_tenure_survival(journey: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of each member's first tenure, by sign-up year.

    Tenure starts at the member's first 'initial enrollment' row. The event is
    the first later row in an inactive state; otherwise the tenure is censored
    at the first later partner-plan row, else at the member's last interval end.
    """
    tenure = F.min(F.when(F.col("activity_calc") == "initial enrollment", F.struct("start_dt", "source_seq")))
    with_tenure = key_aggregates(
        journey, ["email"], {"_tenure": tenure, "_last_end": F.max("lead_date")}
    ).filter(F.col("_tenure").isNotNull())
    later = F.struct("start_dt", "source_seq") > F.col("_tenure")
    per_member = with_tenure.groupBy("email").agg(
        F.first("_tenure").alias("tenure"),
        F.first("_last_end").alias("last_end"),
        F.min(F.when(later & F.col("activity_calc").isin(list(INACTIVE)), F.struct("start_dt", "source_seq"))).alias("ev"),
        F.min(F.when(later & F.col("mem_type").isin(list(PARTNER)), F.struct("start_dt", "source_seq"))).alias("cen"),
    )
    start = F.col("tenure.start_dt")
    stop = F.coalesce(F.col("ev.start_dt"), F.col("cen.start_dt"), F.col("last_end"))
    members = per_member.select(
        F.year(start).alias("signup_year"),
        whole_days_between(start, stop).alias("time"),
        F.col("ev").isNotNull().alias("event"),
    )
    per_day = members.groupBy("signup_year", "time").agg(
        F.count(F.lit(1)).alias("leaving"), F.count_if("event").alias("events")
    )
    by_year = Window.partitionBy("signup_year")
    at_risk = F.sum("leaving").over(by_year.orderBy(F.col("time").desc()).rowsBetween(Window.unboundedPreceding, 0))
    steps = per_day.withColumn("at_risk", at_risk).filter(F.col("events") > 0)
    factor = 1 - F.col("events") / F.col("at_risk")
    upto = by_year.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    zero_seen = F.sum(F.when(factor <= 0, 1).otherwise(0)).over(upto)
    log_sum = F.sum(F.when(factor > 0, F.log(factor)).otherwise(0.0)).over(upto)
    return steps.select(
        F.col("signup_year").cast("int"),
        F.col("time").cast("int").alias("day"),
        F.col("at_risk").cast("bigint"),
        F.col("events").cast("bigint"),
        F.when(zero_seen > 0, F.lit(0.0)).otherwise(F.exp(log_sum)).alias("survival"),
    )
