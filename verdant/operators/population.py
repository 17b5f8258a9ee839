"""Head counts over time from the member journey.

Counting intervals per day is done with +1/-1 deltas: each journey row adds
one on the first day it covers and removes one the day after its last, the
deltas are summed per day and a running sum over the calendar gives the
counts. Work is proportional to rows plus days, never rows times days; the
only unpartitioned step is the running sum over one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import (
    covers,
    date_lit,
    first_covered_day,
    last_covered_day,
    month_ends_between,
    year_month,
)
from verdant.functions.rules import ACTIVE, AS_OF, CALENDAR_START, REVOKED, TEMPORARY

DAILY_MEASURE_NAMES = ("active_cnts", "temporary_inactive", "revoked", "general_leave", "winbacks")


def daily_measures() -> dict[str, Column]:
    """The five head-count measures as row conditions on activity_calc."""
    state = F.col("activity_calc")
    return {
        "active_cnts": state.isin(list(ACTIVE)),
        "temporary_inactive": state.isin(list(TEMPORARY)),
        "revoked": state.isin(list(REVOKED)),
        "general_leave": state == "general leave",
        "winbacks": state == "winback",
    }


def calendar_end(as_of: datetime = AS_OF) -> date:
    return date(as_of.year, 12, 31)


def calendar_days(spark, start: date = CALENDAR_START, end: date | None = None) -> DataFrame:
    """One row per day from `start` to `end` (default: end of the run year)."""
    end = end or calendar_end()
    return spark.range(1).select(
        F.explode(F.sequence(date_lit(start), date_lit(end))).alias("calendar_date")
    )


def covered_days(journey: DataFrame) -> DataFrame:
    """Journey rows with the first and last calendar day they cover at midnight."""
    return journey.withColumns(
        {"first_day": first_covered_day("start_dt"), "last_day": last_covered_day("lead_date")}
    )


def month_end_rows(journey: DataFrame, lo: date, hi: date, facts: Sequence[Column], also: Sequence[Column] = ()) -> DataFrame:
    """(email, *also, month_end, *facts) for each month end in [lo, hi] that a journey row covers.

    `facts` are taken from the row, `also` aggregates all rows of the member. Rows meet by member as
    distinct spans of month ends before these are listed, so a row for each month is never moved, and
    grouping the result by member and month moves nothing either."""
    first = F.last_day(F.greatest(first_covered_day("start_dt"), date_lit(lo)))
    last = F.date_sub(F.trunc(F.date_add(F.least(last_covered_day("lead_date"), date_lit(hi)), 1), "month"), 1)
    span = F.when(first <= last, F.struct(first.alias("first"), last.alias("last"), F.struct(*facts).alias("facts")))
    members = journey.groupBy("email").agg(F.collect_set(span).alias("_spans"), *also)
    spans = members.withColumn("_span", F.explode("_spans")).drop("_spans")
    listed = spans.withColumn("month_end", F.explode(month_ends_between(F.col("_span.first"), F.col("_span.last"))))
    return listed.select("*", "_span.facts.*").drop("_span")


def daily_counts(
    journey: DataFrame,
    measures: Mapping[str, Column],
    start: date,
    end: date,
    keep_uncovered: bool = False,
) -> DataFrame:
    """Per calendar day in [start, end], the number of covering rows meeting each
    measure's condition. Days covered by no row are dropped unless asked for."""
    names = list(measures)
    spans = covered_days(journey).select(
        F.greatest(F.col("first_day"), date_lit(start)).alias("lo"),
        F.least(F.col("last_day"), date_lit(end)).alias("hi"),
        *[F.when(cond, 1).otherwise(0).alias(n) for n, cond in measures.items()],
    ).filter(F.col("lo") <= F.col("hi"))
    # Each row yields its +1 and its -1 from one scan of the journey.
    edges = F.explode(
        F.array(
            F.struct(F.col("lo").alias("day"), F.lit(1).alias("sign")),
            F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("sign")),
        )
    )
    signed = spans.select(edges.alias("_e"), *names).select(
        F.col("_e.day").alias("day"), F.col("_e.sign").alias("_rows"), *[(F.col(n) * F.col("_e.sign")).alias(n) for n in names]
    )
    deltas = signed.groupBy("day").agg(*[F.sum(c).alias(c) for c in ["_rows", *names]])
    days = calendar_days(journey.sparkSession, start, end)
    running = Window.orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = days.join(F.broadcast(deltas), days.calendar_date == deltas.day, "left").select(
        "calendar_date", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ["_rows", *names]]
    )
    counts = filled.select(
        "calendar_date", *[F.sum(c).over(running).cast("bigint").alias(c) for c in ["_rows", *names]]
    )
    if not keep_uncovered:
        counts = counts.filter(F.col("_rows") > 0)
    return counts.drop("_rows")


def member_days(journey: DataFrame, start: date = CALENDAR_START, end: date = AS_OF.date()) -> DataFrame:
    """One row per journey row and day in [start, end] at whose midnight it is in force."""
    spans = covered_days(journey).withColumns(
        {"first_day": F.greatest("first_day", date_lit(start)), "last_day": F.least("last_day", date_lit(end))}
    )
    return spans.filter("first_day <= last_day").select(
        F.explode(F.sequence("first_day", "last_day")).alias("calendar_date"),
        "email",
        "activity",
        "source_seq",
        "mem_type",
        "activity_calc",
    )


def exclude_test_accounts(journey: DataFrame) -> DataFrame:
    return journey.filter(~F.col("email").contains("test"))


def daily_member_counts(
    journey: DataFrame, start: date = CALENDAR_START, end: date | None = None
) -> DataFrame:
    """Flagship daily head counts, test accounts skipped, uncovered days omitted."""
    return daily_counts(exclude_test_accounts(journey), daily_measures(), start, end or calendar_end())


def snapshot_balances(journey: DataFrame, dates: Sequence[date]) -> DataFrame:
    """The five daily measures at the chosen dates, test accounts included; a
    date covered by no row gives zeros."""
    lo, hi = min(dates), max(dates)
    counts = daily_counts(journey, daily_measures(), lo, hi, keep_uncovered=True)
    wanted = journey.sparkSession.createDataFrame([(d,) for d in sorted(set(dates))], "snapshot_date date")
    return wanted.join(F.broadcast(counts), wanted.snapshot_date == counts.calendar_date, "left").select(
        "snapshot_date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in DAILY_MEASURE_NAMES]
    )


def snapshot(journey: DataFrame, day: date) -> DataFrame:
    """Journey rows in force at midnight of `day`."""
    return journey.filter(covers("start_dt", "lead_date", date_lit(day)))


def active_state_mix(journey: DataFrame, day: date) -> DataFrame:
    return (
        snapshot(journey, day)
        .filter(F.col("activity_calc").isin(list(ACTIVE)))
        .groupBy("activity_calc")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def _first_and_last(daily: DataFrame) -> dict:
    """Whole-series values as scalar subqueries over the (calendar-sized) daily series."""
    aggregates = {
        "first": F.min("calendar_date"),
        "last": F.max("calendar_date"),
        "peak": F.max("active_cnts"),
        "latest_active": F.max_by("active_cnts", "calendar_date"),
    }
    return {name: daily.agg(a).scalar() for name, a in aggregates.items()}


def weekly_member_levels(daily: DataFrame) -> DataFrame:
    """Every seventh day from the series' first day, with actives net of winbacks."""
    first = _first_and_last(daily)["first"]
    return (
        daily.filter(F.datediff(F.col("calendar_date"), first) % 7 == 0)
        .select(
            "calendar_date",
            "active_cnts",
            "winbacks",
            (F.col("active_cnts") - F.col("winbacks")).alias("active_non_win"),
        )
    )


def high_water_mark(daily: DataFrame) -> DataFrame:
    """All days at the peak active count, with the latest day's level."""
    whole = _first_and_last(daily)
    return (
        daily.filter(F.col("active_cnts") == whole["peak"])
        .select(
            "calendar_date",
            "active_cnts",
            whole["last"].alias("latest_date"),
            whole["latest_active"].cast("bigint").alias("latest_active"),
        )
    )


def series_gaps(daily: DataFrame) -> DataFrame:
    """Dates strictly between the series' first and last day that have no row."""
    bounds = daily.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    every = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("missing_date"), "lo", "hi"
    ).filter((F.col("missing_date") > F.col("lo")) & (F.col("missing_date") < F.col("hi")))
    return every.join(daily, every.missing_date == daily.calendar_date, "left_anti").select("missing_date")


def rolling_signups(journey: DataFrame, as_of: datetime = AS_OF, days: int = 180, trailing: int = 30, recent: int = 100) -> DataFrame:
    """Daily distinct new enrolments over the last `days` days, their trailing
    sums over `trailing` rows and the mean of the newest `recent` sums."""
    end = as_of.date()
    start = date.fromordinal(end.toordinal() - days)
    spark = journey.sparkSession
    window_days = calendar_days(spark, start, end).withColumnRenamed("calendar_date", "signup_date")
    signups = (
        journey.filter(F.col("activity_calc") == "initial enrollment")
        .withColumn("signup_date", F.to_date("start_dt"))
        .filter(F.col("signup_date").between(date_lit(start), date_lit(end)))
        .groupBy("signup_date")
        .agg(F.count_distinct("email").alias("signups"))
    )
    filled = window_days.join(F.broadcast(signups), "signup_date", "left").select(
        "signup_date", F.coalesce("signups", F.lit(0)).cast("bigint").alias("signups")
    )
    ordered = Window.orderBy("signup_date")
    with_trailing = filled.withColumns(
        {
            "trailing_30": F.sum("signups").over(ordered.rowsBetween(-(trailing - 1), 0)).cast("bigint"),
            "_newest_rank": F.row_number().over(Window.orderBy(F.col("signup_date").desc())),
        }
    )
    everything = Window.partitionBy(F.lit(1))
    return with_trailing.withColumn(
        "recent_mean",
        F.avg(F.when(F.col("_newest_rank") <= recent, F.col("trailing_30"))).over(everything).cast("double"),
    ).select("signup_date", "signups", "trailing_30", "recent_mean")


def monthly_enrollments(journey: DataFrame) -> DataFrame:
    return (
        journey.filter(F.col("activity_calc") == "initial enrollment")
        .groupBy(year_month("start_dt").alias("month"))
        .agg(F.count_distinct("email").alias("members"))
    )


def head_count_restatement(before: DataFrame, after: DataFrame, end: date, start: date = CALENDAR_START) -> DataFrame:
    """Daily head counts that differ between two states of the journey: (calendar_date, measure, reported, restated, change).

    `before` and `after` are journeys; a day that one of them doesn't cover counts as 0 there."""

    def long(journey: DataFrame, count: str) -> DataFrame:
        daily = daily_member_counts(journey, start, end)
        return daily.unpivot("calendar_date", list(DAILY_MEASURE_NAMES), "measure", count)

    both = long(before, "reported").join(long(after, "restated"), ["calendar_date", "measure"], "full").fillna(0, ["reported", "restated"])
    return both.withColumn("change", F.col("restated") - F.col("reported")).filter("change <> 0")
