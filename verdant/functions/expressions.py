"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: datetime) -> Column:
    """A timestamp-without-zone literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def clean_text(c: Column | str) -> Column:
    """Trimmed text; an empty string becomes null."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def member_key(c: Column | str) -> Column:
    """Normalised member e-mail: trimmed, lower-cased, null when empty."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def parse_minute_time(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm' strictly; null for other forms or impossible dates."""
    c = col(c)
    return F.when(c.rlike(MINUTE_TIME_PATTERN), F.substring(c, 1, 16).try_cast("timestamp_ntz"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def year_month(c: Column | str) -> Column:
    return F.date_format(col(c), "yyyy-MM")


def week_start_sunday(c: Column | str) -> Column:
    """The Sunday on or before a date."""
    d = F.to_date(col(c))
    return F.date_sub(d, F.dayofweek(d) - 1)


def first_covered_day(start: Column | str) -> Column:
    """First calendar day an interval covers at midnight: the start day if it starts
    exactly at midnight, else the next day."""
    s = col(start)
    d = F.to_date(s)
    return F.when(s == d.cast("timestamp_ntz"), d).otherwise(F.date_add(d, 1))


def last_covered_day(end: Column | str) -> Column:
    return F.to_date(col(end))


def covers(start: Column | str, end: Column | str, day: Column) -> Column:
    """True when the interval [start, end] contains midnight of `day`."""
    return (first_covered_day(start) <= day) & (day <= last_covered_day(end))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without zone."""
    return F.timestamp_diff("MICROSECOND", ts_lit(datetime(1970, 1, 1)), col(ts))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Floor of (end - start) in days."""
    micros = epoch_micros(end) - epoch_micros(start)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def first_rule_label(text: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Label of the first rule whose pattern is a case-sensitive substring of `text`."""
    text = col(text)
    expr = None
    for pattern, label in rules:
        cond = text.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")



def nullable_word_after(text: Column | str, marker_regex: str) -> Column:
    """The single word right after a marker, null when the marker is absent."""
    return F.nullif(F.regexp_extract(col(text), marker_regex + r"([^ ]+)", 1), F.lit(""))


def month_ends_between(lo: Column, hi: Column) -> Column:
    """Array of month-end dates e with lo <= e <= hi (empty when lo > hi)."""
    starts = F.sequence(F.trunc(lo, "month"), F.trunc(F.greatest(lo, hi), "month"), F.expr("INTERVAL 1 MONTH"))
    ends = F.transform(starts, lambda m: F.last_day(m))
    return F.when(lo <= hi, F.filter(ends, lambda e: (e >= lo) & (e <= hi))).otherwise(
        F.array().cast("array<date>")
    )
