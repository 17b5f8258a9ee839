"""Seasonal-trend decomposition (STL) of daily active head counts, for many
series at once.

Spark builds one daily series per segment (all members, and each plan) and
fans each series out to every trend window; each (segment, window) group is
one series of one value per day, fitted by a small NumPy STL in
``applyInPandas``. Group size is bounded by the calendar, not by the data.

STL follows Cleveland, Cleveland, McRae and Terpenning (1990): an inner loop
of cycle-subseries LOESS smoothing, a low-pass filter and trend LOESS; no
robustness iterations. Strength measures follow Wang, Smith and Hyndman (2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, first_covered_day, last_covered_day
from verdant.functions.rules import ACTIVE, AS_OF, CALENDAR_START

PERIOD = 7
SEASONAL_WINDOW = 7
TREND_WINDOWS = (301, 401, 501, 683, 0)  # 0: the default window for the period
FIT_TASKS = 64


def default_trend_window(period: int = PERIOD, seasonal_window: int = SEASONAL_WINDOW) -> int:
    n = int(np.ceil(1.5 * period / (1 - 1.5 / seasonal_window)))
    return n if n % 2 else n + 1


def make_stl():
    """Build the STL fitter. The helpers are defined inside this factory so the
    fitter is shipped to executors by value, with nothing to import there."""

    def _loess(y: np.ndarray, x: np.ndarray, at: np.ndarray, span: int, degree: int) -> np.ndarray:
        """Local weighted regression of evenly spaced (x, y) evaluated at `at`,
        tricube weights over the `span` nearest points, all points at once."""
        n = len(x)
        q = min(span, n)
        starts = np.clip(np.round(at - x[0] - (q - 1) / 2.0).astype(int), 0, n - q)
        idx = starts[:, None] + np.arange(q)[None, :]
        xs, ys = x[idx], y[idx]
        dist = np.abs(xs - at[:, None])
        h = dist.max(axis=1)
        if span > n:
            h = h + (span - n) / 2.0
        h = np.maximum(h, 1e-12)
        w = np.clip(1 - (dist / h[:, None]) ** 3, 0, None) ** 3
        sw = np.maximum(w.sum(axis=1), 1e-300)
        ym = (w * ys).sum(axis=1) / sw
        if degree == 0:
            return ym
        xm = (w * xs).sum(axis=1) / sw
        sxx = (w * (xs - xm[:, None]) ** 2).sum(axis=1)
        sxy = (w * (xs - xm[:, None]) * (ys - ym[:, None])).sum(axis=1)
        slope = np.where(sxx > 1e-12, sxy / np.where(sxx > 1e-12, sxx, 1.0), 0.0)
        return ym + slope * (at - xm)

    def _moving_average(v: np.ndarray, k: int) -> np.ndarray:
        return np.convolve(v, np.ones(k) / k, mode="valid")

    def stl(y: np.ndarray, period: int, seasonal_window: int, trend_window: int, inner: int = 2):
        """Return (seasonal, trend, remainder) of a regularly spaced series."""
        n = len(y)
        low_window = period if period % 2 else period + 1
        trend = np.zeros(n)
        seasonal = np.zeros(n)
        if n < 2 * period:
            trend = _loess(y, np.arange(n, dtype=float), np.arange(n, dtype=float), trend_window, 1)
            return seasonal, trend, y - trend
        for _ in range(inner):
            detrended = y - trend
            cycle = np.empty(n + 2 * period)
            for k in range(period):
                sub = detrended[k::period]
                xs = np.arange(len(sub), dtype=float)
                at = np.arange(-1, len(sub) + 1, dtype=float)
                smoothed = _loess(sub, xs, at, seasonal_window, 0)
                cycle[k::period][: len(at)] = smoothed[: len(cycle[k::period])]
            low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
            low = _loess(low, np.arange(len(low), dtype=float), np.arange(len(low), dtype=float), low_window, 1)
            seasonal = cycle[period : period + n] - low[:n]
            trend = _loess(y - seasonal, np.arange(n, dtype=float), np.arange(n, dtype=float), trend_window, 1)
        return seasonal, trend, y - seasonal - trend

    return stl


stl = make_stl()


def segment_daily_active(journey: DataFrame, start: date = CALENDAR_START, end: date | None = None) -> DataFrame:
    """Daily active row counts per segment ('all' and each plan), every calendar day up to
    the segment's last covered one, which is the run date at the latest."""
    end = end or AS_OF.date()
    active = journey.filter(F.col("activity_calc").isin(list(ACTIVE)) & ~F.col("email").contains("test"))
    spans = active.select(
        F.explode(F.array(F.lit("all"), F.col("mem_type"))).alias("segment"),
        F.greatest(first_covered_day("start_dt"), date_lit(start)).alias("lo"),
        F.least(last_covered_day("lead_date"), date_lit(end)).alias("hi"),
    ).filter(F.col("lo") <= F.col("hi"))
    edges = F.explode(
        F.array(
            F.struct(F.col("lo").alias("day"), F.lit(1).alias("d")),
            F.struct(F.date_add("hi", 1).alias("day"), F.lit(-1).alias("d")),
        )
    )
    deltas = (
        spans.select("segment", edges.alias("_e"))
        .groupBy("segment", F.col("_e.day").alias("day"))
        .agg(F.sum("_e.d").alias("d"))
    )
    # One row per (segment, calendar day): each segment expands its own day range.
    ends = deltas.groupBy("segment").agg(F.date_sub(F.max("day"), 1).alias("last_day"))
    grid = ends.select("segment", F.explode(F.sequence(date_lit(start), "last_day")).alias("calendar_date"))
    running = Window.partitionBy("segment").orderBy("calendar_date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(deltas, (grid.segment == deltas.segment) & (grid.calendar_date == deltas.day), "left")
        .select(grid.segment, "calendar_date", F.coalesce("d", F.lit(0)).alias("d"))
        .select("segment", "calendar_date", F.sum("d").over(running).cast("double").alias("observed"))
    )


DECOMPOSITION_SCHEMA = (
    "segment string, t_window int, calendar_date date, observed double, trend double, seasonal double, remainder double"
)


def decompose_active_series(
    series: DataFrame, trend_windows: Sequence[int] = TREND_WINDOWS, period: int = PERIOD, seasonal_window: int = SEASONAL_WINDOW
) -> DataFrame:
    """STL components of each segment's series for each trend window (even
    windows are rounded up to odd; 0 means the default window)."""
    fitter = make_stl()
    windows = sorted({(w if w % 2 else w + 1) if w else default_trend_window(period, seasonal_window) for w in trend_windows})
    fan = series.withColumn("t_window", F.explode(F.array(*[F.lit(w) for w in windows])))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("calendar_date")
        y = pdf["observed"].to_numpy(dtype=float)
        s, t, r = fitter(y, period, seasonal_window, int(pdf["t_window"].iloc[0]))
        return pd.DataFrame(
            {
                "segment": pdf["segment"].to_numpy(),
                "t_window": pdf["t_window"].to_numpy(),
                "calendar_date": pdf["calendar_date"].to_numpy(),
                "observed": y,
                "trend": t,
                "seasonal": s,
                "remainder": r,
            }
        )

    # The series are small but slow to fit. Spark would merge them into one task by their size, unless told a number.
    spread = fan.repartition(FIT_TASKS, "segment", "t_window")
    return spread.groupBy("segment", "t_window").applyInPandas(fit, DECOMPOSITION_SCHEMA)


def series_strength(components: DataFrame) -> DataFrame:
    """Trend strength max(0, 1 - var(R)/var(T+R)) and seasonal strength
    max(0, 1 - var(R)/var(S+R)) of each decomposed series."""
    agg = components.groupBy("segment", "t_window").agg(
        F.var_samp("remainder").alias("_vr"),
        F.var_samp(F.col("trend") + F.col("remainder")).alias("_vtr"),
        F.var_samp(F.col("seasonal") + F.col("remainder")).alias("_vsr"),
    )
    return agg.select(
        "segment",
        "t_window",
        F.greatest(F.lit(0.0), 1 - F.try_divide("_vr", "_vtr")).alias("trend_strength"),
        F.greatest(F.lit(0.0), 1 - F.try_divide("_vr", "_vsr")).alias("seasonal_strength"),
    )
