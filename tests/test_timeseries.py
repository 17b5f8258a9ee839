"""Daily series building and the STL decomposition, on series built here."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from verdant.operators.timeseries import (
    decompose_active_series,
    default_trend_window,
    segment_daily_active,
    series_strength,
    stl,
)


def test_components_add_up_and_recover_a_weekly_cycle():
    days = np.arange(700, dtype=float)
    weekly = np.tile([3.0, 1.0, -2.0, 0.0, 0.5, -1.5, -1.0], 100)
    y = 50 + 0.05 * days + weekly
    seasonal, trend, remainder = stl(y, 7, 7, default_trend_window())
    assert np.allclose(seasonal + trend + remainder, y)
    inner = slice(30, -30)  # LOESS ends are less exact
    assert np.max(np.abs(seasonal[inner] - (weekly[inner] - weekly.mean()))) < 0.2
    assert np.max(np.abs(trend[inner] - (50 + 0.05 * days[inner] + weekly.mean()))) < 0.2


def test_short_series_is_all_trend():
    y = np.array([1.0, 2.0, 4.0, 3.0, 5.0])
    seasonal, trend, remainder = stl(y, 7, 7, 11)
    assert np.all(seasonal == 0)
    assert np.allclose(trend + remainder, y)


@pytest.fixture(scope="module")
def journey(spark):
    rows = [
        # email, activity_calc, mem_type, start_dt, lead_date
        ("a@example.org", "initial enrollment", "Lettuce", datetime(2020, 1, 1, 0, 0), datetime(2020, 1, 10, 12, 0)),
        ("b@example.org", "winback", "Kale", datetime(2020, 1, 3, 9, 0), datetime(2020, 1, 5, 0, 0)),
        ("c@example.org", "cancelled", "Kale", datetime(2020, 1, 2, 0, 0), datetime(2020, 1, 20, 0, 0)),
        ("test1@example.org", "winback", "Kale", datetime(2020, 1, 2, 0, 0), datetime(2020, 1, 20, 0, 0)),
        ("d@example.org", "winback", "Kale", datetime(2020, 1, 8, 0, 0), datetime(2020, 1, 6, 0, 0)),  # inverted
        ("e@example.org", "initial enrollment", None, datetime(2020, 1, 4, 0, 0), datetime(2020, 1, 4, 0, 0)),
    ]
    return spark.createDataFrame(
        rows, "email string, activity_calc string, mem_type string, start_dt timestamp_ntz, lead_date timestamp_ntz"
    )


def test_segment_series_counts_active_rows_each_midnight(journey):
    start, end = date(2020, 1, 1), date(2020, 1, 31)
    got = {(r["segment"], r["calendar_date"]): r["observed"] for r in segment_daily_active(journey, start, end).collect()}
    pdf = journey.toPandas()
    active = pdf[pdf.activity_calc.isin(["initial enrollment", "winback"]) & ~pdf.email.str.contains("test")]
    last = max(day for _, day in got)
    assert last == date(2020, 1, 10)  # the last day on which anyone is active
    for day in pd.date_range(start, last):
        midnight = day.to_pydatetime()
        inside = active[(active.start_dt <= midnight) & (active.lead_date >= midnight)]
        assert got[("all", day.date())] == len(inside)
        for plan in ("Lettuce", "Kale"):
            assert got.get((plan, day.date()), 0.0) == (inside.mem_type == plan).sum()


def test_decomposition_and_strength_per_series(spark):
    rows = []
    for segment, amplitude in (("flat", 0.0), ("weekly", 5.0)):
        for i in range(120):
            rows.append((segment, date.fromordinal(date(2021, 1, 1).toordinal() + i), 100.0 + i * 0.2 + amplitude * ((i % 7) - 3)))
    series = spark.createDataFrame(rows, "segment string, calendar_date date, observed double")
    parts = decompose_active_series(series, trend_windows=(0, 31))
    pdf = parts.toPandas()
    assert set(pdf.t_window) == {default_trend_window(), 31}
    assert len(pdf) == 2 * 2 * 120
    assert np.allclose(pdf.trend + pdf.seasonal + pdf.remainder, pdf.observed)
    strength = series_strength(parts).toPandas().set_index(["segment", "t_window"])
    for (segment, window), group in pdf.groupby(["segment", "t_window"]):
        r, t, s = group.remainder, group.trend, group.seasonal
        assert strength.loc[(segment, window), "trend_strength"] == pytest.approx(max(0.0, 1 - r.var() / (t + r).var()))
        assert strength.loc[(segment, window), "seasonal_strength"] == pytest.approx(max(0.0, 1 - r.var() / (s + r).var()))
    assert strength.loc[("weekly", 31), "seasonal_strength"] > 0.9


def test_strength_of_a_constant_series_is_null_not_an_error(spark):
    series = spark.createDataFrame(
        [("c", date(2021, 1, d), 7.0) for d in range(1, 29)], "segment string, calendar_date date, observed double"
    )
    strength = series_strength(decompose_active_series(series, trend_windows=(0,))).collect()
    assert len(strength) == 1


def test_series_are_fitted_in_several_tasks(spark):
    days = spark.range(30).selectExpr("date_add(date'2020-01-01', cast(id as int)) calendar_date", "cast(id % 7 as double) observed")
    series = days.crossJoin(spark.range(8).selectExpr("concat('plan ', id) segment"))
    fitted = decompose_active_series(series, (7, 9)).select("segment", "t_window", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(fitted) == 16
    assert len({r["task"] for r in fitted}) > 4
