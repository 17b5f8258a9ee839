"""Trial scores on hand-written trials and visits. All members are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from verdant.operators.trial_scores import early_trials, fit_conversion, score_running_trials

AS_OF = datetime(2025, 8, 2, 12)
LONG = "6 mo trial"
SHORT = "2 mo trial"


def day(text: str) -> datetime:
    return datetime.fromisoformat(text)


PLANS = [  # email, source_seq, plan, start, expiration
    ("ann", 1, SHORT, day("2024-01-01 10:00"), day("2024-03-01 10:00")),
    ("ann", 2, "carrot", day("2024-03-01 10:00"), None),  # at the last moment
    ("bo", 3, LONG, day("2024-01-01"), day("2024-06-29")),
    ("bo", 4, "park slope", day("2024-02-01"), None),  # a partner plan is no conversion
    ("bo", 5, "apple", day("2024-07-01"), None),  # too late
    ("cy", 6, SHORT, day("2024-01-01"), day("2024-03-01")),
    ("cy", 7, "apple", day("2024-01-15"), None),  # within the first days: left out
    ("di", 8, LONG, day("2025-06-01"), day("2025-11-28")),
    ("di", 9, LONG, day("2025-06-10"), day("2025-12-07")),  # overlaps the other one
    ("ed", 10, SHORT, day("2025-07-25"), day("2025-09-23")),  # too young to judge
    ("flo", 11, SHORT, day("2022-12-31"), day("2023-03-01")),  # before the visit log
]
VISITS = [
    ("ann", day("2024-01-01 09:59")),  # before the trial
    ("ann", day("2024-01-01 10:00")),
    ("ann", day("2024-01-01 10:00")),  # scanned twice
    ("ann", day("2024-01-15 10:00")),  # the last moment that counts
    ("ann", day("2024-01-15 10:01")),
    ("di", day("2025-06-09")),
    ("di", day("2025-06-12")),
    ("zoe", day("2025-06-12")),
]


def tables(spark, plans=PLANS):
    types = spark.createDataFrame(
        [(*p, p[2], p[3].date().replace(day=1)) for p in plans],
        "email string, source_seq long, type_clean string, start_dt timestamp_ntz, trial_expiration timestamp_ntz, type_raw string, month_bucket date",
    )
    return types, spark.createDataFrame(VISITS, "email string, visit_ts timestamp_ntz")


def test_outcomes_and_trips_of_the_first_days(spark):
    trials = early_trials(*tables(spark)).collect()
    assert {r.source_seq: (r.converted, r.trips) for r in trials} == {1: (True, 2), 3: (False, 0), 8: (False, 2), 9: (False, 1), 10: (False, 0)}
    assert len(trials) == 5


def test_running_trials_are_scored_once_their_first_days_are_over(spark):
    trials = early_trials(*tables(spark))
    scores = {r.source_seq: r.score for r in score_running_trials(trials, fit_conversion(trials, AS_OF), AS_OF).collect()}
    assert set(scores) == {8, 9, 10} and scores[10] is None
    assert 0 < scores[9] < scores[8] < 1


@pytest.mark.parametrize(("past", "score"), [([1], 1.0), ([3], 0.0), ([], None)])
def test_past_trials_that_ended_alike(spark, past, score):
    trials = early_trials(*tables(spark)).filter(F.col("source_seq").isin([*past, 8, 10]))
    scores = {r.source_seq: r.score for r in score_running_trials(trials, fit_conversion(trials, AS_OF), AS_OF).collect()}
    assert scores == {8: score, 10: None}


def test_weights_are_the_best_ones(spark):
    """At the minimum of the penalised loss its gradient is zero."""
    rng = np.random.default_rng(5)
    rows = []
    for k in range(400):
        trips, long_trial = int(rng.poisson(3)), bool(rng.random() < 0.4)
        converted = bool(rng.random() < 1 / (1 + np.exp(2 - np.log1p(trips) - 0.5 * long_trial)))
        rows.append((LONG if long_trial else SHORT, AS_OF - timedelta(days=k), converted, trips))
    rows.append((LONG, AS_OF + timedelta(seconds=1), True, 10_000))  # still runs: not learned from
    trials = spark.createDataFrame(rows, "type_clean string, trial_expiration timestamp_ntz, converted boolean, trips long")
    model = fit_conversion(trials, AS_OF, penalty=0.005)
    x = np.array([(np.log1p(r[3]), r[0] == LONG, 1) for r in rows[:-1]], float)
    y = np.array([r[2] for r in rows[:-1]], float)
    weights = np.array([*model.weights, model.intercept])
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 2 * 0.005 * weights * [1, 1, 0]
    assert np.abs(gradient).max() < 1e-7


def test_no_trials(spark):
    types, visits = tables(spark)
    trials = early_trials(types.limit(0), visits)
    assert score_running_trials(trials, fit_conversion(trials)).count() == 0
