"""How likely each running trial is to convert, learned from past trials and their first store visits.

The features are the visits of a trial's first days and its length. Trials with equal features weigh as
one training row, so the fit reads a small table whatever the number of trials, and Spark's own logistic
regression gives three weights that score the running trials as a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import date_lit, epoch_micros, ts_lit
from verdant.functions.rules import AS_OF, DEFAULT_RULES, VISITS_START, Rules
from verdant.functions.sequencing import BUCKET, carry_last_anchor, next_anchor_after, ordered_within

#: A trial is judged by the visits of this many days.
EARLY_DAYS = 14
TRIAL_COLUMNS = ("email", "source_seq", "type_raw", "type_clean", "start_dt", "trial_expiration", "converted")


def _with_early_trips(trials: DataFrame, visits: DataFrame, days: int) -> DataFrame:
    """`trips`: the member's distinct visit times from a trial's start to `days` later, both included.

    Visits are numbered once; a trial reads the number reached before it starts and the one at the
    end of its first days, so a busy member's trials are never paired with all of their visits."""
    times = visits.join(trials.select("email").distinct(), "email", "left_semi").select("email", F.col("visit_ts").alias("at")).distinct()
    numbered = ordered_within(times.withColumn(BUCKET, F.to_date("at")), ["email"], ["at"], number="reached", number_base=1)
    looks = F.explode(
        F.array(
            F.struct(F.col("start_dt").alias("at"), F.lit(0).alias("turn"), F.lit(-1).alias("sign")),
            F.struct(F.timestamp_add("DAY", F.lit(days), F.col("start_dt")).alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("sign")),
        )
    )
    asked = trials.select(F.struct(*TRIAL_COLUMNS).alias("trial"), looks.alias("look")).select(
        "trial", "trial.email", "look.*", F.to_date("look.at").alias(BUCKET), F.lit(False).alias("is_visit")
    )
    rows = numbered.withColumns({"turn": F.lit(1), "is_visit": F.lit(True)}).unionByName(asked, allowMissingColumns=True)
    seen = carry_last_anchor(rows, ["email"], ["at", "turn"], "is_visit", ["reached"], "last").filter(~F.col("is_visit"))
    trips = F.sum(F.col("sign") * F.coalesce("last.reached", F.lit(0))).alias("trips")
    return seen.groupBy("trial").agg(trips).select("trial.*", "trips")


def early_trials(types: DataFrame, visits: DataFrame, since: date = VISITS_START, days: int = EARLY_DAYS, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trials since the visit log began, whether they converted before they expired, and their first days' trips.

    A trial converts when its member takes a plan of their own after it starts. Trials that convert
    within their first days are left out: there is nothing left to predict."""
    is_trial = F.col("type_clean").isin(list(rules.trials))
    plans = types.filter(F.col("start_dt") >= date_lit(since).cast("timestamp_ntz")).withColumns(
        {"_time": epoch_micros("start_dt"), "_owned": ~is_trial & ~F.col("type_clean").isin(list(rules.partner))}
    )
    trials = next_anchor_after(plans, ["email"], "_time", "_owned", "start_dt", "_owned_from").filter(is_trial)
    early = F.col("_owned_from") <= F.timestamp_add("DAY", F.lit(days), F.col("start_dt"))
    in_time = F.coalesce(F.col("_owned_from") <= F.col("trial_expiration"), F.lit(False))
    trials = trials.withColumn("converted", in_time).filter(~(F.col("converted") & early))
    return _with_early_trips(trials.select(*TRIAL_COLUMNS), visits, days)


def _features(rules: Rules) -> dict[str, Column]:
    """Visits on a log scale, and whether it is the long trial."""
    return {"visits": F.log1p(F.col("trips").cast("double")), "long_trial": (F.col("type_clean") == rules.trials[-1]).cast("double")}


@dataclass(frozen=True)
class ConversionModel:
    """Weights of the features and the intercept; without weights the intercept is the chance itself."""

    weights: tuple[float, ...]
    intercept: float | None

    def chance(self, features: dict[str, Column]) -> Column:
        if not self.weights:
            return F.lit(self.intercept).cast("double")
        total = F.lit(self.intercept)
        for weight, feature in zip(self.weights, features.values(), strict=True):
            total += F.lit(weight) * feature
        return 1 / (1 + F.exp(-total))


def fit_conversion(trials: DataFrame, as_of: datetime = AS_OF, penalty: float = 0.005, rules: Rules = DEFAULT_RULES) -> ConversionModel:
    """Logistic regression on trials that had expired by `as_of`.

    Minimises the mean log loss plus `penalty` times the sum of the squared weights. If all past
    trials ended alike, that is the chance of every trial; without any it is unknown (null)."""
    features = _features(rules)
    past = trials.filter(F.col("trial_expiration") <= ts_lit(as_of)).select(
        F.col("converted").cast("double").alias("label"), *(feature.alias(name) for name, feature in features.items())
    )
    least, most = past.agg(F.min("label"), F.max("label")).first()
    if least == most:
        return ConversionModel((), least)
    rows = past.groupBy("label", *features).agg(F.count(F.lit(1)).cast("double").alias("trials"))
    # Spark halves the penalty of the squared weights.
    regression = LogisticRegression(regParam=2 * penalty, standardization=False, weightCol="trials", tol=1e-12, maxIter=500)
    fitted = regression.fit(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows))
    return ConversionModel(tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def score_running_trials(
    trials: DataFrame, model: ConversionModel, as_of: datetime = AS_OF, days: int = EARLY_DAYS, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The chance of each trial that still runs at `as_of` and has not converted; null while its first days last."""
    seen = F.col("start_dt") <= ts_lit(as_of - timedelta(days=days))
    return trials.filter((F.col("trial_expiration") > ts_lit(as_of)) & ~F.col("converted")).select(
        "email",
        "source_seq",
        F.col("start_dt").alias("trial_start"),
        F.col("type_clean").alias("trial_type"),
        "trial_expiration",
        "trips",
        F.when(seen, model.chance(_features(rules))).alias("score"),
    )
