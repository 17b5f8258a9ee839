"""Incremental consolidation of interval history and raw activity, and the
checks that guard publishing a merged history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions.expressions import ts_lit
from verdant.functions.rules import DEFAULT_RULES, Rules
from verdant.functions.sequencing import BUCKET, split_alike
from verdant.operators.intervals import (
    STATUS_INTERVAL_COLUMNS,
    TYPE_INTERVAL_COLUMNS,
    restitch_ends,
    with_trial_columns,
)

HISTORY_KEY = ("email", "type", "type_raw", "start_dt", "type_clean")
RAW_DISTINCT = ("email", "activity_ts", "activity_type", "subject", "activity_status", "target_name")


def _cut_and_append(history: DataFrame, batch: DataFrame, time_col: str, columns: tuple[str, ...]) -> DataFrame:
    """History before the batch's earliest time (one cut-off for everyone), plus the batch.

    The cut-off is a scalar subquery (one small aggregate job, its value
    inlined into the history scan's filter); with an empty batch it is null
    and all history is kept.
    """
    cut = batch.agg(F.min(time_col)).scalar()
    kept = history.filter(cut.isNull() | (F.col(time_col) < cut))
    return kept.select(*columns, BUCKET).unionByName(batch.select(*columns, BUCKET))


def _merge_intervals(history: DataFrame, batch: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    history, batch = split_alike("start_dt", history, batch)
    base = tuple(c for c in columns if c not in ("lead_date", "trial_expiration", "latest_trial"))
    rows = _cut_and_append(history, batch, "start_dt", base).repartition("email", BUCKET)
    # Newest ingest per history key: a grouping, done where the member's rows already are.
    newest = (
        rows.groupBy(*HISTORY_KEY, BUCKET)
        .agg(F.max(F.struct("ingest_date", "source_seq")).alias("_pick"))
        .select(*HISTORY_KEY, BUCKET, "_pick.ingest_date", "_pick.source_seq")
    )
    horizon = _cut_and_append(history, batch, "start_dt", base).agg(F.max("ingest_date")).scalar()
    return restitch_ends(newest, horizon)


def merge_type_history(history: DataFrame, batch: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Upsert a newer extract's plan intervals: replace the overlapped tail,
    keep the newest ingest per key, restitch ends to the newest ingest date and
    recompute trial expiry and the latest trial. Merging twice equals merging once."""
    merged = _merge_intervals(history, batch, TYPE_INTERVAL_COLUMNS)
    return with_trial_columns(merged, rules).select(*TYPE_INTERVAL_COLUMNS, BUCKET)


def merge_status_history(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a newer extract's status intervals, as for plan history."""
    return _merge_intervals(history, batch, STATUS_INTERVAL_COLUMNS).select(*STATUS_INTERVAL_COLUMNS, BUCKET)


@dataclass(frozen=True)
class Extension:
    """How a later batch extends one interval history."""

    #: Members without rows from here on, in history or batch, keep all their rows.
    since: datetime
    #: Where last intervals ended, and where they end now.
    old_end: datetime
    new_end: datetime

    def moved_end(self) -> Column:
        """lead_date of the rows of unchanged members: only their last interval grows."""
        return F.when(F.col("lead_date") == ts_lit(self.old_end), ts_lit(self.new_end)).otherwise(F.col("lead_date"))


def extension(history: DataFrame, batch: DataFrame) -> Extension | None:
    """None if the batch is not later than all of history, or either is empty: everyone's rows may change then."""
    old_end = history.agg(F.max("ingest_date")).first()[0]
    first, new_end = batch.agg(F.min("start_dt"), F.max("ingest_date")).first()
    if old_end is None or new_end is None or new_end <= old_end:
        return None
    return Extension(min(first, old_end), old_end, new_end)


def changed_members(history: DataFrame, batch: DataFrame, since: datetime) -> DataFrame:
    """Members with rows that a batch replaces or adds; the list grows with the batch, not with history."""
    return history.filter(F.col("start_dt") >= ts_lit(since)).select("email").union(batch.select("email")).distinct()


RAW_COLUMNS = ("source_seq", "email", "target_name", "activity_type", "subject", "activity_ts", "activity_status")


def merge_raw_activity(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Raw history before the batch's earliest time, plus the batch, without exact repeats
    (the smallest source_seq of each distinct row is kept)."""
    rows = _cut_and_append(history, batch, "activity_ts", RAW_COLUMNS)
    return (
        rows.groupBy(*RAW_DISTINCT, BUCKET)
        .agg(F.min("source_seq").alias("source_seq"))
        .select(*RAW_COLUMNS, BUCKET)
    )


GATES = (
    ("candidate_not_smaller", True),
    ("same_earliest_start", True),
    ("latest_not_earlier", True),
    ("matches_batch_latest", True),
    ("open_rows_majority", False),
)


def promotion_gates(table_name: str, current: DataFrame, candidate: DataFrame, batch: DataFrame | None) -> DataFrame:
    """Count and date checks on a merged history, one row per gate.

    Each check reads single values of three aggregates, computed as scalar
    subqueries (Spark merges those over the same input into one scan).
    ``batch`` is given for plan history only.
    """
    cur_rows, cur_min, cur_max = (current.agg(a).scalar() for a in (F.count(F.lit(1)), F.min("start_dt"), F.max("start_dt")))
    cand_rows, cand_min, cand_max, cand_top_end = (
        candidate.agg(a).scalar()
        for a in (F.count(F.lit(1)), F.min("start_dt"), F.max("start_dt"), F.max("lead_date"))
    )
    open_rows, other_rows = (
        candidate.agg(a).scalar()
        for a in (
            F.count_if(F.col("lead_date") == cand_top_end),
            F.count_if(~F.col("lead_date").eqNullSafe(cand_top_end)),
        )
    )
    checks = [
        ("candidate_not_smaller", cand_rows >= cur_rows),
        ("same_earliest_start", cand_min.eqNullSafe(cur_min)),
        ("latest_not_earlier", cand_max >= cur_max),
    ]
    if batch is not None:
        batch_max = batch.agg(F.max("start_dt")).scalar()  # null for an empty batch, which any history matches
        checks.append(("matches_batch_latest", batch_max.isNull() | (cand_max == batch_max)))
    checks.append(("open_rows_majority", open_rows > other_rows))
    blocking = dict(GATES)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("gate"),
                    F.coalesce(cond, F.lit(False)).alias("passed"),
                    F.lit(blocking[name]).alias("blocking"),
                )
                for name, cond in checks
            ]
        )
    )
    one_row = current.sparkSession.range(1)
    return one_row.select(F.lit(table_name).alias("table_name"), stacked.alias("g")).select(
        "table_name", "g.gate", "g.passed", "g.blocking"
    )
