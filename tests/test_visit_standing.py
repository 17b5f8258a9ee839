"""The stage of membership at each visit. Visits written here are made up."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import datetime

from verdant.functions.rules import INACTIVE, PARTNER, TRIALS
from verdant.plans import catalog
from verdant.sources.store import TableStore
from verdant.streaming.visit_standing import run_visit_standing

VISIT_SCHEMA = (
    "source_seq long, target_name string, target_email string, activity_type string, subject string, "
    "activity_date timestamp_ntz, activity_status string"
)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 3, day, hour)


def visit(seq: int, email: str | None, when: datetime, status: str = "Completed") -> tuple:
    return seq, None, email, "Store Visit", "Shopping", when, status


def test_visits_are_labelled_once_across_restarts(spark, tmp_path):
    timeline = spark.createDataFrame(
        [("ann", "trial", at(1, 9), at(5)), ("ann", "expired trial", at(5), None), ("bo", "on leave", at(2), None)],
        "email string, stage string, since timestamp_ntz, until timestamp_ntz",
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))

    def arrive(name: str, rows: list[tuple]) -> list[tuple]:
        spark.createDataFrame(rows, VISIT_SCHEMA).toPandas().to_parquet(tmp_path / name, index=False, coerce_timestamps="us")
        return labelled()

    def labelled() -> list[tuple]:
        rows = run_visit_standing(spark, str(tmp_path), "visits_*.parquet", timeline, store, files_per_batch=1).collect()
        return sorted((r.source_seq, r.email, r.stage) for r in rows)

    first = arrive("visits_1.parquet", [visit(1, " ANN ", at(5)), visit(2, "ann", at(1, 8)), visit(3, "zoe", at(3)), visit(4, " ", at(3)), visit(5, None, at(3))])
    assert first == [(1, "ann", "expired trial"), (2, "ann", None), (3, "zoe", None)]
    both = arrive("visits_2.parquet", [visit(6, "ann", at(1, 9)), visit(7, "ann", at(1, 9), "Cancelled"), visit(8, "bo", at(9))])
    assert both == [*first, (6, "ann", "trial"), (7, "ann", "trial"), (8, "bo", "on leave")]
    assert labelled() == both


def test_every_visit_of_the_log_has_the_stage_that_its_rules_give(spark, data_dir):
    """Applies the rules to each visit alone, from the plan and journey rows that had begun."""
    root = str(data_dir / "sf0.001")
    trials, rows = defaultdict(list), defaultdict(list)
    owned_since = {}
    for r in catalog.types_of(spark, root).collect():
        if r.type_clean in TRIALS:
            trials[r.email].append((r.start_dt, r.trial_expiration))
        if r.type_clean in TRIALS + PARTNER:
            rows[r.email].append((r.start_dt, r.source_seq, r.type_clean, "trial" if r.type_clean in TRIALS else None))
    for r in catalog.journey_of(spark, root).collect():
        rows[r.email].append((r.start_dt, r.source_seq, r.mem_type, r.activity_calc))
        owned_since[r.email] = min(r.start_dt, owned_since.get(r.email, r.start_dt))

    def stage(email: str, when: datetime) -> set[str | None]:
        begun = [r for r in rows[email] if r[0] <= when]
        deciding = max(r[:2] for r in begun) if begun else None
        return {name(email, when, r[2], r[3]) for r in begun if r[:2] == deciding} or {None}

    def name(email: str, when: datetime, plan: str, state: str | None) -> str:
        if state == "trial":
            return "trial" if any(s <= when < end for s, end in trials[email]) else "expired trial"
        if state in INACTIVE:
            return "on leave" if "leave" in state else "cancelled membership"
        if plan in PARTNER:
            return "partner member"
        return "converted member owner" if any(s < owned_since[email] for s, _ in trials[email]) else "active member owner"

    visits = catalog.visit_standing(spark, root).collect()
    assert len(visits) == catalog.ingest_shop_log(spark, root).count() > 0
    wrong = [r for r in visits if r.stage not in stage(r.email, r.visit_ts)]
    assert not wrong
    assert len({r.stage for r in visits}) > 3
