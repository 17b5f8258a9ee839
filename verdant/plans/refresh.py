"""The refresh job: activity extracts in, merged plan and status history and the
member journey out, published as new table versions.

Every stage is written to the table store before the next one reads it, so a
stage's lineage never grows past one step and a lost executor recomputes at
most one stage. Results are keyed by a fingerprint of the input files and
parameters: rerunning over the same inputs finds the committed result and
writes nothing; a run stopped before publishing leaves the previous version in
force.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.rules import AS_OF, DEFAULT_RULES, HISTORY_AS_OF, Rules
from verdant.functions.sequencing import BUCKET, busy_members, split_alike, split_busy
from verdant.functions.sizing import broadcast_if_small
from verdant.operators import cleaning, intervals
from verdant.operators.history import changed_members, extension, merge_status_history, merge_type_history, promotion_gates
from verdant.operators.journey import member_journey
from verdant.sources import ingest
from verdant.sources.schemas import read_export
from verdant.sources.store import TableStore, input_fingerprint

PIPELINE_VERSION = "1"


def _stored(name: str) -> property:
    return property(lambda version: version.store.read_path(f"{version.path}/{name}"))


@dataclass(frozen=True)
class ExtractTables:
    """The written stages of one activity extract, each opened when it is asked for."""

    store: TableStore
    path: str

    clean = _stored("clean")
    rejects = _stored("rejects")
    counts = _stored("counts")
    events = _stored("events")
    types = _stored("types")
    statuses = _stored("statuses")


@dataclass(frozen=True)
class RefreshTables:
    """A merged history and its journey, each opened when it is asked for."""

    store: TableStore
    path: str
    #: The production tables that this history belongs to, and whether the gates let it become their current version.
    production: str
    published: bool

    types = _stored("types")
    statuses = _stored("statuses")
    gates = _stored("gates")
    journey = _stored("journey")


def _rules_key(rules: Rules) -> str:
    return repr(rules)


def process_extract(
    spark: SparkSession,
    path: str,
    kind: str,
    as_of: datetime = AS_OF,
    rules: Rules = DEFAULT_RULES,
    store: TableStore | None = None,
) -> ExtractTables:
    """Ingest one activity export and build its plan and status intervals.

    Writes, per extract: the cleaned rows partitioned by month, the quarantined
    rejects with their reason, the input/kept/rejected counts, the sequenced
    events and both interval tables.
    """
    store = store or TableStore.for_session(spark)
    fp = input_fingerprint(
        spark, [path], {"kind": kind, "as_of": as_of, "rules": _rules_key(rules), "version": PIPELINE_VERSION}
    )
    table = f"extract_{fp}"
    if done := store.find(table, fp):
        return ExtractTables(store, done.path)

    raw = read_export(spark, path, kind)
    version = store.new_version(table)
    written = {
        "clean": store.write_part(
            ingest.clean_activity(raw), version, "clean", partition_by=[BUCKET], cluster_by=["email"]
        ),
        "rejects": store.write_part(ingest.activity_rejects(raw), version, "rejects"),
    }
    clean = store.read_path(written["clean"])
    written["counts"] = store.write_part(ingest.ingest_counts(raw, clean, store.read_path(written["rejects"])), version, "counts")

    # Partitioned by member once; every step up to the written events keeps it so.
    by_member = split_busy(clean, "activity_ts", busy_members(clean)).repartition("email", BUCKET)
    survivors = cleaning.select_best_transaction(cleaning.dedupe_activity(by_member))
    events = cleaning.sequence_events(cleaning.drop_noise(survivors, rules))
    written["events"] = store.write_part(events, version, "events")
    events = store.read_path(written["events"])

    types = intervals.build_type_intervals(cleaning.classify_type_events(events, rules), as_of, rules)
    statuses = intervals.build_status_intervals(cleaning.classify_status_events(events, rules), as_of)
    written["types"] = store.write_part(types, version, "types")
    written["statuses"] = store.write_part(statuses, version, "statuses")
    store.publish(table, version, fp)
    return ExtractTables(store, version)


def _merge(
    store: TableStore, merged: str, history: tuple[DataFrame, DataFrame], batch: ExtractTables, rules: Rules, journey: DataFrame | None = None
) -> str:
    """Merge a batch into plan and status history, check the gates and build the journey; returns the version's folder.

    It is kept under the name `merged`, where a rerun finds it and a blocked one can be reviewed. Given the
    journey of that history, a later batch recomputes only the members that it changes: the others' rows are
    copied, and their last intervals end at the new run time."""
    version = store.new_version(merged)
    tables = [*history, batch.types, batch.statuses, *([] if journey is None else [journey])]
    plans, states, new_plans, new_states, *journeys = split_alike("start_dt", *tables)
    history, batches = (plans, states), (new_plans, new_states)
    extensions = [extension(h, b) for h, b in zip(history, batches, strict=True)] if journey is not None else [None]
    if None in extensions:
        types = store.read_path(store.write_part(merge_type_history(history[0], new_plans, rules), version, "types"))
        statuses = store.read_path(store.write_part(merge_status_history(history[1], new_states), version, "statuses"))
        store.write_part(member_journey(types, statuses, rules), version, "journey")
    else:
        lists = [changed_members(h, b, e.since) for h, b, e in zip(history, batches, extensions, strict=True)]
        changed = store.read_path(store.write_part(lists[0].union(lists[1]).distinct(), version, "changed_members"))
        listed = broadcast_if_small(changed)

        def of_changed(rows: DataFrame) -> DataFrame:
            return rows.join(listed, "email", "left_semi")

        def copied(rows: DataFrame, lead_date: Column, recomputed: DataFrame) -> DataFrame:
            return rows.join(listed, "email", "left_anti").withColumn("lead_date", lead_date).unionByName(recomputed)

        plan_end, status_end = (e.moved_end() for e in extensions)
        recomputed = merge_type_history(of_changed(history[0]), new_plans, rules), merge_status_history(of_changed(history[1]), new_states)
        types = store.read_path(store.write_part(copied(history[0], plan_end, recomputed[0]), version, "types"))
        statuses = store.read_path(store.write_part(copied(history[1], status_end, recomputed[1]), version, "statuses"))
        journey_end = F.when(F.col("activity").isin(list(rules.full)), plan_end).otherwise(status_end)
        store.write_part(copied(journeys[0], journey_end, member_journey(of_changed(types), of_changed(statuses), rules)), version, "journey")
    gates = promotion_gates("types", history[0], types, new_plans).unionByName(
        promotion_gates("statuses", history[1], statuses, None)
    )
    store.write_part(gates.coalesce(1), version, "gates")
    return store.publish(merged, version, merged).path


def _publish_if_sound(store: TableStore, production: str, fp: str, version: str) -> bool:
    """Make a merged version production's current one if no blocking gate fails."""
    passed = store.read_path(f"{version}/gates").filter("blocking and not passed").isEmpty()
    if passed:
        store.publish(production, version, fp)
    return passed


def run_refresh(
    spark: SparkSession,
    history_path: str,
    batch_path: str,
    as_of: datetime = AS_OF,
    history_as_of: datetime = HISTORY_AS_OF,
    rules: Rules = DEFAULT_RULES,
    store: TableStore | None = None,
) -> RefreshTables:
    """Merge a newer extract into history, check the gates, rebuild the journey and publish it as
    the first version of its production tables. Over the same inputs it runs once; what later
    extracts made of the production tables stays as it is."""
    store = store or TableStore.for_session(spark)
    fp = input_fingerprint(
        spark,
        [history_path, batch_path],
        {"as_of": as_of, "history_as_of": history_as_of, "rules": _rules_key(rules), "version": PIPELINE_VERSION},
    )
    production, merged = f"production_{fp}", f"merged_{fp}"
    if done := store.current(merged):
        version = done.path
    else:
        history = process_extract(spark, history_path, "activity_log", history_as_of, rules, store)
        batch = process_extract(spark, batch_path, "activity_update", as_of, rules, store)
        version = _merge(store, merged, (history.types, history.statuses), batch, rules)
    published = bool(store.commits(production)) or _publish_if_sound(store, production, fp, version)
    return RefreshTables(store, version, production, published)


SEEDED = ("types", "statuses", "journey")


def bootstrap_history(
    spark: SparkSession, path: str, production: str, as_of: datetime = AS_OF, rules: Rules = DEFAULT_RULES, store: TableStore | None = None
) -> dict[str, DataFrame]:
    """Make the first version of plan history, status history and the journey from one extract.

    Running it again on the same extract returns the seeded tables. A history that came from
    another extract is never overwritten: that raises ValueError."""
    store = store or TableStore.for_session(spark)
    extract = process_extract(spark, path, "activity_log", as_of, rules, store)
    fp = input_fingerprint(spark, [path], {"as_of": as_of, "rules": _rules_key(rules), "seed": PIPELINE_VERSION})
    commits = store.commits(production)
    if commits and commits[0].fingerprint != fp:
        raise ValueError(f"{production} already has a history made from another extract")
    if not commits:
        version = store.new_version(production)
        tables = (extract.types, extract.statuses, member_journey(extract.types, extract.statuses, rules))
        for name, table in zip(SEEDED, tables, strict=True):
            store.write_part(table, version, name)
        for name, table in zip(SEEDED[:2], tables, strict=False):
            if store.read_path(f"{version}/{name}").count() != table.count():
                raise RuntimeError(f"{name}: fewer rows written than computed")
        store.publish(production, version, fp)
    first = store.commits(production)[0].path
    return {name: store.read_path(f"{first}/{name}") for name in SEEDED}


def merge_next_extract(
    spark: SparkSession, path: str, kind: str, production: str, as_of: datetime, rules: Rules = DEFAULT_RULES, store: TableStore | None = None
) -> tuple[str, bool]:
    """Merge a later extract into the history that `production` has published.

    Returns (version folder, published). An extract that was merged before, in whatever
    version, changes nothing; a failed gate leaves production as it was."""
    store = store or TableStore.for_session(spark)
    current = store.current(production)
    if current is None:
        raise LookupError(f"{production} has no history yet; seed it from a first extract")
    fp = input_fingerprint(spark, [path], {"as_of": as_of, "rules": _rules_key(rules), "into": production})
    if done := next((c for c in store.commits(production) if c.fingerprint == fp), None):
        return done.path, True
    merged = f"merged_{fp}_{current.version}"
    if done := store.current(merged):
        version = done.path
    else:
        batch = process_extract(spark, path, kind, as_of, rules, store)
        *history, journey = (store.read_path(f"{current.path}/{name}") for name in SEEDED)
        version = _merge(store, merged, tuple(history), batch, rules, journey)
    return version, _publish_if_sound(store, production, fp, version)
