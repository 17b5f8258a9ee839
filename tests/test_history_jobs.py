"""History jobs end to end: seeding, merging extracts in turn, gates, empty and replaced inputs."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from verdant.functions.rules import AS_OF, HISTORY_AS_OF, NEXT_AS_OF
from verdant.operators.history import merge_status_history, merge_type_history
from verdant.operators.journey import member_journey
from verdant.operators.population import daily_member_counts, member_days
from verdant.plans import catalog
from verdant.plans.refresh import bootstrap_history, merge_next_extract, process_extract, run_refresh
from verdant.sources.schemas import table_path
from verdant.sources.store import TableStore

SAMPLE = "sf0.001"


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_seeding_then_merging_each_extract_once(spark, data_dir, store):
    log, update, newest = (table_path(str(data_dir / SAMPLE), n) for n in ("activity_log", "activity_update", "activity_next"))
    seeded = bootstrap_history(spark, log, "production", AS_OF, store=store)
    assert seeded["types"].count() > 0
    _, published = merge_next_extract(spark, update, "activity_update", "production", AS_OF, store=store)
    assert published
    merged = run_refresh(spark, log, update, history_as_of=AS_OF, store=store)
    assert rows(store.read("production", "types"), "email", "source_seq", "start_dt", "lead_date") == rows(
        merged.types, "email", "source_seq", "start_dt", "lead_date"
    )
    merge_next_extract(spark, newest, "activity_next", "production", NEXT_AS_OF, store=store)
    assert len(store.commits("production")) == 3
    latest = store.current("production").path
    for again, kind, as_of in ((newest, "activity_next", NEXT_AS_OF), (update, "activity_update", AS_OF)):
        merge_next_extract(spark, again, kind, "production", as_of, store=store)
    assert store.current("production").path == latest
    with pytest.raises(ValueError, match="another extract"):
        bootstrap_history(spark, update, "production", AS_OF, store=store)


@pytest.mark.parametrize("sample", [SAMPLE, "odd"])
def test_only_changed_members_are_recomputed_and_all_rows_equal_a_full_rebuild(spark, data_dir, store, sample):
    log, newest = (table_path(str(data_dir / sample), n) for n in ("activity_log", "activity_next"))
    history = bootstrap_history(spark, log, "production", AS_OF, store=store)
    version, _ = merge_next_extract(spark, newest, "activity_next", "production", NEXT_AS_OF, store=store)
    batch = process_extract(spark, newest, "activity_next", NEXT_AS_OF, store=store)
    types = merge_type_history(history["types"], batch.types)
    statuses = merge_status_history(history["statuses"], batch.statuses)
    for name, want in (("types", types), ("statuses", statuses), ("journey", member_journey(types, statuses))):
        assert rows(store.read_path(f"{version}/{name}"), *want.columns) == rows(want, *want.columns), name
    changed = store.read_path(f"{version}/changed_members").count()
    assert 0 < changed < types.select("email").distinct().count() / 2


def test_other_reports_leave_the_merged_version_current(spark, data_dir):
    root = str(data_dir / SAMPLE)
    newest = rows(catalog.refresh_published_history(spark, root), "email", "source_seq")
    store = TableStore.for_session(spark)
    production = catalog.refreshed(spark, root).production
    current = store.current(production)
    catalog.churn_at_date(spark, root).collect()
    assert rows(catalog.refresh_published_history(spark, root), "email", "source_seq") == newest
    assert store.current(production) == current and current.version == 1


def test_an_empty_batch_leaves_history_as_it_was(spark, data_dir, store, tmp_path):
    log = table_path(str(data_dir / SAMPLE), "activity_log")
    empty = str(tmp_path / "activity_update.parquet")
    spark.read.parquet(table_path(str(data_dir / SAMPLE), "activity_update")).limit(0).write.parquet(empty)
    refreshed = run_refresh(spark, log, empty, store=store)
    assert refreshed.published
    key = ("email", "source_seq", "start_dt", "type_clean")
    history = process_extract(spark, log, "activity_log", HISTORY_AS_OF, store=store)
    assert rows(refreshed.types, *key) == rows(history.types, *key)


def test_a_failed_gate_stops_publishing_only(spark, data_dir, store, tmp_path):
    log = table_path(str(data_dir / SAMPLE), "activity_log")
    old = str(tmp_path / "old.parquet")  # an update that ends before the history does
    update = spark.read.parquet(table_path(str(data_dir / SAMPLE), "activity_update"))
    update.filter("activity_date < '2025-05-20'").write.parquet(old)
    refreshed = run_refresh(spark, log, old, store=store)
    failed = refreshed.gates.filter("blocking and not passed").count()
    assert failed and not refreshed.published and refreshed.journey.count()


def test_reports_follow_a_replaced_input(spark, data_dir, tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    target = folder / "activity_log.parquet"
    spark.read.parquet(table_path(str(data_dir / SAMPLE), "activity_log")).write.parquet(str(target))
    before = catalog.ingest_activity_extract(spark, str(folder)).count()
    spark.read.parquet(table_path(str(data_dir / SAMPLE), "activity_log")).limit(300).write.mode("overwrite").parquet(str(target))
    assert catalog.ingest_activity_extract(spark, str(folder)).count() <= 300 < before


def test_member_days_add_up_to_the_daily_counts(spark, data_dir):
    journey = catalog.journey_of(spark, str(data_dir / SAMPLE))
    days = member_days(journey).filter(~F.col("email").contains("test")).filter("activity_calc = 'winback'")
    counted = {r["calendar_date"]: r["count"] for r in days.groupBy("calendar_date").count().collect()}
    want = daily_member_counts(journey).filter("winbacks > 0").filter(F.col("calendar_date") <= F.lit(AS_OF.date()))
    assert counted == {r["calendar_date"]: r["winbacks"] for r in want.collect()} != {}


def test_churned_members_were_active(spark, data_dir):
    churn = catalog.monthly_churn_rate(spark, str(data_dir / SAMPLE)).collect()
    assert churn and all(0 <= r.churners <= r.active_before for r in churn)
    assert sum(r.churners for r in churn) > 0
