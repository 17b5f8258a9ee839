"""Streaming jobs resume after a stop without losing or double-counting input."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from verdant.functions.rules import AS_OF, HISTORY_AS_OF
from verdant.operators.history import merge_type_history
from verdant.plans.refresh import process_extract
from verdant.sources.schemas import table_path
from verdant.sources.store import TableStore
from verdant.streaming.activity_merge import announce_extracts, merge_stream
from verdant.streaming.store_traffic import run_store_traffic

VISIT_SCHEMA = (
    "source_seq long, target_name string, target_email string, activity_type string, subject string, "
    "activity_date timestamp_ntz, activity_status string"
)


def _write_visits(spark, rows, path):
    """One parquet file, as the store's export drops them."""
    spark.createDataFrame(rows, VISIT_SCHEMA).toPandas().to_parquet(path, index=False, coerce_timestamps="us")


def test_store_traffic_counts_each_file_once_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="run-visits-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    day1, day2 = datetime(2024, 3, 1, 10, 0), datetime(2024, 3, 2, 11, 0)
    first = [
        (1, "Ann", "ann@example.org", "Store Visit", "Shopping", day1, "Completed"),
        (2, "Ann", " ANN@example.org ", "Store Visit", "Shopping", day1, "Completed"),  # double scan
        (3, "Bo", "bo@example.org", "Store Visit", "Shopping Trip", day1, "Cancelled"),
        (4, None, None, "Store Visit", "Shopping", day1, "Completed"),  # no member key
    ]
    second = [
        (5, "Bo", "bo@example.org", "Store Visit", "Shopping ", day2, "Completed"),
        (6, "Ann", "ann@example.org", "Store Visit", "Shopping", day1.replace(hour=18), "Completed"),  # late row
    ]
    _write_visits(spark, first, f"{folder}/visits_1.parquet")
    got = {r["visit_date"]: (r["visits"], r["shoppers"]) for r in run_store_traffic(spark, folder, "visits_*.parquet", store).collect()}
    assert got == {day1.date(): (1, 1)}
    _write_visits(spark, second, f"{folder}/visits_2.parquet")
    got = {r["visit_date"]: (r["visits"], r["shoppers"]) for r in run_store_traffic(spark, folder, "visits_*.parquet", store).collect()}
    assert got == {day1.date(): (2, 1), day2.date(): (1, 1)}
    again = {r["visit_date"]: (r["visits"], r["shoppers"]) for r in run_store_traffic(spark, folder, "visits_*.parquet", store).collect()}
    assert again == got


def test_store_traffic_reads_a_file_a_folder_and_a_pattern(spark, data_dir, tmp_path):
    visits = spark.read.parquet(str(data_dir / "sf0.001/shop_visits.parquet"))
    (tmp_path / "one").mkdir()
    visits.toPandas().to_parquet(tmp_path / "one/shop_visits.parquet", index=False, coerce_timestamps="us")
    visits.repartition(3).write.parquet(str(tmp_path / "parts/shop_visits.parquet"))
    counted = visits.filter("activity_status <> 'Cancelled' and trim(target_email) <> ''").selectExpr(
        "to_date(activity_date) as day", "lower(trim(target_email)) as email", "activity_date"
    )
    want = {r.day: (r.visits, r.shoppers) for r in counted.groupBy("day").agg(
        F.count_distinct("email", "activity_date").alias("visits"), F.count_distinct("email").alias("shoppers")
    ).collect()}
    for folder, glob in (("one", "shop_visits.parquet"), ("parts", "shop_visits.parquet"), ("one", "shop_*.parquet")):
        store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
        got = run_store_traffic(spark, str(tmp_path / folder), glob, store).collect()
        assert {r.visit_date: (r.visits, r.shoppers) for r in got} == want


def test_store_traffic_takes_many_small_files_in_one_batch(spark, tmp_path):
    for k in range(5):
        _write_visits(spark, [(k, "Ann", "ann@example.org", "Store Visit", "Shopping", datetime(2024, 3, 1, k), "Completed")], tmp_path / f"visits_{k}.parquet")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    got = run_store_traffic(spark, str(tmp_path), "visits_*.parquet", store, "traffic").collect()
    assert [tuple(r) for r in got] == [(datetime(2024, 3, 1).date(), 5, 1)]
    assert len(list(Path(store.root, "traffic/added").glob("batch_id=*"))) == 1
    state = Path(store.root, "traffic/_checkpoint/state")
    assert list(state.rglob("*.zip")) and not list(state.rglob("*.delta"))  # kept on disk, not in the heap


def test_activity_merge_stream_equals_batch_merge_and_resumes(spark, data_dir):
    root = str(data_dir / "sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    manifests = f"{store.root}/manifests"
    log, update = table_path(root, "activity_log"), table_path(root, "activity_update")
    announce_extracts(spark, manifests, [(0, log, "activity_log", HISTORY_AS_OF)])
    first = merge_stream(spark, manifests, store, "history")
    assert store.current("history").fingerprint == "seq-0"
    announce_extracts(spark, manifests, [(1, update, "activity_update", AS_OF)])
    merged = merge_stream(spark, manifests, store, "history")
    assert store.current("history").fingerprint == "seq-1"
    versions = len(store.commits("history"))
    assert merge_stream(spark, manifests, store, "history").count() == merged.count()
    assert len(store.commits("history")) == versions  # a restart applies nothing twice

    history = process_extract(spark, log, "activity_log", HISTORY_AS_OF, store=store).types
    batch = process_extract(spark, update, "activity_update", AS_OF, store=store).types
    want = merge_type_history(history, batch)
    cols = [c for c in first.columns]
    assert merged.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(merged.select(*cols)).count() == 0
    assert merged.filter(F.col("email").isNull()).count() == 0
