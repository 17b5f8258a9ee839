"""Approximate shopper counts against exact ones, and the versioned table store."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from verdant.sources.ingest import ingest_counts
from verdant.sources.store import TableStore


def test_store_versions_publish_and_find(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    assert store.current("t") is None
    first = store.write(spark.range(3), "t")
    assert store.current("t") is None  # written but not published
    store.publish("t", first, "fp-1")
    assert store.read("t").count() == 3
    second = store.write(spark.range(5), "t")
    store.publish("t", second, "fp-2")
    assert store.read("t").count() == 5
    assert store.find("t", "fp-2").path == second
    assert store.find("t", "fp-1") is None
    reopened = TableStore(spark, store.root)
    assert [c.version for c in reopened.commits("t")] == [0, 1]
    assert reopened.read("t").count() == 5


def test_partitioned_tables_are_computed_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-store-"))
    computed = spark.sparkContext.accumulator(0)

    def month(number: int) -> int:
        computed.add(1)
        return number % 12

    rows = spark.range(600).withColumn("month", F.udf(month, "int")("id"))
    written = store.read_path(store.write(rows, "t", partition_by=["month"], cluster_by=["id"]))
    assert computed.value == 600
    assert written.groupBy("month").count().filter("count = 50").count() == 12


def test_ingest_counts_come_from_the_written_tables(spark):
    counts = ingest_counts(spark.range(7), spark.range(5), spark.range(2)).collect()
    assert [r.asDict() for r in counts] == [{"input_rows": 7, "kept_rows": 5, "rejected_rows": 2}]
