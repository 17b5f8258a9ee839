"""Continuous refresh: activity extracts arrive as a stream and each one is
merged into plan history as one micro-batch, in export order.

The stream carries extract manifests (sequence number, path, kind and run
time), one small JSON file per extract; ``foreachBatch`` reads the named
extract, builds its intervals and merges them into the published history.
There is no watermark: late and corrected rows arrive inside re-exported
extracts and must not be dropped. Progress lives in the checkpoint folder and
in the history's commit records, which name the last merged sequence number,
so a restarted stream resumes after the last merged extract and a replayed
batch changes nothing (merging is idempotent as well).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from verdant.functions.rules import DEFAULT_RULES, Rules
from verdant.operators.history import merge_type_history
from verdant.plans.refresh import process_extract
from verdant.sources.store import TableStore

MANIFEST_SCHEMA = "seq long, path string, kind string, as_of string"


def announce_extracts(spark: SparkSession, folder: str, extracts: Sequence[tuple[int, str, str, datetime]]) -> None:
    """Append one manifest file per extract, in sequence order."""
    for seq, path, kind, as_of in sorted(extracts):
        row = spark.createDataFrame([(seq, path, kind, as_of.isoformat(sep=" "))], MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("append").json(folder)


def _last_merged(store: TableStore, table: str) -> int:
    current = store.current(table)
    return -1 if current is None else int(current.fingerprint.removeprefix("seq-"))


def merge_stream(
    spark: SparkSession,
    manifests: str,
    store: TableStore,
    table: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the merge stream over all manifests available now; returns the history."""
    checkpoint = f"{store.root}/{table}/_stream_checkpoint"

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        for m in batch.orderBy("seq").collect():  # one small manifest row per extract
            last = _last_merged(store, table)
            if m["seq"] <= last:
                continue
            if m["seq"] != last + 1:
                raise RuntimeError(f"extract {m['seq']} arrived before extract {last + 1}")
            as_of = datetime.fromisoformat(m["as_of"])
            extract = process_extract(spark, m["path"], m["kind"], as_of, rules, store)
            merged = extract.types if last < 0 else merge_type_history(store.read(table), extract.types, rules)
            store.publish(table, store.write(merged, table), f"seq-{m['seq']}")

    query = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .json(manifests)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read(table)
