"""Daily store traffic kept current as the visit log streams in.

Spark's streaming state remembers every visit, and every day on which a member came. What a
micro-batch adds to them is counted by day and written under the batch's number, so earlier visits
are never counted again, late rows count in their own day, and a batch that is run again after a
stop replaces what it wrote. The daily result is the sum of these small tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.functions.expressions import member_key
from verdant.sources.store import TableStore


def visit_facts(visits: DataFrame) -> DataFrame:
    """(visit_date, email, visit_ts) of each counted visit, and once more with a null time: that the member came that day."""
    times = F.array(F.col("activity_date").cast("timestamp_ntz"), F.lit(None).cast("timestamp_ntz"))
    return (
        visits.withColumn("email", member_key("target_email"))
        .filter(F.col("email").isNotNull() & (F.col("activity_status") != "Cancelled"))
        .select(F.to_date("activity_date").alias("visit_date"), "email", F.explode(times).alias("visit_ts"))
    )


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: What a micro-batch reads at most. Each has a fixed cost, which must not be paid for every small file.
BATCH_BYTES = 256 * 1024 * 1024


def visit_stream(spark: SparkSession, source_folder: str, file_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """The visit files matching `file_glob` in `source_folder`, each a file or a folder of part files, as a
    stream; without `files_per_batch`, a batch takes files up to BATCH_BYTES."""
    # In braces even a plain name is a pattern, which the source lists itself: a single file can't be its base path.
    source = f"{source_folder.rstrip('/')}/{{{file_glob}}}"
    schema = spark.read.parquet(source).schema
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def run_store_traffic(
    spark: SparkSession, source_folder: str, file_glob: str, store: TableStore, name: str = "store_traffic"
) -> DataFrame:
    """Stream the visit files matching `file_glob` in `source_folder`, each a file or a
    folder of part files; returns visits and distinct shoppers by day."""
    added = f"{store.root}/{name}/added"

    def count_new(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("visit_date").agg(F.count("visit_ts").alias("visits"), F.count_if(F.col("visit_ts").isNull()).alias("shoppers"))
        counts.write.mode("overwrite").parquet(f"{added}/batch_id={batch_id}")

    # The visits remembered outgrow the heap, so this stream keeps them on disk. It copies the settings when it starts.
    provider = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        query = _start(spark, source_folder, file_glob, count_new, f"{store.root}/{name}/_checkpoint")
    finally:
        spark.conf.set(STATE_PROVIDER, provider)
    query.awaitTermination()
    days = spark.read.schema("visit_date date, visits long, shoppers long").parquet(added)
    return days.groupBy("visit_date").agg(F.sum("visits").alias("visits"), F.sum("shoppers").alias("shoppers"))


def _start(spark: SparkSession, source_folder: str, file_glob: str, count_new: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (
        visit_facts(visit_stream(spark, source_folder, file_glob))
        .dropDuplicates(["visit_date", "email", "visit_ts"])
        .writeStream.foreachBatch(count_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
