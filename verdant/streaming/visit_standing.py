"""Each store visit labelled with the shopper's stage of membership at that moment, as visits stream in.

The timeline of stages is a finished table; each micro-batch of visits looks its members up in it and
is written under the batch's number. The stream's checkpoint remembers which files are done, and a batch
that is run again after a stop replaces what it wrote, so no visit is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions.sequencing import BUCKET, carry_last_anchor
from verdant.sources.ingest import clean_shop_log
from verdant.sources.store import TableStore
from verdant.streaming.store_traffic import visit_stream

STANDING_SCHEMA = "source_seq long, email string, visit_ts timestamp_ntz, stage string"


def stage_at_visits(visits: DataFrame, timeline: DataFrame) -> DataFrame:
    """(source_seq, email, visit_ts, stage) of every visit; stage is null before a person's first one.

    The pieces of a person's timeline follow each other without a gap, so the last one that began by
    the visit holds. Visits and pieces are read in one ordered pass, never paired."""
    known = timeline.join(visits.select("email").distinct(), "email", "left_semi")
    pieces = known.select("email", F.col("since").alias("at"), F.lit(0).alias("turn"), F.lit(True).alias("begins"), "stage")
    looks = visits.select("email", F.col("visit_ts").alias("at"), F.lit(1).alias("turn"), F.lit(False).alias("begins"), "source_seq")
    rows = pieces.unionByName(looks, allowMissingColumns=True).withColumn(BUCKET, F.to_date("at"))
    held = carry_last_anchor(rows, ["email"], ["at", "turn"], "begins", ["stage"], "held")
    return held.filter(~F.col("begins")).select("source_seq", "email", F.col("at").alias("visit_ts"), F.col("held.stage").alias("stage"))


def run_visit_standing(
    spark: SparkSession, source_folder: str, file_glob: str, timeline: DataFrame, store: TableStore, name: str = "visit_standing", files_per_batch: int = 1000
) -> DataFrame:
    """Label the visits that have arrived since the last run; returns all labelled so far."""
    labelled = f"{store.root}/{name}/labelled"

    def label(batch: DataFrame, batch_id: int) -> None:
        stage_at_visits(batch, timeline).write.mode("overwrite").parquet(f"{labelled}/batch_id={batch_id}")

    query = (
        clean_shop_log(visit_stream(spark, source_folder, file_glob, files_per_batch))
        .select("source_seq", "email", "visit_ts")
        .writeStream.foreachBatch(label)
        .option("checkpointLocation", f"{store.root}/{name}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(STANDING_SCHEMA).parquet(labelled).select("source_seq", "email", "visit_ts", "stage")
