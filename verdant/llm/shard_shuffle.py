"""Shuffle a corpus into shards of equal row counts, in two passes.

The first pass scatters the records over memory-sized buckets by a seeded hash.
The second shuffles each bucket in memory (Fisher-Yates) and writes it. The
buckets in order are one random order of all records, which is cut into shards
whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import shared_folder, whole_text, written


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 17,
    bucket_bytes: int = 16 << 20,
) -> DataFrame:
    """Write the rows as shuffled shards and return them as read from the shards.

    The result has the columns of `docs`, then `shard` and `slot` (place in the shard,
    gapless from 0). Null ids and texts are scattered like any other value, and an empty
    table gives an empty result. Columns of `docs` named shard or slot are replaced.
    A bucket holds about `bucket_bytes` of text, and at least one record whole.
    """
    docs = docs.drop("shard", "slot")
    size = F.octet_length(whole_text(text_column)) + 8
    total = docs.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes"), F.max(size).alias("longest")).first()
    n_buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))

    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    scatter = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(n_buckets))
    scattered = docs.select(F.col(id_column).alias("key"), record.alias("record"), scatter.alias("bucket"))
    counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"))
    expected = total["n"] / n_buckets
    if (counts.agg(F.max("n_rows")).first()[0] or 0) > 4 * expected + 10_000:
        # Many rows share an id: number the rows of a written copy and scatter by that number too.
        numbered = written(scattered.withColumn("copy", F.monotonically_increasing_id()), "numbered")
        scatter = F.pmod(F.xxhash64(F.lit(seed), "key", "copy"), F.lit(n_buckets))
        scattered = numbered.withColumn("bucket", scatter).drop("copy")
        counts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n_rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = counts.select("bucket", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("offset"))

    gathered = scattered.groupBy("bucket").agg(F.collect_list(F.struct("key", "record")).alias("records"))
    shuffled = gathered.join(offsets, "bucket").select(
        "offset", F.posexplode(F.shuffle("records", seed)).alias("place", "item")
    )
    n, k = max(total["n"], 1), n_shards
    placed = shuffled.selectExpr(
        "item.record.*",
        f"cast((offset + place) * {k} div {n} as int) as shard",
        f"offset + place - ((offset + place) * {k} div {n} * {n} + {k - 1}) div {k} as slot",
    )
    path = shared_folder(docs.sparkSession, "shards")
    placed.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path).select(*(f"`{c}`" for c in docs.columns), "shard", "slot")
