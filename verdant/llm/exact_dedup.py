"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch is reduced to one
row per digest before it meets the index, so a text that a third of all rows
share is one row there, and the anti-join shuffles the batch's digests only.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.text import WORD_SPACE, shared_folder, whole_text, written

#: A text that over one in so many rows share is looked up by broadcast; there are fewer such texts than this.
HOT_SHARE = 10_000


def digest_of(text_column: str) -> Column:
    """SHA-256 of the text without white space, as 32 bytes."""
    return F.unhex(F.sha2(F.translate(whole_text(text_column), WORD_SPACE, ""), 256))


def text_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, chars: code points of the text, digest)."""
    return docs.select(
        F.col(id_column).alias("id"),
        F.char_length(whole_text(text_column)).alias("chars"),
        digest_of(text_column).alias("digest"),
    )


class DigestIndex:
    """The texts kept so far: (digest, keep_id), bucketed and sorted by digest.

    The index lives in its folder. Each session that opens it puts a table over the files there, so
    that joins use their buckets."""

    def __init__(self, spark: SparkSession, folder: str | None = None, buckets: int = 16):
        """Opens the index in `folder`, or makes one there; with no folder, a new one in the shared folder.
        `buckets` is fixed when the index is made; let it grow with the corpus."""
        self.spark = spark
        self.folder = (folder or shared_folder(spark, "digest-index")).rstrip("/")
        self.buckets = buckets
        self.table = f"digest_index_{sha256(self.folder.encode()).hexdigest()[:16]}"

    def open(self, id_type: str) -> None:
        """Put the table over the folder, which is laid out first if it is new."""
        layout = f"{self.folder}/layout"
        try:
            made = self.spark.read.schema("buckets int, id_type string").parquet(layout).first()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            made = (self.buckets, id_type)
            self.spark.createDataFrame([made], "buckets int, id_type string").coalesce(1).write.parquet(layout)
        self.buckets, id_type = made
        place = f"{self.folder}/digests".replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{place}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, kept: DataFrame) -> None:
        writer = kept.select("digest", "keep_id").repartition(self.buckets, "digest").write
        writer.bucketBy(self.buckets, "digest").sortBy("digest").format("parquet").mode("append").saveAsTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Deduplicate a batch against the index and append its new texts.

    Texts are equal when they are identical without white space. A text that the
    index has belongs to the row already kept; of equal new texts the row with the most
    code points, then the smallest id, stays. Returns (id_column, keep_id, group_size:
    rows of this batch with the text, kept, text_sha256) for every row. Null texts count
    as empty and are equal to each other. A null id is never kept while another row has
    the text. Rows repeated with their id are all marked as kept.
    """
    rows = written(text_digests(docs, id_column, text_column), "digests")
    texts = written(
        rows.groupBy("digest").agg(
            F.max_by(F.col("id"), F.struct(F.col("id").isNotNull(), "chars", -F.col("id"))).alias("keep_id"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "texts",
    )
    index.open(dict(texts.dtypes)["keep_id"])
    index.add(written(texts.join(index.rows(), "digest", "left_anti"), "fresh-texts"))
    owners = texts.drop("keep_id").join(index.rows(), "digest")

    frequent = rows.count() // HOT_SHARE + 1
    hot = F.broadcast(owners.where(F.col("group_size") > frequent))
    rare = owners.where(F.col("group_size") <= frequent)
    looked_up = rows.join(hot, "digest", "left")
    found = looked_up.where("keep_id is not null or group_size is not null").unionByName(
        looked_up.where("group_size is null").select("id", "chars", "digest").join(rare, "digest")
    )
    return found.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
