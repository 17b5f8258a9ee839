"""From crawled documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and returns the rows that the next one works
on. All but the last return the columns of `docs`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.exact_dedup import DigestIndex, deduplicate, digest_of
from verdant.llm.language import OTHER, identify_languages
from verdant.llm.mixture import count_terms, fit_topics, mix
from verdant.llm.packing import pack_documents
from verdant.llm.queries import MIXTURE_POWER
from verdant.llm.simhash import near_duplicates
from verdant.llm.text import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set `lang` to the language found; documents without letters, and those whose text fits
    no single language, go. A document's source is its host, and its `lang` what it declares."""
    rows = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = identify_languages(rows).where("text_language is not null and probability >= 0.5").where(F.col("language") != OTHER)
    by_id = found.groupBy("id").agg(F.min("language").alias("found_language"))
    kept = docs.join(by_id, docs["doc_id"].eqNullSafe(by_id["id"]))
    return kept.withColumn("lang", F.col("found_language")).select(*(docs[c] if c != "lang" else F.col(c) for c in docs.columns))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that are equal without white space, the longest document stays."""
    found = deduplicate(docs, DigestIndex(spark)).where("kept")
    stays = found.select(F.struct("doc_id", "text_sha256").alias("row_key"))
    # One key for both steps, so that texts are shuffled once. Within it, null ids are equal.
    marked = docs.withColumn("row_key", F.struct("doc_id", F.lower(F.hex(digest_of("text"))).alias("text_sha256")))
    return marked.join(stays, "row_key", "left_semi").dropDuplicates(["row_key"]).select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest id stays."""
    groups = near_duplicates(docs, shingle=4, radius=4, seed=42)
    first = groups.where("doc_id <=> component_id").select("doc_id").distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["doc_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents towards the target shares of source, language and topic."""
    counted = count_terms(docs)
    drawn = mix(counted, fit_topics(counted), MIXTURE_POWER).where("kept").select("doc_id").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["doc_id"]), "left_semi")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents in sequences of 1024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, length=1024)


STAGES = [
    ("language", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", keep_one_near_copy),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stages to the documents of a folder, each written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
