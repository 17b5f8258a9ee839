"""The corpus operators applied to the tables of a folder, with production settings.

Each function reads whole tables from `folder` and returns the operator's result for
every row, reduced to ids, counts and digests where the texts themselves would be too much.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.decontamination import contaminated_documents
from verdant.llm.exact_dedup import DigestIndex, deduplicate
from verdant.llm.language import identify_languages, page_evidence
from verdant.llm.mixture import count_terms, fit_topics, mix
from verdant.llm.packing import pack_documents
from verdant.llm.passages import repeated_words_removed
from verdant.llm.personal_data import KINDS, find_personal_data
from verdant.llm.quality_embeddings import fit, score_quality
from verdant.llm.rule_cascade import MEASURES, apply_cascade, cascade_order
from verdant.llm.shard_shuffle import shuffle_into_shards
from verdant.llm.simhash import near_duplicates
from verdant.llm.text import whole_text


#: Target shares are the corpus's own raised to these powers.
MIXTURE_POWER = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and where every span lies."""
    found = find_personal_data(_documents(spark, folder))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = [F.expr(f"size(filter(spans, s -> s.fixed and s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    learned = [F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in KINDS[4:]]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        *learned,
        F.size("spans").cast("long").alias("n_spans"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it."""
    docs = _documents(spark, folder)
    judged = apply_cascade(docs, cascade_order(docs), measures=MEASURES)
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return judged.select("doc_id", *MEASURES, base_failed.alias("base_failed"), "kept")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from three quarters of the labels."""
    docs, labels = _documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, labels.where(~held_out), "doc_id", "text", "quality", sample_rows=2500)
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn so that small sources, languages and topics gain and large ones lose."""
    counted = count_terms(_documents(spark, folder))
    return mix(counted, fit_topics(counted), MIXTURE_POWER)


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page from its text, markup and address."""
    pages = page_evidence(spark.read.parquet(f"{folder}/pages.parquet"))
    return identify_languages(pages).withColumnRenamed("id", "page_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash fingerprints at four bits or fewer from each other."""
    return near_duplicates(_documents(spark, folder), shingle=4, radius=4, seed=42)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in sequences of 1024 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_documents(spark, folder), tokenizer, length=1024, keep_ids=False).drop("ids")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 24 shuffled shards of equal row counts."""
    text = whole_text("text")
    return shuffle_into_shards(_documents(spark, folder), 24).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents deduplicated as the first batch of a new digest index."""
    return deduplicate(_documents(spark, folder), DigestIndex(spark))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    return repeated_words_removed(_documents(spark, folder), window=13).drop("kept_text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats ten or more words of a benchmark item, and of which items."""
    found = contaminated_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
