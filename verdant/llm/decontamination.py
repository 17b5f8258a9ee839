"""Find passages of benchmark items in documents by a prefix-filtered join.

Every run of as many words as an item-sized window holds is looked for. A text can only contain a
window if it contains the window's rarest word, so that one word is joined with the words of all
documents; where the window would then begin and end must lie inside the text; and the words in
between are compared one by one. All of this happens where the document is read: only confirmed
passages are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.llm.text import whole_text, written

#: Words are runs of digits, lower-case letters and characters beyond ASCII.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Windows that one pass over the documents looks for; they are broadcast, at most this many at once.
WINDOWS_AT_ONCE = 500_000


def words_of(text_column: str) -> Column:
    """The words of the text with A to Z lower-cased, in order."""
    text = whole_text(text_column)
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, window: int, id_column: str, text_column: str) -> DataFrame:
    """(item, words) of every run of `window` words in the items; a shorter item is one run."""
    words = items.select(F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("item"), words_of(text_column).alias("w")).where("size(w) > 0")
    starts = F.explode(F.expr(f"sequence(1, greatest(size(w) - {window - 1}, 1))"))
    return words.select("item", "w", starts.alias("s")).select("item", F.slice("w", F.col("s"), F.lit(window)).alias("words")).distinct()


def rarest_first(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(words, rarest, offset) of every distinct window whose words all occur in the documents.

    `documents` has the column w. The order of rarity counts every occurrence in every document."""
    runs = windows.select("words").distinct()
    vocabulary = runs.select(F.explode("words").alias("word")).distinct()
    counts = documents.select(F.explode("w").alias("word")).join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").count()
    places = runs.select("words", F.posexplode("words").alias("offset", "word")).join(counts, "word", "left")
    found = places.groupBy("words").agg(
        F.min_by(F.struct("word", "offset"), F.struct("count", "offset")).alias("first"), F.count("count").alias("known")
    )
    return found.where("known = size(words)").select("words", F.col("first.word").alias("rarest"), F.col("first.offset").alias("offset"))


def contaminated_documents(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """(id_column, n_words, n_hit, items, spans) of every document.

    `items` are the ids, sorted as strings, of the benchmark items that share a window of words with
    the document, `spans` the runs of words covered by such windows as (start, end), end exclusive,
    and `n_hit` the words in them. Null texts have no words, and items without words are in no
    document. Items with the same id count as one, and a null id as an empty one. Repeated rows
    each get the same result. Other columns of both tables play no part.
    """
    key = F.struct(F.col(id_column).alias("id"), F.sha2(whole_text(text_column), 256).alias("digest")).alias("key")
    documents = docs.select(key, words_of(text_column).alias("w"))
    windows = written(item_windows(items, window, item_id_column, item_text_column), "windows")
    ordered = written(rarest_first(documents, windows).withColumn("block", F.lit(0)), "rarest")
    blocks = -(-ordered.count() // WINDOWS_AT_ONCE)
    if blocks > 1:
        ordered = ordered.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(blocks)))

    found = None
    for block in range(max(blocks, 1)):
        sought = F.broadcast(ordered.where(F.col("block") == block).drop("block"))
        met = documents.select("key", "w", F.posexplode("w").alias("at", "word")).join(sought, F.col("word") == F.col("rarest"))
        inside = met.where("at >= offset and at - offset + size(words) <= size(w)")
        same = inside.where("slice(w, greatest(at - offset + 1, 1), size(words)) = words")
        hits = same.select("key", "words", (F.col("at") - F.col("offset")).alias("start"))
        found = hits if found is None else found.unionByName(hits)
    hits = written(found, "hits")

    named = hits.select("key", "words").distinct().join(windows, "words").groupBy("key").agg(F.sort_array(F.collect_set("item")).alias("items"))
    ends = hits.groupBy("key", "start").agg(F.max(F.col("start") + F.size("words")).alias("end"))
    before = Window.partitionBy("key").orderBy("start")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    runs = ends.withColumn("fresh", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("fresh").over(before)).groupBy("key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    spans = runs.groupBy("key").agg(F.sum(F.col("end") - F.col("start")).alias("n_hit"), F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    counted = documents.select("key", F.size("w").cast("long").alias("n_words"))
    return counted.join(named.join(spans, "key"), "key", "left").select(
        F.col("key.id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
