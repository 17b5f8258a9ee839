import random
from collections import Counter

from corpus import documents, odd_texts
from pyspark.sql import functions as F

from verdant.llm.quality_embeddings import fit, score_quality
from verdant.llm.rule_cascade import DEFAULT_RULES, MEASURES, Rule, apply_cascade, cascade_order


def brute_measures(text):
    text = text or ""
    for c in "\t\x0b\x0c\r":
        text = text.replace(c, " ")
    lines = [line for line in text.split("\n") if line.strip(" ")]
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {j for k, w in enumerate(windows) if count[w] > 1 for j in range(k, k + 8)}
    dup = sum(line in lines[:k] for k, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(repeated)


def test_measures_match_brute_force(spark):
    texts = [*odd_texts(), "a | b\n a | b\na | b\n\na | b", "x\x0by\x0cz\n \n \n", "w " * 7, "w " * 8, "w " * 9]
    docs = documents(spark, texts)
    for order in (DEFAULT_RULES, DEFAULT_RULES[::-1], cascade_order(docs)):
        rows = apply_cascade(docs, order, measures=MEASURES).collect()
        assert {r.doc_id: tuple(r[1:6]) for r in rows} == {k: brute_measures(t) for k, t in enumerate(texts)}
        assert [r.doc_id for r in rows if r.kept] == [r.doc_id for r in apply_cascade(docs, DEFAULT_RULES).collect() if r.kept]


def test_cheap_rules_that_reject_much_come_first(spark):
    docs = documents(spark, [f"text number {k}" for k in range(200)])
    slow = Rule("slow", lambda m: sum(range(20_000)) > 0)
    idle, quick = Rule("idle", lambda m: False), Rule("quick", lambda m: m.n_words > 1)
    assert [r.name for r in cascade_order(docs, [idle, slow, quick])] == ["quick", "slow", "idle"]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    labels = spark.read.parquet(str(data_dir / "sf0.01" / "labels.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, labels.where(~held_out), "doc_id", "text", "quality", 2500)
    scored = score_quality(docs, model).join(labels.where(held_out), "doc_id").collect()
    right = sum((r.score >= 0.7) == bool(r.quality) for r in scored)
    assert len(scored) > 50 and right / len(scored) > 0.93


def test_every_row_has_a_score_between_0_and_1(spark):
    draw = random.Random(1)
    words = {0: ["bad###", "JUNK!!"], 1: ["calm", "prose", "words"]}
    texts = [" ".join(draw.choices(words[k % 2], k=12)) for k in range(60)]
    docs = documents(spark, [*texts, None, "", "日本"])
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(None, 1), (61, None)], "doc_id long, quality int")
    rows = score_quality(docs, fit(docs, labels, "doc_id", "text", "quality", 100)).collect()
    assert len(rows) == 63 and all(0 <= r.score <= 1 for r in rows)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows if r.doc_id < 60)
