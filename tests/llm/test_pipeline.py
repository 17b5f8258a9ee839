from collections import Counter

from corpus import odd_texts

import corpus_pipeline
from verdant.llm.text import hash_sample

COLUMNS = "doc_id long, text string, source string, lang string, note string"


def test_exact_copies_leave_one_row_of_each_text(spark):
    rows = [
        (1, "a b", "s", "en", "x"),
        (1, "a b", "s", "en", "x"),
        (None, "ab", "s", "en", "x"),
        (2, "a  b", None, None, None),
        (None, "c", "s", "en", "x"),
        (None, "c", "s", "en", "x"),
        (5, None, "s", "en", "x"),
        (4, " ", "s", "en", "x"),
    ]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([2, 4, None])


def test_every_stage_takes_odd_and_no_rows(spark):
    rows = [(k, text, "web", "en", None) for k, text in enumerate(odd_texts())]
    rows += [(None, None, None, None, None), (0, "the same id again", None, "??", "x")]
    docs = spark.createDataFrame(rows, COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        result = stage(spark, docs, "")
        assert result.count() > 0, name
        if name != "packing":
            assert result.columns == docs.columns, name


def test_hash_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(5000)
    first, second = (sorted(r.id for r in hash_sample(rows.repartition(n), 100, "id").collect()) for n in (2, 5))
    assert first == second and len(first) == 100
    assert hash_sample(rows.limit(7), 100, "id").count() == 7
