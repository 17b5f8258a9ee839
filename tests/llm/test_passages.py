import hashlib
import random

import numpy as np
from corpus import documents, odd_texts

from verdant.llm.passages import repeated_words_removed, two_lowest


def brute_force(rows, window):
    words = [(doc, (text or "").encode().split()) for doc, text in rows]
    first = {}
    for doc, own in words:
        for k in range(len(own) - window + 1):
            key = tuple(own[k : k + window])
            first[key] = min(doc, first.get(key, doc))
    out = {}
    for doc, own in words:
        covered = {j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < doc for j in range(k, k + window)}
        kept = b" ".join(w for k, w in enumerate(own) if k not in covered)
        out[doc] = (len(own), len(covered), hashlib.sha256(kept).hexdigest())
    return out


def result(df):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in df.collect()}


def test_matches_brute_force(spark):
    texts = odd_texts()
    texts += [texts[7][20:], "start " + texts[8] + " end", "a b c " * 20, "b c a " * 20]
    for ids in (list(range(len(texts))), [(k * 37) % 101 for k in range(len(texts))]):
        docs = documents(spark, texts, ids)
        want = brute_force(list(zip(ids, texts, strict=True)), 13)
        assert sum(n for _, n, _ in want.values()) > 500
        assert result(repeated_words_removed(docs)) == want
        assert result(repeated_words_removed(docs, shard_bytes=3000)) == want


def test_sample_documents_match_brute_force(spark, data_dir):
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    want = brute_force([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 13)
    assert result(repeated_words_removed(docs)) == want


def test_a_passage_in_a_third_of_all_documents(spark):
    draw = random.Random(3)
    passage = " ".join(f"p{k}" for k in range(16))
    texts = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(20)) for _ in range(300)]
    texts = [f"{t} {passage} {t[:40]}" if k % 3 == 1 else t for k, t in enumerate(texts)]
    got = result(repeated_words_removed(documents(spark, texts), shard_bytes=4000))
    assert got == brute_force(list(enumerate(texts)), 13)
    assert [doc for doc, (_, n, _) in sorted(got.items()) if n] == list(range(4, 300, 3))


def test_two_lowest_ids_of_each_key():
    keys = [np.array(k, np.uint64) for k in ([1, 2], [1], [1, 3], [2], [1, 2])]
    rows = two_lowest(keys, [9, 4, 4, 7, 5]).to_pylist()
    assert [(r["key"], r["id"]) for r in rows] == [(1, 4), (1, 5), (2, 5), (2, 7), (3, 4)]
    assert two_lowest([], []).num_rows == 0


def test_rows_without_an_id_are_last(spark):
    text = " ".join(f"w{k}" for k in range(20))
    got = repeated_words_removed(documents(spark, [text, text + " more"], [None, 3])).collect()
    assert sorted((str(r.doc_id), r.kept_text) for r in got) == [("3", text + " more"), ("None", "")]


def test_no_documents(spark):
    assert repeated_words_removed(documents(spark, [])).collect() == []
