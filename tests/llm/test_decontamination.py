"""Benchmark passages found in documents, against a plain search of every window."""

import re

from corpus import documents, odd_texts

from verdant.llm import decontamination
from verdant.llm.decontamination import contaminated_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(texts, items, size):
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(len(w) - size, 0) + 1 if w else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add("" if item is None else str(item))
    for text in texts:
        w, hit, found = words(text), set(), set()
        for n in {len(run) for run in windows}:
            for k in range(len(w) - n + 1):
                if names := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    found |= names
        yield len(w), len(hit), sorted(found)


def found(spark, texts, items, **settings):
    benchmark = spark.createDataFrame([(k, t, "x") for k, t in items], "item_id int, text string, w string")
    rows = contaminated_documents(documents(spark, texts), benchmark, **settings).orderBy("doc_id").collect()
    assert all(r.n_hit == sum(s.end - s.start for s in r.spans) for r in rows)
    return [(r.n_words, r.n_hit, r["items"]) for r in rows]


def test_equals_a_plain_search(spark, monkeypatch):
    texts = odd_texts()
    shared = texts[0].split()
    texts += [" ".join(shared[2:14]).upper(), " ".join(shared[2:11]), "É " + texts[1], "same same same", "w1, w2; W3! " * 5]
    items = [(1, texts[0]), (2, " ".join(shared[:12])), (None, "ONE"), (3, "same words again same"), (4, "..."), (5, None), (6, texts[1]), (6, "é w5"), (10, "w1 w2"), (7, "nowhere else")]
    want = list(plain(texts, items, 10))
    assert sum(hit > 0 for _, hit, _ in want) > 5
    assert found(spark, texts, items, window=10) == want
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 7)  # several passes
    assert found(spark, texts, items, window=10) == want


def test_repeated_rows_and_empty_tables(spark):
    items = [(1, "a b c")]
    docs = documents(spark, ["x a b c", "x a b c", "a b"], [4, 4, None])
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = contaminated_documents(docs, benchmark, window=3).collect()
    assert sorted((r.doc_id or 0, r.n_hit) for r in rows) == [(0, 0), (4, 3), (4, 3)]
    assert contaminated_documents(docs.limit(0), benchmark).collect() == []
    assert [r.n_hit for r in contaminated_documents(docs, benchmark.limit(0)).collect()] == [0, 0, 0]
