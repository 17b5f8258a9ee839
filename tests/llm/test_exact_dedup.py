import hashlib

from corpus import documents, odd_texts

from verdant.llm.exact_dedup import DigestIndex, deduplicate


def plain(text):
    return (text or "").translate({ord(c): None for c in " \t\n\x0b\x0c\r"})


def expected(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc))
    return {
        doc: (min(groups[plain(text)])[1], len(groups[plain(text)]), hashlib.sha256(plain(text).encode()).hexdigest())
        for doc, text in rows
    }


def test_matches_brute_force(spark):
    texts = odd_texts()
    got = deduplicate(documents(spark, texts), DigestIndex(spark)).collect()
    assert len(got) == len(texts)
    want = expected(list(enumerate(texts)))
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_later_batches_lose_to_the_index(spark):
    index = DigestIndex(spark, buckets=4)
    deduplicate(documents(spark, ["a b", "c"]), index).collect()
    second = deduplicate(documents(spark, ["a  b", "d", "d "], [10, 11, 12]), index)
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in second.collect()) == [
        (10, 0, False),
        (11, 12, False),
        (12, 12, True),
    ]
    assert sorted(r.keep_id for r in index.rows().collect()) == [0, 1, 12]


def test_the_index_outlives_a_session(spark, tmp_path):
    folder = str(tmp_path / "index")
    deduplicate(documents(spark, ["a b", "c"]), DigestIndex(spark, folder, buckets=4)).collect()
    later = spark.newSession()  # knows no table of the first one once that is dropped
    later.sql(f"DROP TABLE {DigestIndex(later, folder).table}")
    found = deduplicate(documents(later, ["c", "e"], [7, 8]), DigestIndex(later, folder)).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(7, 1, False), (8, 8, True)]


def test_a_frequent_text_and_an_empty_table(spark):
    rows = spark.range(0, 21_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'same', string(id)) as text")
    got = deduplicate(rows, DigestIndex(spark))
    assert got.where("kept").count() == 10_501
    assert got.where("keep_id = 0").count() == 10_500
    assert deduplicate(documents(spark, []), DigestIndex(spark)).collect() == []


def test_null_ids_never_win(spark):
    got = deduplicate(documents(spark, ["a", "a", "b"], [None, 4, None]), DigestIndex(spark)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.kept) for r in got) == [
        ("4", "4", True),
        ("None", "4", False),
        ("None", "None", True),
    ]
