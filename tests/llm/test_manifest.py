"""Merkle manifests against a plain one that holds all rows in memory."""

from hashlib import sha256

import pytest
from corpus import odd_texts
from pyspark.sql import functions as F

from verdant.llm.manifest import dataset_manifest, folded_root, row_digest

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree int, proof string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (None if row[f] is None else str(row[f]) for f in FIELDS)
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(digests):
    """The root over `digests`, and for each leaf its siblings from the leaf upwards."""
    siblings, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for k, place in enumerate(places):
            first = place // 8 * 8
            siblings[k] += [d for j, d in enumerate(digests[first : first + 8], first) if j != place]
        digests = [digest(*digests[k : k + 8]) for k in range(0, len(digests), 8)]
        places = [place // 8 for place in places]
    return digests[0], siblings


def plain_manifest(rows):
    langs = sorted({r["lang"] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = []
    for lang in langs:
        members = sorted((r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)) for r in rows if r["lang"] == lang)
        trees.append((members, *plain_tree([m[2] for m in members])))
    root, above = plain_tree([subroot for _, subroot, _ in trees])
    return sorted(
        (member[2], subroot, root, digest(*own, *upper))
        for (members, subroot, siblings), upper in zip(trees, above, strict=True)
        for member, own in zip(members, siblings, strict=True)
    )


@pytest.mark.parametrize("langs", [["en"], ["en", "de", None, "é", "zz"], [f"l{k}" for k in range(9)]])
def test_manifest_equals_the_plain_one(spark, langs):
    texts = odd_texts() * 9
    rows = [(None if k % 50 == 7 else k, t, langs[min(k % 13, k % 7) % len(langs)], "web", 5 if k % 3 else None, 1, "x") for k, t in enumerate(texts)]
    rows += [rows[3]] * 9  # one row ten times
    docs = spark.createDataFrame(rows, SCHEMA)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    found = dataset_manifest(docs, FIELDS).withColumns({"siblings": F.sha2(siblings, 256), "folded": folded_root(F.col("leaf"), F.col("proof"))})
    got = found.collect()
    assert sorted((r.leaf, r.subroot, r.root, r.siblings) for r in got) == plain_manifest([r.asDict() for r in docs.collect()])
    assert all(r.folded == r.root for r in got)


def test_a_changed_row_no_longer_folds_to_the_root(spark):
    docs = spark.createDataFrame([(k, f"Text {k}", "en", "web", 6, 1, "x") for k in range(20)], SCHEMA)
    copy = docs.withColumn("received", row_digest("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 4, "text 4").otherwise(F.col("text"))))
    found = dataset_manifest(copy, FIELDS, carried=["received"])
    wrong = found.where(folded_root(F.col("received"), F.col("proof")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [4]


def test_one_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None, None)], SCHEMA)
    only = dataset_manifest(docs, FIELDS).first()
    assert only.leaf == only.subroot == only.root == digest("1:1----") and only.proof == []
    assert dataset_manifest(docs.limit(0), FIELDS).collect() == []
