import random

import numpy as np
import xxhash
from corpus import documents, odd_texts

from verdant.llm.components import connected_components
from verdant.llm.simhash import near_duplicates, tree_components


def brute_fingerprint(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(codes, radius):
    component = list(range(len(codes)))
    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= radius and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = [new if c == old else c for c in component]
    return component


def test_matches_brute_force(spark):
    texts = [*odd_texts(), "ONE", "Same WORDS again " * 30]
    codes = [brute_fingerprint(t) for t in texts]
    want = brute_components(codes, 4)
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [got[k].component_id for k in range(len(texts))] == want


def test_tree_finds_every_link_of_clustered_codes():
    draw = random.Random(3)
    codes = set()
    for centre in [draw.getrandbits(64) for _ in range(12)]:
        for _ in range(25):
            code = centre
            for bit in draw.sample(range(64), draw.randint(0, 6)):
                code ^= 1 << bit
            codes.add(code)
    codes = list(codes)
    got = tree_components(np.array(codes, np.uint64), 4)
    want = brute_components(codes, 4)
    assert len(set(zip(got.tolist(), want, strict=True))) == len(set(want)) == len(set(got.tolist()))


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (200, 201)]
    got = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    want = {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)} | {200: 200, 201: 200}
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
