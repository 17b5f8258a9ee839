import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus import documents, odd_texts
from tokenizers import Tokenizer

from verdant.llm.packing import FirstFit, WordTokens, pack_documents, sequences

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def test_word_by_word_ids_equal_the_whole_text(tokenizer, data_dir):
    import pyarrow.parquet as pq

    texts = pq.read_table(data_dir / "sf0.001" / "documents.parquet").column("text").to_pylist()
    texts += [t for t in odd_texts() if t is not None]
    # White space and special strings in odd places, made up for the test.
    texts += ["  a  b", "a\n b", "a \n b \n\n  c ", "\n", " ", "a  b", "x <|endoftext|> y<|endoftext|>  z", "it's 's a\t\tb "]
    words = WordTokens(FILE, most=50)
    for text in texts:
        assert np.frombuffer(words.of(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_and_little_padding(spark, tokenizer):
    texts = odd_texts() * 4
    packed = pack_documents(documents(spark, texts), FILE, length=128, group_bytes=30_000)
    rows = packed.collect()
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
        pieces[r.doc_id].append((r.start, bytes(r.ids), r.doc_tokens))
        filled[r.sequence_id].append((r.offset, r.length))
    for doc, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        joined = b"".join(piece for _, piece, _ in sorted(pieces[doc]))
        assert np.frombuffer(joined, "<u4").tolist() == ids
        assert {n for _, _, n in pieces[doc]} == {len(ids)}
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(r.length for r in rows)
    assert total / (128 * len(filled)) > 0.97
    joined = {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()}
    assert joined == {k: sum(n for _, n in v) for k, v in filled.items()}


def test_first_fit_takes_the_first_bin_with_room():
    bins = FirstFit(5, 10)
    assert [bins.place(s) for s in (7, 6, 4, 3, 1)] == [(0, 0), (1, 0), (1, 6), (0, 7), (2, 0)]


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), FILE).collect() == []
