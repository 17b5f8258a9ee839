"""Remove passages that repeat an earlier document.

A window of consecutive words repeats when the same words also stand in a document
with a smaller id. Repeats are found and removed in three passes over the texts:

1. Every window contains an anchor, the phrase in it with the smallest hash, so
   documents that share a window share its anchor. Only anchors, about a fifth of all
   phrases, are compared across the corpus.
2. Windows whose anchor recurs are compared whole, which confirms the recurring
   passages.
3. The anchors of a shard's confirmed windows are compiled into an Aho-Corasick automaton and
   all texts of the shard are streamed through it. Wherever it finds a phrase, the windows
   around that place are compared with the confirmed ones.

Texts are dealt over shards by id, and a shard names at most two of its documents for each
phrase or window. So a passage that a third of all documents share is compared in a few rows
a shard, not in a row for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import covered_positions, whole_text, window_hashes, word_hashes

#: Rows without an id count as the last document.
LAST_ID = 2**63 - 1


def anchor_hashes(hashes: np.ndarray, window: int, phrase: int) -> np.ndarray:
    """For each window of words, the smallest phrase hash in it."""
    phrases = window_hashes(hashes, phrase)
    span = window - phrase + 1
    if len(phrases) < span:
        return np.empty(0, np.uint64)
    low, width = phrases, 1
    while width < span:  # minima of ever wider runs of phrases
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    return low


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The place in `known`, which is sorted, of each value, or -1. Runs of one value are looked up once."""
    if not len(values) or not len(known):
        return np.full(len(values), -1)
    first = np.r_[True, values[1:] != values[:-1]]
    place = np.minimum(np.searchsorted(known, values[first]), len(known) - 1)
    return np.where(known[place] == values[first], place, -1)[np.cumsum(first) - 1]


def recurring(keys: DataFrame, later_only: bool) -> DataFrame:
    """The (key, id) rows whose key two or more ids have; with `later_only` without the
    row of the key's smallest id. Rows are streamed in the order of keys and ids, so a
    key that most documents share needs no memory."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, doc, again = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
        for batch in batches:
            key = np.r_[key, batch.column("key").to_numpy()]
            doc = np.r_[doc, batch.column("id").to_numpy()]
            fresh = np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]
            key, doc = key[fresh], doc[fresh]
            same = key[1:] == key[:-1]
            again = np.r_[again if len(again) else False, same]
            keep = again.copy()
            if not later_only:
                keep[:-1] |= same
            told = np.flatnonzero(keep[:-1])
            yield pa.RecordBatch.from_pydict({"key": key[told], "id": doc[told]})
            key, doc, again = key[-1:], doc[-1:], again[-1:]
        yield pa.RecordBatch.from_pydict({"key": key[again], "id": doc[again]})

    return keys.repartition("key").sortWithinPartitions("key", "id").mapInArrow(runs, "key long, id long")


def two_lowest(keys: list[np.ndarray], ids: list[int]) -> pa.Table:
    """(key, id) rows with the two smallest ids of each key, from the keys of each id. They tell
    whether a key has several ids, and which is its first once the smallest of all is set aside."""
    key = np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)
    doc = np.repeat(np.array(ids, np.int64), [len(k) for k in keys])
    order = np.lexsort((doc, key))
    key, doc = key[order], doc[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[fresh], doc[fresh]
    low = np.ones(len(key), bool)
    low[2:] = key[2:] != key[:-2]
    return pa.table({"key": key[low], "id": doc[low]})


def _rows(table: pa.Table) -> Iterator[tuple[int, bytes]]:
    return zip(table.column("id").to_pylist(), table.column("text").cast(pa.binary()).to_pylist(), strict=True)


def repeated_words_removed(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 13,
    phrase: int = 5,
    shard_bytes: int = 16 << 20,
) -> DataFrame:
    """Remove each word covered by a window that also starts in a document with a smaller id.

    Returns (id_column, n_words, n_removed, kept_text: the other words joined by single
    spaces, kept_sha256) for every row. Null texts have no words. Rows with one id count as
    one document, and rows without an id as the last one.
    """
    size = F.octet_length(whole_text(text_column)) + 64
    n_shards = max(1, -(-(docs.agg(F.sum(size)).first()[0] or 0) // shard_bytes))
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).alias("shard")
    texts = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("id"), whole_text(text_column).alias("text")
    )
    sharded = texts.select(shard, "id", "text").groupBy("shard")

    def anchors_of(texts: pa.Table) -> pa.Table:
        keys, ids = [], []
        for doc, text in _rows(texts):
            own = anchor_hashes(word_hashes(text.split()), window, phrase)
            keys.append(np.unique(own[np.r_[True, own[1:] != own[:-1]]] if len(own) else own))
            ids.append(doc)
        return two_lowest(keys, ids)

    def windows_of(texts: pa.Table, anchors: pa.Table) -> pa.Table:
        shared = np.unique(anchors.column("key").to_numpy().view(np.uint64))
        keys, ids = [], []
        for doc, text in _rows(texts) if len(shared) else ():
            hashes = word_hashes(text.split())
            recurs = among(anchor_hashes(hashes, window, phrase), shared) >= 0
            if recurs.any():
                keys.append(np.unique(window_hashes(hashes, window)[recurs]))
                ids.append(doc)
        return two_lowest(keys, ids)

    def remove(texts: pa.Table, passages: pa.Table) -> pa.Table:
        told = PassageIndex(texts, passages, window, phrase)
        out = {name: [] for name in ("id", "n_words", "n_removed", "kept_text", "kept_sha256")}
        for doc, text in _rows(texts):
            words = text.split()
            starts = told.repeats(doc, words)
            kept = words
            if len(starts):
                covered = covered_positions(starts, window, len(words))
                kept = [words[k] for k in np.flatnonzero(~covered)]
            left = b" ".join(kept)
            out["id"].append(doc)
            out["n_words"].append(len(words))
            out["n_removed"].append(len(words) - len(kept))
            out["kept_text"].append(left.decode())
            out["kept_sha256"].append(hashlib.sha256(left).hexdigest())
        return pa.table(out, schema=result)

    result = pa.schema(
        [("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]
        + [("kept_sha256", pa.string())]
    )
    anchors = recurring(sharded.applyInArrow(anchors_of, "key long, id long"), later_only=False)
    shard_anchors = anchors.select(shard, "key").groupBy("shard")
    windows = sharded.cogroup(shard_anchors).applyInArrow(windows_of, "key long, id long")
    told = recurring(windows, later_only=True).select(shard, "key", "id")
    cleaned = sharded.cogroup(told.groupBy("shard")).applyInArrow(
        remove, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
    return cleaned.withColumn("id", F.nullif("id", F.lit(LAST_ID))).withColumnRenamed("id", id_column)


class WordLetters(dict):
    """Each word of the phrases as three letters, of which each place has 64 of its own, so that
    automaton nodes have few children and phrases match at word boundaries only."""

    def learn(self, word: bytes) -> str:
        if word not in self:
            n = len(self)
            self[word] = chr(0x100 + n % 64) + chr(0x200 + n // 64 % 64) + chr(0x300 + n // 4096)
        return self[word]


class PassageIndex:
    """The confirmed windows of a shard and an Aho-Corasick automaton of their anchor phrases.

    `passages` has a (key, id) row for each window hash and document of the shard that repeats
    it from an earlier document. The smallest such id tells which other texts repeat it too.
    """

    def __init__(self, texts: pa.Table, passages: pa.Table, window: int, phrase: int):
        self.window, self.phrase = window, phrase
        key, doc = passages.column("key").to_numpy().view(np.uint64), passages.column("id").to_numpy()
        order = np.lexsort((doc, key))
        key, doc = key[order], doc[order]
        first = np.r_[True, key[1:] != key[:-1]] if len(key) else np.empty(0, bool)
        self.keys, self.since = key[first], doc[first]
        self.letters = WordLetters()
        self.automaton = ahocorasick.Automaton()
        tellers = set(self.since.tolist())
        for teller, text in _rows(texts):
            if teller not in tellers:
                continue
            words = text.split()
            hashes = word_hashes(words)
            place = among(window_hashes(hashes, window), self.keys)
            own = np.flatnonzero((place >= 0) & (self.since[place] == teller))
            anchors = np.unique(anchor_hashes(hashes, window, phrase)[own])
            found, at = np.unique(window_hashes(hashes, phrase), return_index=True)
            for start in at[np.searchsorted(found, anchors)].tolist():
                self.automaton.add_word("".join(map(self.letters.learn, words[start : start + phrase])), 1)
        if len(self.automaton):
            self.automaton.make_automaton()

    def repeats(self, doc: int, words: list[bytes]) -> np.ndarray:
        """Where windows start in a text that also stand in a document before `doc`: some of those
        around the places at which the automaton finds a phrase."""
        if len(words) < self.window or not len(self.automaton):
            return np.empty(0, np.int64)
        hits = self.automaton.iter("".join(map(self.letters.get, words, repeat("   "))))
        phrases = (np.fromiter((last for last, _ in hits), np.int64) + 1) // 3 - self.phrase
        if not len(phrases):
            return phrases
        near = np.zeros(len(words), bool)
        for back in range(self.window - self.phrase + 1):
            near[np.maximum(phrases - back, 0)] = True
        starts = np.flatnonzero(near[: len(words) - self.window + 1])
        place = among(window_hashes(word_hashes(words), self.window)[starts], self.keys)
        return starts[(place >= 0) & (self.since[place] <= doc)]
