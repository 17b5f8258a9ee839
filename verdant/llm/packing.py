"""Pack tokenized documents into sequences of fixed length with little padding.

Documents are tokenized once and cut into pieces. Whole sequences' worth of a
long document fill sequences of their own; what is left is packed first-fit
decreasing, in randomised groups of documents that run independently.
"""

from __future__ import annotations

import re
import sys
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from verdant.llm.text import kept_in_worker, map_columns, whole_text

END_OF_DOCUMENT = np.zeros(1, "<u4").tobytes()
PIECE = "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


class WordTokens(dict):
    """Token ids (little-endian unsigned 32-bit) of words with the space before them.

    The byte-level tokenizer never joins the two sides of a single space, so a text's
    ids are those of its words in turn. Words recur, so most are looked up.
    """

    space_run = re.compile(r" \s"), re.compile(r"[^\S ] ")
    single_space = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokenizer_file: str, most: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.most = most
        self.marks = {mark: self.encode(mark) for mark in ".,"}
        size = self.tokenizer.get_vocab_size()
        #: Which ids begin with a space, as only the first of a word does.
        self.spaced = np.array([(self.tokenizer.id_to_token(k) or "").startswith("\u0120") for k in range(size)])

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def learn(self, words: list[str]) -> None:
        """Tokenize new words in one call, which costs much less than a call for each."""
        if len(self) + len(words) > self.most:
            self.clear()
        together = []
        for word in words:
            if " " in word or word[-1].isspace():
                self[word] = self.encode(" " + word)
            else:
                together.append(word)
        if together:
            ids = self.tokenizer.encode_batch_fast([" " + " ".join(together)], add_special_tokens=False)[0].ids
            ids = np.array(ids, "<u4")
            starts = (4 * np.flatnonzero(self.spaced[ids])).tolist()
            raw = ids.tobytes()
            self.update(zip(together, (raw[a:b] for a, b in zip(starts, [*starts[1:], len(raw)], strict=True)), strict=True))

    def of(self, text: str) -> bytes:
        """The ids of a whole text, the same as the tokenizer gives for it in one call."""
        if any(run.search(text) for run in self.space_run) or text[:1].isspace() or text[-1:].isspace():
            first, *words = self.single_space.split(text)
        else:
            first, *words = text.split(" ")
        ids = list(map(self.get, words))
        if None in ids:
            new = [k for k, known in enumerate(ids) if known is None]
            for k in new:  # the tokenizer parts letters from punctuation
                word = words[k]
                if word[-1] in self.marks and word[:-1].isalpha() and word[:-1] in self:
                    ids[k] = self[word] = self[word[:-1]] + self.marks[word[-1]]
            new = [k for k in new if ids[k] is None]
            self.learn(list({words[k] for k in new}))
            for k in new:
                ids[k] = self[words[k]]
        return self.encode(first) + b"".join(ids)


class FirstFit:
    """Bins in the order they are opened, under a tournament tree of their free space."""

    def __init__(self, n_bins: int, capacity: int):
        self.leaves = 1 << max(0, (n_bins - 1).bit_length())
        self.free = [capacity] * (2 * self.leaves)
        self.capacity = capacity

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room for it; returns (bin, offset there)."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        offset = self.capacity - free[node]
        free[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found, offset


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int, id_column: str, text_column: str, keep_ids: bool
) -> DataFrame:
    """Each document's ids and one id 0 after them, cut into pieces of at most `length`."""

    def cut(columns: dict) -> dict:
        tokens = kept_in_worker(sys.intern(tokenizer_file), lambda: WordTokens(tokenizer_file))
        out = {name: [] for name in ("id", "start", "length", "ids_crc32", "doc_tokens", "ids")}
        for doc, text in zip(columns["id"], columns["text"], strict=True):
            ids = tokens.of(text.decode()) + END_OF_DOCUMENT
            for start in range(0, len(ids), 4 * length):
                piece = ids[start : start + 4 * length]
                out["id"].append(doc)
                out["start"].append(start // 4)
                out["length"].append(len(piece) // 4)
                out["ids_crc32"].append(zlib.crc32(piece))
                out["doc_tokens"].append(len(ids) // 4)
                out["ids"].append(piece if keep_ids else b"")
        return out

    return map_columns(
        docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text")), cut, PIECE
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = True,
    group_bytes: int = 16 << 20,
    seed: int = 11,
) -> DataFrame:
    """Place every document's tokens in sequences of at most `length` ids.

    Returns one row per piece: (id_column, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids), where ids are little-endian unsigned 32-bit and empty
    without `keep_ids`. Each id of a document lies in exactly one piece, and the pieces of
    a sequence leave no gap. Null and empty texts are the single id 0. Repeated rows are
    packed as often as they occur, and an empty table gives no sequence. Pieces are packed in
    random groups of about `group_bytes` of text, so a very long document is shared out too.
    """
    pieces = token_pieces(docs, tokenizer_file, length, id_column, text_column, keep_ids)
    total = docs.agg(F.sum(F.octet_length(whole_text(text_column)) + 1)).first()[0] or 0
    n_groups = max(1, -(-total // group_bytes))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "id", "start"], ascending=[False, True, True], kind="stable")
        bins = FirstFit(len(group), length)
        placed = [bins.place(size) for size in group["length"].tolist()]
        group["sequence_id"] = [(key[0] << 32) + found for found, _ in placed]
        group["offset"] = [offset for _, offset in placed]
        return group.drop(columns="pack_group")

    grouped = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.lit(seed), "id", "start", "ids_crc32"), F.lit(n_groups)))
    packed = grouped.groupBy("pack_group").applyInPandas(pack, f"{PIECE}, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the pieces of each sequence joined in place, without padding."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.array_join(F.transform(ordered, lambda p: F.hex(p["ids"])), "").alias("h")).select(
        "sequence_id", F.unhex("h").alias("ids")
    )
