"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints are made once per text. Two fingerprints within `radius` bits of
each other agree in at least ``BLOCKS - radius`` of the BLOCKS bit blocks, so
every distinct fingerprint is filed under each choice of that many blocks and
only fingerprints of one shard (equal bits in the chosen blocks) need to be
compared. Each shard's BK-tree meets its queries in one task; no table of all
fingerprints is sent anywhere.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.components import connected_components
from verdant.llm.text import map_columns, whole_text, written

BLOCKS = 6
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OF_HASH = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int = 4, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only
    if not words:
        return 0
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), "<u8", len(words) - shingle + 1)
    per_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OF_HASH).ravel(), minlength=2048)
    set_bits = (per_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int = 4, seed: int = 42) -> DataFrame:
    """(id, fingerprint as a signed long) of every row."""

    def digest(columns: dict) -> dict:
        codes = [fingerprint(t, shingle, seed) for t in columns["text"]]
        return {"id": columns["id"], "fingerprint": np.array(codes, np.uint64).view(np.int64)}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    return map_columns(rows, digest, "id long, fingerprint long")


def tree_components(codes: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct codes, the position of one member of its component,
    where codes within `radius` bits are linked.

    One BK-tree node is handled at a time, for all queries that reach it: the
    members below it are filed by their distance to the node's code, and a query
    follows only children whose distance is within `radius` of its own. A child is
    skipped when it and its queries are known to be one component already.
    """
    component = np.arange(len(codes))
    everyone = np.arange(len(codes))
    todo = [(everyone, everyone)]
    while todo:
        queries, members = todo.pop()
        node, below = members[0], members[1:]
        far = np.bitwise_count(codes[queries] ^ codes[node])
        near = np.unique(component[queries[far <= radius]])
        near = np.union1d(near, component[node : node + 1])
        if len(near) > 1:
            component[np.isin(component, near)] = near[0]
        if not len(below):
            continue
        apart = np.bitwise_count(codes[below] ^ codes[node])
        for distance in np.unique(apart):
            child = below[apart == distance]
            follow = queries[np.abs(far.astype(np.int16) - np.int16(distance)) <= radius]
            if len(follow) and np.any(component[follow] != component[child[0]]) | np.any(
                component[child] != component[child[0]]
            ):
                todo.append((follow, child))
    return component


def _shard_keys(codes: np.ndarray, radius: int) -> list[np.ndarray]:
    """For each choice of blocks, the codes with all other bits cleared."""
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [codes & np.uint64(sum(chosen)) for chosen in combinations(masks, BLOCKS - radius)]


def near_links(codes: DataFrame, radius: int = 4) -> DataFrame:
    """Links (u, v) that connect every pair of fingerprints within `radius` bits,
    directly or through others; as many as the linked fingerprints at most, for
    each choice of blocks. `codes` has the distinct fingerprints."""
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be under {BLOCKS}")

    def filed(columns: dict) -> dict:
        own = np.array(columns["fingerprint"], np.int64).view(np.uint64)
        keys = _shard_keys(own, radius)
        return {
            "choice": np.repeat(np.arange(len(keys), dtype=np.int32), len(own)),
            "key": np.concatenate(keys).view(np.int64),
            "code": np.tile(own, len(keys)).view(np.int64),
        }

    def search(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values(["choice", "key", "code"])
        choice, key = shards["choice"].to_numpy(), shards["key"].to_numpy()
        code = shards["code"].to_numpy()
        first = np.flatnonzero(np.r_[True, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])])
        links = []
        for a, b in zip(first, np.r_[first[1:], len(code)], strict=True):
            if b - a > 1:
                own = code[a:b]
                centre = own[tree_components(own.view(np.uint64), radius)]
                linked = centre != own
                links.append(np.stack([own[linked], centre[linked]]))
        u, v = np.concatenate(links, axis=1) if links else np.empty((2, 0), np.int64)
        return pd.DataFrame({"u": u, "v": v})

    shards = map_columns(codes, filed, "choice int, key long, code long")
    bits = F.xxhash64("choice", "key")
    n_groups = max(8, -(-codes.count() // 20_000))
    return (
        shards.groupBy(F.pmod(bits, F.lit(n_groups)).alias("shard"))
        .applyInPandas(search, "u long, v long")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    radius: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most `radius` bits.

    Returns (id_column, fingerprint string of 16 hex digits, component_id: the
    smallest id of the group) for every row. Null and wordless texts have the
    fingerprint zero and link like any other. Rows without an id keep their
    fingerprint and take part in links, but never name a group. Repeated rows stay.
    """
    marked = written(fingerprints(docs, id_column, text_column, shingle, seed), "fingerprints")
    first = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(first.select("fingerprint"), radius))
    grouped = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(grouped.join(names, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(named, "fingerprint").select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
