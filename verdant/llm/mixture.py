"""Sample a corpus so that its tokens follow target shares of source, language and topic.

Tokens are summed by (source, language, topic) cell. Iterative proportional fitting rakes the
table of cells until the sampled tokens meet the quotas of each margin, and each document is then
drawn with the probability of its cell, by a seeded hash of its id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.sizing import broadcast_if_small
from verdant.llm.text import kept_in_worker, map_columns, summed, whole_text, written

N_TERMS = 4096
COUNTED = ("id bigint", "source string", "lang string", "n_tokens bigint", "hashed_terms binary", "term_counts binary")
MARGINS = ("source", "lang", "topic")
#: Quotas of languages and topics are met to within this part of all sampled tokens.
TOLERANCE = 0.001
#: Documents that a pass brings as possible centres of topics.
CANDIDATES = 32


@dataclass(frozen=True)
class TopicModel:
    #: How much each hashed term tells: the rarer, the more.
    rarity: np.ndarray
    #: Each topic's share of every term, as vectors of length 1.
    centres: np.ndarray


def term(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) % N_TERMS


class TermOfWord(dict):
    """The hashed term of each word, found when a worker first meets the word.

    A worker keeps this while it does other work, so it holds common words and few others."""

    MOST = 50_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = term(word)
        return self[word]


def count_terms(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, source, lang, n_tokens, hashed_terms, term_counts) of every row, written; tokens are words.

    The last two are packed arrays of the text's terms and how often it has each. A table that
    this function made is returned as it is.
    """
    if [(f.name, f.dataType.simpleString()) for f in docs.schema] == [tuple(c.split()) for c in COUNTED]:
        return docs

    def read(columns: dict) -> dict:
        terms = kept_in_worker(TermOfWord, TermOfWord)
        found = {"n_tokens": [], "hashed_terms": [], "term_counts": []}
        for text in columns["text"]:
            words = text.split()
            counts = np.bincount(np.fromiter(map(terms.__getitem__, words), np.int64, len(words)), minlength=N_TERMS)
            present = np.flatnonzero(counts)
            found["n_tokens"].append(len(words))
            found["hashed_terms"].append(present.astype(np.uint16).tobytes())
            found["term_counts"].append(counts[present].astype(np.uint32).tobytes())
        names = {name: [v and v.decode() for v in columns[name]] for name in ("source", "lang")}
        return {"id": columns["id"]} | names | found

    rows = docs.select(F.col(id_column).cast("long").alias("id"), "source", "lang", whole_text(text_column).alias("text"))
    return written(map_columns(rows, read, ", ".join(COUNTED)), "terms")


class TermVectors:
    """Vectors of length 1 for a batch of rows from `count_terms`, by their terms other than zero."""

    def __init__(self, columns: dict, rarity: np.ndarray):
        self.terms = np.frombuffer(b"".join(columns["hashed_terms"]), np.uint16).astype(np.int64)
        self.sizes = np.array([len(packed) // 2 for packed in columns["hashed_terms"]], np.int64)
        self.rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        values = np.log1p(np.frombuffer(b"".join(columns["term_counts"]), np.uint32)) * rarity[self.terms]
        lengths = np.sqrt(np.bincount(self.rows, values**2, len(self.sizes)))
        self.values = values / np.maximum(lengths, 1e-9)[self.rows]

    def likeness(self, centres: np.ndarray) -> np.ndarray:
        """Cosine of each row with each centre."""
        likeness = np.zeros((len(self.sizes), len(centres)))
        if len(self.terms):
            filled = self.sizes > 0
            starts = (np.cumsum(self.sizes) - self.sizes)[filled]
            for k, centre in enumerate(centres):
                likeness[filled, k] = np.add.reduceat(centre.take(self.terms) * self.values, starts)
        return likeness


def first_centres(counted: DataFrame, rarity: np.ndarray, n_topics: int, seed: int) -> np.ndarray:
    """Documents to start from, drawn from all by how little they are like those before them.

    Each pass over the documents brings some candidates and fills half of the places still open, so
    that documents of a rare kind, which only stand out once the others have their centres, get one."""
    centres = np.zeros((0, N_TERMS))
    packed = ("hashed_terms", "term_counts")

    def lucks(columns: dict, centres: np.ndarray) -> np.ndarray:
        """The largest of these keys falls on a row with a chance in proportion to how unlike the centres it is."""
        unlike = 1 - TermVectors(columns, rarity).likeness(centres).max(axis=1, initial=0)
        unlike[np.array([not terms for terms in columns["hashed_terms"]], bool)] = 0
        return np.where(unlike > 1e-6, np.log(np.array(columns["chance"])) / np.maximum(unlike, 1e-6), -np.inf)

    while len(centres) < n_topics:

        def draw(columns: dict, centres: np.ndarray = centres) -> dict:
            luck = lucks(columns, centres)
            best = np.argsort(-luck)[:CANDIDATES]
            return {"luck": luck[best]} | {name: [columns[name][k] for k in best] for name in (*packed, "chance")}

        chance = (F.pmod(F.xxhash64(F.lit(seed + len(centres)), "id", "hashed_terms"), F.lit(1 << 40)) + 1) / float((1 << 40) + 1)
        drawn = map_columns(counted.select(*packed, chance.alias("chance")), draw, "luck double, hashed_terms binary, term_counts binary, chance double")
        best = drawn.where(F.col("luck") > float("-inf")).orderBy(F.desc("luck"), *packed).limit(CANDIDATES).collect()
        if not best:  # every document is like one of the centres
            break
        columns = {name: [r[name] if name == "chance" else bytes(r[name]) for r in best] for name in (*packed, "chance")}
        for _ in range(-(-(n_topics - len(centres)) // 2)):
            luck = lucks(columns, centres)
            place = int(luck.argmax())
            if luck[place] == -np.inf:
                break
            vector = TermVectors({name: [columns[name][place]] for name in packed}, rarity)
            centres = np.vstack([centres, np.bincount(vector.terms, vector.values, N_TERMS)])
    return np.vstack([centres, np.zeros((n_topics - len(centres), N_TERMS))])


def fit_topics(
    docs: DataFrame,
    n_topics: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 3,
    rounds: int = 6,
) -> TopicModel:
    """Topics as groups of like vocabulary: spherical k-means over the hashed terms of all documents.

    `docs` are documents or what `count_terms` gives for them.
    """
    counted = count_terms(docs, id_column, text_column)
    packed = counted.select("hashed_terms", "term_counts")

    def holders(columns: dict) -> np.ndarray:
        return np.bincount(np.frombuffer(b"".join(columns["hashed_terms"]), np.uint16), minlength=N_TERMS)

    rarity = np.log((1 + counted.count()) / (1 + summed(packed, holders, N_TERMS)))
    centres = first_centres(counted, rarity, n_topics, seed)
    for _ in range(rounds):

        def members(columns: dict, centres: np.ndarray = centres) -> np.ndarray:
            vectors = TermVectors(columns, rarity)
            nearest = vectors.likeness(centres).argmax(axis=1)
            # Whole numbers add up to the same in any order.
            return np.bincount(nearest[vectors.rows] * N_TERMS + vectors.terms, np.rint(vectors.values * (1 << 20)), n_topics * N_TERMS)

        sums = summed(packed, members, n_topics * N_TERMS).reshape(n_topics, N_TERMS)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        before, centres = centres, np.where(lengths > 0, sums / np.maximum(lengths, 1), centres)
        if np.abs(centres - before).max() < 1e-2:
            break
    return TopicModel(rarity, centres)


def topics_and_tokens(docs: DataFrame, model: TopicModel, id_column: str, text_column: str) -> DataFrame:
    """(id, source, lang, topic, n_tokens) of every row; tokens are words."""

    def read(columns: dict) -> dict:
        topics = TermVectors(columns, model.rarity).likeness(model.centres).argmax(axis=1)
        names = {name: [v and v.decode() for v in columns[name]] for name in ("source", "lang")}
        return {"id": columns["id"], "topic": topics, "n_tokens": columns["n_tokens"]} | names

    return map_columns(count_terms(docs, id_column, text_column), read, "id long, source string, lang string, topic int, n_tokens long")


def quotas(tokens: np.ndarray, power: float, budget: float) -> np.ndarray:
    """How many tokens to keep of each value: in proportion to its tokens raised to `power`, but
    never more than it has. What scarce values can't fill, the others share."""
    raised = np.power(tokens, power, where=tokens > 0, out=np.zeros_like(tokens))
    return np.minimum(tokens, min(water_level(tokens, raised, budget), 1e300) * raised)


def water_level(tokens: np.ndarray, raised: np.ndarray, budget: float) -> float:
    """The factor at which min(tokens, factor * raised) adds up to the budget."""
    held = np.flatnonzero(raised > 0)
    order = held[np.argsort(tokens[held] / raised[held])]
    tokens, raised = tokens[order], raised[order]
    whole = np.concatenate([[0], np.cumsum(tokens)])  # with the first k values whole
    open_ = np.concatenate([np.cumsum(raised[::-1])[::-1], [0]])
    levels = (budget - whole[:-1]) / open_[:-1]
    fits = np.flatnonzero(levels <= tokens / raised)
    return float(levels[fits[0]]) if len(fits) else np.inf


def _scales(tokens: np.ndarray, weights: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For each row the factor at which its cells' min(1, factor * weight) keep the tokens wanted."""
    low, high = np.full(len(wanted), -40.0), np.full(len(wanted), 40.0)
    for _ in range(40):
        middle = (low + high) / 2
        kept = np.bincount(rows, tokens * np.minimum(1, np.exp(middle)[rows] * weights), len(wanted))
        low, high = np.where(kept < wanted, middle, low), np.where(kept < wanted, high, middle)
    return np.exp(high)


def rake(cells: DataFrame, power: dict[str, float], budget_share: float, rounds: int = 20) -> DataFrame:
    """(source, lang, topic, keep): keep probabilities that meet the quotas of every margin.

    `cells` has source, lang, topic and their tokens `n`. Each round passes once over the sources:
    every source scales its own cells to its quota, and what that leaves of each language and topic
    is added up, one number each, to scale those margins for the next round. Where the margins
    contradict each other, the sources' quotas are met.
    """
    small = cells.groupBy("lang", "topic").agg(F.sum("n").alias("n")).collect()  # one row for each language and topic
    langs = {name: k for k, name in enumerate(sorted({r["lang"] for r in small}, key=lambda v: (v is not None, v or "")))}
    n_topics = max((r["topic"] for r in small), default=0) + 1
    table = np.zeros((len(langs), n_topics))
    for r in small:
        table[langs[r["lang"]], r["topic"]] = r["n"]
    budget = budget_share * table.sum()
    by_lang, by_topic = (quotas(table.sum(axis=k), power.get(m, 1.0), budget) for k, m in ((1, "lang"), (0, "topic")))

    sources = cells.groupBy("source").agg(F.sum("n").cast("double").alias("n"), F.collect_list(F.struct("lang", "topic", "n")).alias("cells"))
    sources = written(sources, "sources")
    # The level of the sources' quotas follows from sums over sources of about the same size.
    raised = F.pow("n", F.lit(power.get("source", 1.0)))
    bins = sources.where("n > 0").groupBy(F.round(F.log2("n") * 64)).agg(F.sum("n"), F.sum(raised)).collect()
    level = water_level(np.array([r[1] for r in bins]), np.array([r[2] for r in bins]), budget)
    sources = sources.withColumn("quota", F.least(F.col("n"), F.lit(min(level, 1e300)) * raised))

    def flat(columns: dict, factors: np.ndarray) -> tuple[np.ndarray, ...]:
        """(row, language, topic, tokens, keep) of every cell of a batch of sources."""
        rows = np.repeat(np.arange(len(columns["cells"])), [len(c) for c in columns["cells"]])
        listed = [cell for c in columns["cells"] for cell in c]
        lang = np.array([langs[cell["lang"]] for cell in listed], np.int64)
        topic = np.array([cell["topic"] for cell in listed], np.int64)
        tokens = np.array([cell["n"] for cell in listed], np.float64)
        weights = factors[lang, topic]
        return rows, lang, topic, tokens, np.minimum(1, _scales(tokens, weights, rows, np.array(columns["quota"], np.float64))[rows] * weights)

    factors = np.ones_like(table)
    for _ in range(rounds):

        def left(columns: dict, factors: np.ndarray = factors) -> np.ndarray:
            _, lang, topic, tokens, keep = flat(columns, factors)
            return np.bincount(lang * n_topics + topic, tokens * keep, table.size)

        kept = summed(sources, left, table.size).reshape(table.shape)
        off = max(np.abs(kept.sum(axis=k) - want).max(initial=0) for k, want in ((1, by_lang), (0, by_topic)))
        if off <= TOLERANCE * budget:
            break
        for _ in range(5):
            for k, want in ((1, by_lang), (0, by_topic)):
                scale = np.expand_dims(np.clip(want / np.maximum(kept.sum(axis=k), 1e-9), 0.1, 10), k)
                kept, factors = kept * scale, np.clip(factors * scale, 1e-9, 1e9)

    def spread(columns: dict) -> dict:
        rows, _, topic, _, keep = flat(columns, factors)
        names = [v and v.decode() for v in columns["source"]]
        lang = [cell["lang"] for c in columns["cells"] for cell in c]
        return {"source": [names[k] for k in rows], "lang": lang, "topic": topic, "keep": keep}

    return written(map_columns(sources, spread, "source string, lang string, topic int, keep double"), "raked")


def mix(
    docs: DataFrame,
    model: TopicModel,
    power: dict[str, float],
    budget_share: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 29,
) -> DataFrame:
    """Draw documents so that tokens follow each margin's shares raised to `power[margin]`.

    `docs` has the columns source and lang, or is what `count_terms` gives for them. Returns
    (id_column, source, lang, topic, n_tokens, keep_probability, kept) for every row. About
    `budget_share` of all tokens are kept: at 1 everything, and the lower it is, the nearer the
    large values come to their targets. Values too scarce for their target are kept whole and the
    others share the rest, so a tiny source changes nothing for them. Every source and language has
    its own target, null as well. Documents without words are kept as likely as others of their
    cell, and repeated rows are kept or left together. Texts may have any length.
    """
    marks = written(topics_and_tokens(docs, model, id_column, text_column), "topics")
    cells = written(marks.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n")), "cells")
    # In a struct, nulls are equal to each other.
    key = F.struct(*MARGINS).alias("cell")
    raked = rake(cells, power, budget_share).select(key, F.col("keep").alias("keep_probability"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 40)) / float(1 << 40)
    return (
        marks.withColumn("cell", key)
        .join(broadcast_if_small(raked), "cell")
        .select(F.col("id").alias(id_column), *MARGINS, "n_tokens", "keep_probability", (drawn < F.col("keep_probability")).alias("kept"))
    )
