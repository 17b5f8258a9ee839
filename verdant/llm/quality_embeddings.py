"""Document quality from supervised subword embeddings.

A word is its own hashed vector and those of its character n-grams; neighbouring words
add a hashed vector for the pair. A document is the average of all of them, and a softmax
over it gives the label. Vectors and output weights are learned together by stochastic
gradient descent over a bounded sample of labelled documents.

Once trained, the output is linear in the average, so every hashed vector is reduced to the
one number it adds to the score and whole texts are scored by sums of looked-up numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import WordRows, kept_in_worker, map_columns, whole_text

N_VECTORS = 1 << 17
NGRAMS = (3,)
#: The pair of a word with itself, whatever the word.
REPEAT = N_VECTORS - 1
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_features(word: bytes) -> list[int]:
    """The vectors of a word and of its character n-grams, ends marked. The first is the word's own."""
    marked = f"<{word.decode()}>"
    parts = [marked, *(marked[k : k + n] for n in NGRAMS for k in range(len(marked) - n + 1))]
    digest = xxhash.xxh3_64_intdigest
    return [digest(part) % (N_VECTORS - 1) for part in parts]


def pair_features(first_hash: np.ndarray) -> np.ndarray:
    """The vectors of neighbouring words, from each word's own number."""
    a, b = first_hash[:-1].astype(np.uint64), first_hash[1:].astype(np.uint64)
    mixed = (a * _PAIR + b) * _PAIR >> np.uint64(40)
    return np.where(a == b, REPEAT, mixed % np.uint64(N_VECTORS - 1)).astype(np.int64)


def text_features(text: bytes, known: dict[bytes, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The different vectors of a text and how often each occurs."""
    own, every = [], []
    for word in text.split():
        features = known.get(word)
        if features is None:
            features = known[word] = word_features(word)
        own.append(features[0])
        every += features
    pairs = pair_features(np.array(own, np.int64)) if len(own) > 1 else np.empty(0, np.int64)
    return np.unique(np.concatenate([np.array(every, np.int64), pairs]), return_counts=True)


@dataclass(frozen=True)
class QualityModel:
    #: What each vector adds to the log-odds of label 1.
    weight: np.ndarray
    bias: float


def train(texts: list[bytes], labels: list[int], dim: int = 12, epochs: int = 5, rate: float = 0.5, seed: int = 1) -> QualityModel:
    """Learn vectors and softmax weights by SGD, one document at a time. Both labels weigh the same."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / dim, 1 / dim, (N_VECTORS, dim)).astype(np.float32)
    output, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    known: dict[bytes, list[int]] = {}
    rows = [text_features(text, known) for text in texts]
    share = np.bincount(labels, minlength=2) / max(len(labels), 1)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for k in draw.permutation(len(rows)):
            features, count = rows[k]
            now, step = rate * (1 - step / steps), step + 1
            if not len(features):
                continue
            part = (count / count.sum()).astype(np.float32)
            hidden = part @ vectors[features]
            scores = output @ hidden + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[labels[k]] -= 1
            wrong *= now * 0.5 / max(share[labels[k]], 1e-6)
            change = wrong @ output
            output -= np.outer(wrong, hidden)
            bias -= wrong
            vectors[features] -= np.outer(part * len(features) ** 0.5, change)
    return QualityModel((vectors @ (output[1] - output[0])).astype(np.float64), float(bias[1] - bias[0]))


def log_odds(text: bytes, model: QualityModel, words: WordRows) -> float:
    """Log-odds of label 1: the mean of what the text's vectors add, and the bias."""
    rows = words.of(text.split())
    if not len(rows):
        return model.bias
    pairs = pair_features(rows[:, 2])
    total = rows[:, 0].sum() + model.weight[pairs].sum()
    return total / (rows[:, 1].sum() + len(pairs)) + model.bias


def fit(
    docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, sample_rows: int
) -> QualityModel:
    """Train on at most `sample_rows` labelled rows, chosen by a hash of their id."""
    chosen = labels.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    chosen = chosen.dropna().orderBy(F.xxhash64("id"), "id", "label").limit(sample_rows)
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").orderBy("id", "label").select("text", "label").limit(sample_rows).collect()
    return train([r["text"].encode() for r in rows], [r["label"] for r in rows])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id_column, score: probability of label 1) for every row. A null or wordless text gets
    the score of a text without any vectors; repeated rows get equal scores."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a fixed number of weights

    def word_row(word: bytes) -> list[float]:
        features = word_features(word)
        return [shared.value.weight[features].sum(), len(features), features[0]]

    def score(columns: dict) -> dict:
        model = shared.value
        words = kept_in_worker(model, lambda: WordRows(word_row, 3))
        odds = np.array([log_odds(text, model, words) for text in columns["text"]])
        return {"id": columns["id"], "score": 1 / (1 + np.exp(-np.clip(odds, -50, 50)))}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    return map_columns(rows, score, "id long, score double").withColumnRenamed("id", id_column)
