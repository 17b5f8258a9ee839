"""Language of web pages and documents from several kinds of evidence.

Three sources are combined by Bayes' rule: how likely the text is in each language, what
the page's markup declares, and what other pages of the same host are written in. Host
priors are smoothed towards those of the host's domain, these towards the address suffix,
and these towards the whole corpus, all from grouped sums. A page never counts for itself.
The languages are those that a fair share of the corpus declares; a text that fits none of them is in OTHER.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import map_columns, summed, whole_text, written

N_GRAMS = 1 << 15
#: Neighbouring n-grams tell much the same, so a text counts as this many independent ones at most.
MOST_EVIDENCE = 60
#: How many pages' worth a level of the hierarchy gets from the level above.
SMOOTHING = 10.0
#: The language of texts that fit no known one.
OTHER = "other"
#: A code that fewer of the declaring rows name is taken for a typing error, so the model and the
#: beliefs stored with each page have a bounded size however many codes are declared.
LEAST_SHARE = 1e-4

_HIDDEN = re.compile(r"(?is)<(script|style|noscript)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")


def visible_text(page: str) -> str:
    """The text of an HTML page without markup, scripts and comments."""
    return html.unescape(_HIDDEN.sub(" ", page))


#: Letters in lower case; every other character parts words. Bytes over 127 belong to letters with accents.
_LETTER = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], np.uint32)


def trigrams(text: bytes) -> np.ndarray:
    """Places of the text's trigrams around each letter, in bytes, among N_GRAMS."""
    letters = np.r_[_LETTER[32], _LETTER[np.frombuffer(text.lower(), np.uint8)], _LETTER[32]]
    grams = (letters[:-2] * np.uint32(7919) + letters[1:-1] * np.uint32(211) + letters[2:]) % np.uint32(N_GRAMS)
    return grams[letters[1:-1] != 32]


@dataclass(frozen=True)
class TextModel:
    #: The known languages, then OTHER.
    languages: list[str]
    #: Log-probability of each n-gram in each language.
    weight: np.ndarray


def fit_text_model(
    rows: DataFrame, languages: list[str] | None = None, sample_rows: int = 800, least_share: float = LEAST_SHARE
) -> TextModel:
    """N-gram probabilities from about `sample_rows` rows (id, text, declared) of each language.

    Without `languages`, all are known that at least `least_share` of the declaring rows with letters name. OTHER has a background
    model, half the mean of all languages and half any n-gram alike. Each language is smoothed
    towards it, so what a language has never seen fits OTHER better.
    """
    telling = rows.where(F.col("declared").isNotNull() & F.col("text").rlike(r"\p{L}"))
    if languages is not None:
        telling = telling.where(F.col("declared").isin(languages))
    n_rows = {row["declared"]: row["count"] for row in telling.groupBy("declared").count().collect()}  # two letters each
    if languages is None:
        least = least_share * sum(n_rows.values())
        n_rows = {code: n for code, n in n_rows.items() if n >= least}
        telling = telling.where(F.col("declared").isin(list(n_rows)))
    known = sorted(n_rows) if languages is None else languages
    counts = np.zeros((len(known), N_GRAMS))
    if n_rows:
        shares = F.create_map(*(F.lit(x) for code, n in n_rows.items() for x in (code, min(1.0, sample_rows / n))))
        place = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 40)) / float(1 << 40)

        def count(columns: dict) -> np.ndarray:
            sums = np.zeros(counts.shape)
            for code, text in zip(columns["declared"], columns["text"], strict=True):
                sums[known.index(code)] += np.bincount(trigrams(text.encode()), minlength=N_GRAMS)
            return sums.ravel()

        sample = telling.where(place < shares[F.col("declared")]).select("declared", "text")
        counts = summed(sample, count, counts.size).reshape(counts.shape)
    n_grams = counts.sum(axis=1, keepdims=True)
    mean = (counts / np.maximum(n_grams, 1)).sum(axis=0) / max(len(known), 1)
    background = (mean + 1 / N_GRAMS) / (mean.sum() + 1)
    smoothed = (counts + 0.5 * N_GRAMS * background) / (n_grams + 0.5 * N_GRAMS)
    return TextModel([*known, OTHER], np.log(np.vstack([smoothed, background])))


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _sums(languages: list[str], column: str) -> F.Column:
    return F.array(*(F.sum(F.col(column)[k]) for k in range(len(languages)))).alias("sums")


def host_sums(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """For each host the summed text beliefs of its pages, its domain's and its suffix's."""
    hosts = evidence.groupBy("host").agg(_sums(languages, "belief"))
    labels = F.split("host", r"\.")
    hosts = hosts.select(
        "host", F.col("sums").alias("host_sums"), F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2).alias("domain")
    )
    hosts = written(hosts.withColumn("suffix", F.element_at("domain", -1)), "hosts")
    domains = hosts.groupBy("domain").agg(_sums(languages, "host_sums")).withColumnRenamed("sums", "domain_sums")
    suffixes = hosts.groupBy("suffix").agg(_sums(languages, "host_sums")).withColumnRenamed("sums", "suffix_sums")
    joined = hosts.join(domains, "domain").join(suffixes, "suffix")
    return written(joined.select("host", "host_sums", "domain_sums", "suffix_sums"), "host-sums")


def identify_languages(
    rows: DataFrame, languages: list[str] | None = None, sample_rows: int = 800, least_share: float = LEAST_SHARE
) -> DataFrame:
    """Find the language of each row of (id, text, declared, host).

    Returns (id, language, probability, text_language) for every row; text_language is what
    the text alone says, null without letters. `declared` may be null or any string; what
    begins with a code of two letters counts, if it is one of `languages` or, where these are not
    given, if at least `least_share` of the declaring rows name it.
    A text that fits no known language is in OTHER. Null hosts are one host. Without any text the declared language and the
    host decide. Repeated rows get equal results.
    """
    rows = rows.select(
        "id",
        whole_text("text").alias("text"),
        F.nullif(F.regexp_extract(F.lower("declared"), "^[a-z]{2}(?![a-z])", 0), F.lit("")).alias("declared"),
        F.coalesce(F.lower("host"), F.lit("")).alias("host"),
    )
    fitted = fit_text_model(rows, languages, sample_rows, least_share)
    languages, known = fitted.languages, fitted.languages[:-1]
    model = rows.sparkSession.sparkContext.broadcast(fitted)  # a fixed size for each language

    def read(columns: dict) -> dict:
        weight = model.value.weight.T
        found = [trigrams(text) for text in columns.pop("text")]
        grams = np.array([len(f) for f in found]).reshape(-1, 1)
        sums = np.array([weight[f].sum(axis=0) for f in found]).reshape(-1, len(languages))
        likely = sums * np.minimum(grams, MOST_EVIDENCE) / np.maximum(grams, 1)
        return columns | {"likely": likely.tolist(), "belief": softmax(likely).tolist(), "spoken": (grams[:, 0] > 0).tolist()}

    evidence = written(
        map_columns(rows, read, "id long, declared string, host string, likely array<double>, belief array<double>, spoken boolean"),
        "language-evidence",
    )
    # How often each language's pages declare each language: a small table whatever the corpus.
    told = evidence.where(F.col("declared").isin(known) & F.col("spoken")).groupBy("declared")
    declares = np.full((len(languages), len(known)), 0.5) + np.eye(len(languages), len(known))
    for row in told.agg(_sums(languages, "belief")).collect():
        declares[:, known.index(row["declared"])] += row["sums"]
    declares = np.log(declares / declares.sum(axis=1, keepdims=True))
    overall = np.array(evidence.agg(_sums(languages, "belief")).first()["sums"], float)
    overall = np.nan_to_num(overall) + 1.0

    def combine(columns: dict) -> dict:
        likely, own = np.array(columns["likely"]), np.array(columns["belief"])
        prior = np.tile(overall / overall.sum(), (len(own), 1))
        for level in ("suffix_sums", "domain_sums", "host_sums"):
            others = np.maximum(np.array(columns[level]) - own, 0)
            prior = (others + SMOOTHING * prior) / (others.sum(axis=1, keepdims=True) + SMOOTHING)
        scores = likely + np.log(prior)
        for k, code in enumerate(columns["declared"]):
            if code and code.decode() in known:
                scores[k] += declares[:, known.index(code.decode())]
        final = softmax(scores)
        best, text_best = final.argmax(axis=1), likely.argmax(axis=1)
        return {
            "id": columns["id"],
            "language": [languages[k] for k in best],
            "probability": final.max(axis=1),
            "text_language": [languages[k] if s else None for k, s in zip(text_best, columns["spoken"], strict=True)],
        }

    joined = evidence.join(host_sums(evidence, languages), "host")
    return map_columns(joined, combine, "id long, language string, probability double, text_language string")


def page_evidence(pages: DataFrame) -> DataFrame:
    """(id, text, declared, host) of web pages given as (page_id, url, html), parsed once and written."""

    def parse(columns: dict) -> dict:
        return {"id": columns["id"], "text": [visible_text(p.decode()) for p in columns["html"]]} | {
            name: [v and v.decode() for v in columns[name]] for name in ("declared", "host")
        }

    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    rows = pages.select(
        F.col("page_id").cast("long").alias("id"), whole_text("html").alias("html"), declared.alias("declared"), host.alias("host")
    )
    return written(map_columns(rows, parse, "id long, text string, declared string, host string"), "page-texts")
