"""Quality rules as a short-circuit cascade.

Each rule looks at measures of a text that are taken when first asked for. The cost
and the rejections of each rule are estimated on a sample, and documents then meet the
rules in order of rejections per second until one rejects them. The order decides how
much work is done, never which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.llm.text import covered_positions, map_columns, whole_text, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8


class TextMeasures:
    """Measures of one UTF-8 text, each taken once and only when used."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return sum(not line.isspace() for line in self.text.split(b"\n") if line)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of eight words that occur twice or more."""
        windows = window_hashes(word_hashes(self.words), REPEAT_WINDOW)
        _, which, count = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = np.flatnonzero(count[which] > 1)
        return int(covered_positions(repeated, REPEAT_WINDOW, self.n_words).sum()) if len(repeated) else 0

    @cached_property
    def n_shouted(self) -> int:
        """Words with letters that are all capitals."""
        return sum(map(str.isupper, self.text.decode().split()))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMeasures], bool]


#: Rejects texts that are too short, or made up mostly of repeats, symbols, shouting or repeated lines.
DEFAULT_RULES = (
    Rule("few_words", lambda m: m.n_words < 20),
    Rule("repeated_words", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
    Rule("symbols", lambda m: 10 * m.n_symbols > 3 * m.n_words),
    Rule("shouting", lambda m: 2 * m.n_shouted > m.n_words),
    Rule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def cascade_order(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_column: str = "text", sample_rows: int = 2000
) -> list[Rule]:
    """The rules by rejections per second of work, most first, as seen on about
    `sample_rows` rows. Each rule is timed on fresh measures; only sums reach the driver."""

    def try_rules(columns: dict) -> dict:
        seconds, rejected = [], []
        for rule in rules:
            began = time.perf_counter()
            rejected.append(sum(rule.rejects(TextMeasures(text)) for text in columns["text"]))
            seconds.append(time.perf_counter() - began)
        return {"rule": [r.name for r in rules], "seconds": seconds, "rejected": rejected}

    n_rows = docs.count()
    sample = docs.select(whole_text(text_column).alias("text")).sample(min(1.0, sample_rows / max(n_rows, 1)), seed=7)
    tried = map_columns(sample, try_rules, "rule string, seconds double, rejected long")
    seen = {r["rule"]: r for r in tried.groupBy("rule").agg(F.sum("seconds").alias("s"), F.sum("rejected").alias("n")).collect()}
    gain = {rule.name: (seen[rule.name]["n"] / max(seen[rule.name]["s"], 1e-9)) if rule.name in seen else 0.0 for rule in rules}
    return sorted(rules, key=lambda rule: -gain[rule.name])


def apply_cascade(
    docs: DataFrame,
    order: Sequence[Rule],
    id_column: str = "doc_id",
    text_column: str = "text",
    measures: Sequence[str] = (),
) -> DataFrame:
    """(id_column, the named measures, kept) for every row.

    A row is kept if no rule rejects it; rules after the first that rejects are skipped.
    `measures` are taken for every row, so name only those that are wanted. Null texts
    count as empty; repeated rows each get their verdict.
    """

    def judge(columns: dict) -> dict:
        taken = [TextMeasures(text) for text in columns["text"]]
        out = {"id": columns["id"], "kept": [not any(rule.rejects(m) for rule in order) for m in taken]}
        return out | {name: [getattr(m, name) for m in taken] for name in measures}

    rows = docs.select(F.col(id_column).cast("long").alias("id"), whole_text(text_column).alias("text"))
    schema = ", ".join(["id long", "kept boolean", *(f"{name} long" for name in measures)])
    return map_columns(rows, judge, schema).select(F.col("id").alias(id_column), *measures, "kept")
