"""Documents for the tests of the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, `key` int"


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """One row per text, with two columns whose names the operators use themselves."""
    ids = ids if ids is not None else list(range(len(texts)))
    rows = [(i, t, "en", "src0", None if t is None else len(t), "b", 7) for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 5) -> list[str | None]:
    """Nulls, empty and blank texts, copies, near copies, a shared passage, one long text and odd white space."""
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(900)] + ["naïve", "日本", "A-B", "x y", "x\x1cy"]
    prose = [" ".join(draw.choices(words, k=draw.randint(5, 120))) for _ in range(40)]
    passage = " ".join(draw.choices(words, k=20))
    near = prose[3].split()
    near[len(near) // 2] = "changed"
    return [
        *prose,
        None,
        "",
        " \n\t",
        prose[0],
        prose[0].replace(" ", "\n "),
        prose[1] + "  ",
        " ".join(near),
        *(f"{p[:80]} {passage} {p[80:]}" for p in prose[5:15]),
        "same words again " * 30,
        " ".join(draw.choices(words, k=30_000)),
        "one",
        None,
    ]
