"""Helpers shared by the corpus operators: whole texts, words and shared folders.

A word is a run of characters other than space and the control characters
tab to carriage return. That is exactly how ``bytes.split()`` cuts UTF-8, so
the operators work on encoded texts and need no pattern for it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdant.sources.store import session_store_root

#: The characters between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = " \t\n\x0b\x0c\r"
#: Rows that a Python worker turns into lists at once.
BATCH_ROWS = 1000


def whole_text(column: str) -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name inside the cluster's shared checkpoint folder."""
    return f"{session_store_root(spark)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df` as a table in the shared folder: lineage ends here, so a
    lost executor costs no more than the stage it was working on."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, most: int, key: str) -> DataFrame:
    """At most `most` rows, those with the smallest hashes of `key`.

    Hashes over a bound that leaves about four times as many rows are dropped first, so
    that the tasks of a large corpus together send a bounded number of rows to the driver.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    bound = min(1.0, 4 * most / max(rows.count(), 1)) * (1 << 40)
    return rows.where(place < int(bound)).orderBy(place, key).limit(most)


def map_columns(df: DataFrame, function: Callable[[dict[str, list]], dict[str, object]], schema: str) -> DataFrame:
    """Map batches of rows, given and returned as columns.

    Strings arrive as UTF-8 bytes. `function` gets at most BATCH_ROWS rows at a time, so
    what it makes of them stays small.
    """

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(k, BATCH_ROWS) for batch in batches for k in range(0, batch.num_rows, BATCH_ROWS))
        for batch in parts:
            columns = {}
            for field, values in zip(batch.schema, batch.columns, strict=True):
                if pa.types.is_string(field.type) or pa.types.is_large_string(field.type):
                    values = values.cast(pa.binary())
                columns[field.name] = values.to_pylist()
            yield pa.RecordBatch.from_pydict(function(columns), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def summed(rows: DataFrame, function: Callable[[dict], np.ndarray], size: int) -> np.ndarray:
    """The sum of what `function` gives for batches of rows: `size` numbers, added up in each partition first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_ROWS):
                sums += function(batch.slice(k, BATCH_ROWS).to_pydict())
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"place": places, "total": sums[places]})

    found = rows.mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(size)
    sums[found["place"].to_numpy(np.int64)] = found["total"]
    return sums


_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_HALF = np.uint64(32)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> _HALF
    hashes *= _MIX
    hashes ^= hashes >> _HALF
    return hashes


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    column = np.empty(len(words), object)
    column[:] = words
    return pd.util.hash_array(column, categorize=False)


class WordRows(dict):
    """A row of numbers for each word, made when a worker first meets the word."""

    def __init__(self, row_of: Callable[[bytes], list[float]], width: int, most: int = 250_000):
        super().__init__()
        self.row_of, self.most = row_of, most
        self.rows = np.zeros((most, width))

    def __missing__(self, word: bytes) -> int:
        place = len(self)
        if place >= len(self.rows):
            self.rows = np.resize(self.rows, (2 * place, self.rows.shape[1]))
        self.rows[place] = self.row_of(word)
        self[word] = place
        return place

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[places]


_WORKER: list = [None, None]


def kept_in_worker(model: object, make: Callable[[], object]) -> object:
    """What `make` gives, kept in the Python worker as long as `model` is the same object.
    Only one thing is kept, so a job of many steps needs no more memory than its largest."""
    if _WORKER[0] is not model:
        _WORKER[:] = [None, None]
        _WORKER[:] = [model, make()]
    return _WORKER[1]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of `width` consecutive word hashes, by first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out *= _STEP
        out += hashes[k : k + n]
    return _mixed(out)


def covered_positions(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Which of `n_words` words lie in a window of `width` words that begins at one of `starts`."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, n_words), -1)
    return np.cumsum(change[:-1]) > 0
