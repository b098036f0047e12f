"""Words of a text as fixed-size names, shared by the operators that compare or count words.

A word is a maximal run of bytes other than the space and the control
characters 9 to 13, which is what `bytes.split()` cuts at. A name is a 64-bit
hash of the word's bytes, so equal words have equal names in every task and no
dictionary has to travel.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Regular expression of a word for built-in functions.
WORD = r"[^\x20\x09-\x0D]+"

#: Names kept in a Python worker; beyond it the memory starts afresh.
REMEMBERED = 250_000


class _Names(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name


_names = _Names()


def word_names(words: list[bytes]) -> np.ndarray:
    """The 64-bit names of words, as an unsigned array."""
    return np.fromiter(map(_names.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a multiplicative hash)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A batch's texts as UTF-8 bytes; a null is an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def in_portions(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to about `limit` (one larger item stands alone)."""
    start = total = i = 0
    for i, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield slice(start, i)
            start, total = i, 0
    if start < i:
        yield slice(start, i)


def give_back() -> None:
    """Return freed memory to the system at the end of a task; a Python worker would keep it for its later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries hold freed memory back
    if trim:
        trim(0)


def key_and_text(docs: DataFrame) -> DataFrame:
    """(doc_id, text) of a table of documents; other columns are left behind at the scan."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
