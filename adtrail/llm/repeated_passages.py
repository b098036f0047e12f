"""Substring deduplication: remove passages that an earlier document already holds.

A passage counts as repeated when 50 consecutive words of it also stand in a
document with a smaller id. Comparing every window of 50 words with every other
would move eight bytes and more per word of the corpus. Recompression moves far
less:

1. Each word gets a global name. In rounds, maximal runs of one name and then
   pairs of neighbouring names are replaced by new names. A new name is a hash
   of its parts, so every task gives equal parts equal names and a round needs
   no exchange. Whether two neighbours merge depends only on names nearby, so
   equal passages are cut at the same places everywhere but at their rims.
   Symbols longer than the round's limit rest; this bounds how far "nearby"
   reaches (CONTEXT words) and with it the rim.
2. A window of words is filed under one of the cuts inside it: the one whose
   surroundings have the smallest hash. Neighbouring windows mostly share it
   and form a phrase, so a document gives one small row per phrase, about one
   per dozen words, with the phrase's own name.
3. Spark finds the cuts that occur in more than one document, then the phrases
   whose whole name occurs in an earlier document. All their windows repeat.
4. Phrases that share only a cut lie at the ends of a repeat. Only their windows
   are compared one by one, by 128-bit names.

All steps group or join on names, so a passage held by a third of the documents
is combined before it travels; the joined side is written out first, which lets
adaptive execution split a hot name's rows.

Defined cases: a null text is an empty one; a text below 50 words is never
touched; of documents with one id each is judged by that id, so copies under one
id don't remove each other. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.words import in_portions, key_and_text, mix, texts_of, word_names
from adtrail.session import stage_table

WINDOW = 50
#: Longest symbol, in words, that still merges in each round.
ROUND_LIMITS = (1, 1, 2, 3)
#: Words to each side that decide whether a cut stays: every round looks twice as far as its limit.
CONTEXT = 2 * sum(ROUND_LIMITS)
#: Words handled at once in a task.
PORTION = 1 << 18

_BASE = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_NONE = np.uint64(_MASK)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, n of each at least."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, 2 * PORTION)
        steps = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        for s in steps:
            s[0] = 1
        _powers[base] = np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])
    return _powers[base]


class _Fingerprints:
    """Hashes of any stretch of a sequence of names, from prefix sums."""

    def __init__(self, names: np.ndarray, base: int = _BASE):
        up, self.down = _power(base, len(names) + 1)
        self.sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * up[:len(names)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + (end - start).astype(np.uint64))


def cuts(names: np.ndarray) -> np.ndarray:
    """Positions where symbols begin once the rounds of recompression are over."""
    total, starts = len(names), np.arange(len(names))
    for k, limit in enumerate(ROUND_LIMITS):
        length = np.diff(starts, append=total)
        new = np.ones(len(names), bool)
        new[1:] = (names[1:] != names[:-1]) | (length[1:] > limit) | (length[:-1] > limit)
        first = np.flatnonzero(new)
        times = np.diff(first, append=len(names)).astype(np.uint64)
        names, starts = names[first], starts[first]
        names = np.where(times > 1, mix(names + times), names)

        short = np.diff(starts, append=total) <= limit
        side = (names >> np.uint64(k + 7)) & np.uint64(1)
        pair = np.flatnonzero(short[:-1] & short[1:] & (side[:-1] == 0) & (side[1:] == 1))
        stays = np.ones(len(names), bool)
        stays[pair + 1] = False
        names = names.copy()
        names[pair] = mix(names[pair] * np.uint64(3) + mix(names[pair + 1]))
        names, starts = names[stays], starts[stays]
    return starts


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each stretch of `width` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def phrases(names: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, windows, anchor, name) of each phrase in documents laid end to end.

    names: the words' names; ends: where each document ends. A phrase is a
    maximal run of windows of one document with the same anchor. No cut near
    the seam of two documents can serve a window inside one of them.
    """
    n = len(names) - WINDOW + 1
    if n < 1:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    prints = _Fingerprints(names)
    at = cuts(names)
    at = at[(at >= CONTEXT) & (at <= len(names) - CONTEXT)]
    order = np.full(len(names) - 2 * CONTEXT + 1, _NONE)
    order[at - CONTEXT] = prints.of(at - CONTEXT, at + CONTEXT)
    anchor = _smallest(order, WINDOW - 2 * CONTEXT + 1)
    alone = np.flatnonzero(anchor == _NONE)
    anchor[alone] = prints.of(alone, alone + WINDOW)

    inside = np.ones(n + WINDOW, bool)  # windows that lie within one document
    for back in range(1, WINDOW):
        inside[np.maximum(ends - back, 0)] = False
    inside = inside[:n]
    breaks = np.ones(n, bool)
    breaks[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])
    breaks[ends[ends < n]] = True
    start = np.flatnonzero(breaks)
    count = np.diff(start, append=n)
    start, count = start[inside[start]], count[inside[start]]
    return start, count, anchor[start], prints.of(start, start + count + WINDOW - 1)


def _phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts = np.asarray(batch.column("doc_id")), texts_of(batch)
        for part in in_portions((len(t) // 6 for t in texts), PORTION):
            words = [w for w in (t.split() for t in texts[part])]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            own, used = ids[part][lengths >= WINDOW], [w for w in words if len(w) >= WINDOW]
            if not used:
                continue
            ends = np.cumsum(lengths[lengths >= WINDOW])
            start, count, anchor, name = phrases(np.concatenate([word_names(w) for w in used]), ends)
            doc = np.searchsorted(ends, start, side="right")
            yield pa.RecordBatch.from_arrays(
                [pa.array(own[doc]), pa.array((start - (ends - lengths[lengths >= WINDOW])[doc]).astype(np.int32)),
                 pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(name.view(np.int64))],
                names=["doc_id", "start", "windows", "anchor", "name"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes for each window of the listed phrases."""
    for batch in batches:
        for doc, text, listed in zip(batch.column("doc_id").to_pylist(), texts_of(batch),
                                     batch.column("listed").to_pylist(), strict=True):
            names = word_names(text.split())
            start = np.unique(np.concatenate([np.arange(x["start"], x["start"] + x["windows"]) for x in listed]))
            one, two = (_Fingerprints(names, base).of(start, start + WINDOW).view(np.int64)
                        for base in (_BASE, 0xA0761D6478BD642F))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), doc)), pa.array(start.astype(np.int32)), pa.array(one), pa.array(two)],
                names=["doc_id", "start", "one", "two"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end) of words covered by windows that an earlier document holds; spans may overlap."""
    spark, texts = docs.sparkSession, key_and_text(docs)
    found, _ = stage_table(spark, texts.mapInArrow(
        _phrase_rows, "doc_id long, start int, windows int, anchor long, name long"), "phrases")
    anchors, _ = stage_table(spark, found.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                             .where("first < last").select("anchor"), "shared-anchors")
    shared, _ = stage_table(spark, found.join(anchors, "anchor", "left_semi"), "shared-phrases")

    # Whole phrases first. One that has no earlier copy may still share some windows with others at its anchor.
    names = shared.groupBy("anchor", "name").agg(F.min("doc_id").alias("first"))
    several = names.groupBy("anchor").agg(F.count("*").alias("names")).where("names > 1").select("anchor", F.lit(True).alias("open"))
    firsts, _ = stage_table(spark, names.join(several, "anchor", "left"), "phrase-firsts")
    judged, _ = stage_table(spark, shared.join(firsts, ["anchor", "name"]).where("doc_id > first or open"), "judged-phrases")
    whole = judged.where("doc_id > first").select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    listed = judged.where("doc_id = first").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("listed"))
    windows, _ = stage_table(spark, texts.where(F.length("text") >= 2 * WINDOW - 1).join(listed, "doc_id").mapInArrow(
        _window_rows, "doc_id long, start int, one long, two long"), "windows")
    held, _ = stage_table(spark, windows.groupBy("one", "two").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                          .where("first < last").drop("last"), "window-firsts")
    single = windows.join(held, ["one", "two"]).where("doc_id > first").select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    return whole.unionByName(single)


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, total, removed = [], [], []
        for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist(), strict=True):
            words = text.split()
            n = len(words)
            if spans:
                edge = np.zeros(n + 1, np.int64)
                np.add.at(edge, [s["start"] for s in spans], 1)
                np.add.at(edge, [s["end"] for s in spans], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]
            kept.append(b" ".join(words))
            total.append(n)
            removed.append(n - len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and kept, the remaining words joined by one space."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return key_and_text(docs).join(spans, "doc_id", "left").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string")
