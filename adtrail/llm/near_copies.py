"""N-gram Jaccard join: which texts share at least 0.8 of their runs of five words.

1. Texts with the same words are one class from the start; only its first document
   is compared, so exact copies cost nothing however many there are.
2. Each representative gets HASHES MinHash values of its shingles. Those equal in a
   whole band of BAND values make two texts candidates; at a similarity of 0.8 the
   chance to share none of the bands is 0.0002. Candidates are joined into groups by
   one link each to the smallest document of a band.
3. Within a group, MinHash values are compared a few at a time. A pair is dropped as
   soon as, by what has matched so far, the probability that its similarity reaches
   the threshold is below TOLERANCE (uniform prior, so the posterior is a beta
   distribution). Pairs that remain are verified exactly, by their shared shingles.

Large groups are compared in blocks over many tasks; see `linking`.

Defined cases: a text of one to four words is one shingle; a text without words
(null, empty, white space) is linked with nothing; repeated rows of one id count as
copies of each other; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.linking import classes, links_in_groups
from adtrail.llm.words import give_back, in_portions, key_and_text, mix, texts_of, word_names
from adtrail.operators.graph import connected_components
from adtrail.session import stage_table

SHINGLE = 5
THRESHOLD = 0.8
HASHES = 64
BAND = 4
#: MinHash values compared between two looks at the posterior.
STEP = 16
TOLERANCE = 1e-6
#: Shingles in a block of texts; a short text counts as LEAST, which bounds the texts of a block.
BLOCK, LEAST = 1 << 20, 1 << 9

_FACTORS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(names: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it is shorter."""
    k = min(SHINGLE, len(names))
    out = np.zeros(len(names) - k + 1 if k else 0, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(3) + names[i:len(names) - k + 1 + i])
    return out


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (32 bits of each) of several non-empty sets, one row for each set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    together = np.concatenate(sets)
    out = np.empty((len(sets), HASHES), np.uint32)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(together * factor, starts) >> np.uint64(32)
    return out


def _by_portion(batch: pa.RecordBatch) -> Iterator[tuple[slice, list[int], list[np.ndarray], np.ndarray]]:
    """Portions of a batch: the rows with words, their names, and the shingles' sketch."""
    texts = texts_of(batch)
    for part in in_portions((len(t) // 6 for t in texts), 1 << 18):
        names = [word_names(t.split()) for t in texts[part]]
        used = [i for i, n in enumerate(names) if len(n)]
        if used:
            yield part, used, [names[i] for i in used], [shingles(names[i]) for i in used]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column("doc_id"))
        for part, used, names, sets in _by_portion(batch):
            values = sketch(sets).astype(np.uint64)
            bands = np.zeros((len(sets), HASHES // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands * np.uint64(5) + values[:, k::BAND])
            bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64))
            text = [mix(np.array([len(n)], np.uint64) + np.sum(n * mix(np.arange(1, len(n) + 1, dtype=np.uint64) * f)))[0]
                    for n in names for f in (np.uint64(1), np.uint64(7))]
            text = np.array(text, np.uint64).view(np.int64).reshape(-1, 2)
            offsets = pa.array(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[part][used]), pa.array(text[:, 0]), pa.array(text[:, 1]),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.view(np.int64).ravel()))],
                names=["doc_id", "one", "two", "bands"])
    give_back()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct shingles and its sketch, beside the columns that came with it."""
    for batch in batches:
        for part, used, _, sets in _by_portion(batch):
            rows = batch.slice(part.start, part.stop - part.start).take(pa.array(used))
            sets = [np.unique(s) for s in sets]
            values = sketch(sets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("group"), rows.column("copies"),
                 pa.array([max(LEAST, len(s)) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets]), pa.array([v.tobytes() for v in values])],
                names=["id", "group", "copies", "weight", "shingles", "sketch"])
    give_back()


def least_matches(compared: int) -> int:
    """Fewest equal values among `compared` for which the pair stays: P(similarity >= THRESHOLD) >= TOLERANCE."""
    reached = 0.0
    for matches in range(compared + 1):
        reached += comb(compared + 1, matches) * THRESHOLD ** matches * (1 - THRESHOLD) ** (compared + 1 - matches)
        if reached >= TOLERANCE:
            return matches
    return compared


def alike(a: pa.Table, b: pa.Table) -> np.ndarray:
    """Which texts of one block reach the threshold with which texts of another."""
    one, two = (np.frombuffer(b"".join(t.column("sketch").to_pylist()), np.uint32).reshape(-1, HASHES) for t in (a, b))
    matches, open_ = np.zeros((len(one), len(two)), np.uint8), np.ones((len(one), len(two)), bool)
    for start in range(0, HASHES, STEP):
        for k in range(start, start + STEP):
            matches += one[:, k, None] == two[None, :, k]
        open_ &= matches >= least_matches(start + STEP)
        if not open_.any():
            return open_
    rows, columns = np.flatnonzero(open_.any(1)), np.flatnonzero(open_.any(0))
    sets = [[np.frombuffer(t.column("shingles")[int(i)].as_buffer(), np.uint64) for i in which]
            for t, which in ((a, rows), (b, columns))]
    sizes = [np.array([len(s) for s in side], np.float32) for side in sets]
    flat = [np.concatenate(side) for side in sets]
    common = np.intersect1d(*flat)
    shared = np.zeros((len(rows), len(columns)), np.float32)
    where = [(np.repeat(np.arange(len(side)), size.astype(np.int64)), np.searchsorted(common, f)) for side, size, f in zip(sets, sizes, flat, strict=True)]
    real = [common[np.minimum(at, len(common) - 1)] == f if len(common) else np.zeros(len(f), bool) for (_, at), f in zip(where, flat, strict=True)]
    for start in range(0, len(common), 4096):
        has = []
        for (row, at), ok, side in zip(where, real, sets, strict=True):
            take = ok & (at >= start) & (at < start + 4096)
            held = np.zeros((len(side), min(4096, len(common) - start)), np.float32)
            held[row[take], at[take] - start] = 1
            has.append(held)
        shared += has[0] @ has[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - shared
    out = np.zeros_like(open_)
    out[np.ix_(rows, columns)] = shared >= np.float32(THRESHOLD) * union - 1e-3
    return out & open_


def near_copies(docs: DataFrame) -> DataFrame:
    """Every document with its class and links.

    doc_id; class_id, the smallest doc_id that links reach (its own, if none);
    n_links, the other documents linked with it directly; copy_of, the first
    document with the same words.
    """
    spark, texts = docs.sparkSession, key_and_text(docs)
    found, _ = stage_table(spark, texts.mapInArrow(_sketched, "doc_id long, one long, two long, bands array<long>"), "sketches")
    copies, _ = stage_table(spark, found.groupBy("one", "two").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "classes")

    banded = copies.select("id", F.explode("bands").alias("band"))
    firsts, _ = stage_table(spark, banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                            .where("first < last").select("band", "first"), "bands")
    groups = connected_components(banded.join(firsts, "band").select("id", "first").distinct(), src="id", dst="first")

    members = copies.select("id", "copies").join(groups.withColumnRenamed("component", "group"), "id")
    shingled, _ = stage_table(spark, texts.join(members, texts["doc_id"] == members["id"]).select("id", "group", "copies", "text").dropDuplicates(["id"])
                              .mapInArrow(_shingled, "id long, group long, copies long, weight long, shingles binary, sketch binary"), "shingles")
    linked, _ = stage_table(spark, links_in_groups(shingled, alike, BLOCK), "links")

    known, _ = stage_table(spark, copies.drop("bands").join(classes(copies, linked), "id", "left"), "linked-classes")
    judged = found.select("doc_id", "one", "two").join(known, ["one", "two"])
    judged = judged.select("doc_id", F.coalesce("class_id", "id").alias("class_id"),
                           (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("id").alias("copy_of"))
    wordless = texts.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return judged.unionByName(wordless.select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.col("doc_id").alias("copy_of")))
