"""Tag combinations that many events carry together, found in portions of the events.

A set that a share of all events carry is carried by at least that share of some portion of them. So
each portion is searched by itself, and what any of them finds is then counted in all. A portion
holds a bit for each event and frequent tag; the events that carry a set are the bits common to its tags.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import stage_table

#: Bits of a portion.
PORTION = 1 << 25
#: Events of a portion that carry a frequent set, at least. With fewer, chance would make too many sets frequent.
CARRIERS = 100
#: Sets that are counted at a time.
SETS = 10_000


def _numbered(tags: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each event's tags by their places in `tags`; others are null."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = batch.column(0)
            ends = np.cumsum(np.r_[0, pc.list_value_length(items).to_numpy(zero_copy_only=False)]).astype(np.int32)
            places = pc.index_in(items.flatten(), pa.array(tags, items.type.value_type))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends), places)], names=["items"])

    return number


def _portion(tags: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A partition's events in one row: their number, and for each tag a bit for each event."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [b.column(0) for b in batches if len(b)]
        if columns:
            sizes = np.concatenate([pc.list_value_length(c).to_numpy(zero_copy_only=False) for c in columns])
            places = np.concatenate([c.flatten().fill_null(-1).to_numpy(zero_copy_only=False) for c in columns])
            event = np.repeat(np.arange(len(sizes)), sizes)[places >= 0]
            carried = np.zeros((tags, -(-len(sizes) // 64) * 64), bool)
            carried[places[places >= 0], event] = True
            yield pa.RecordBatch.from_pydict({"n": [len(sizes)], "bits": [np.packbits(carried, axis=1).tobytes()]})

    return gather


def _bits(data: bytes, tags: int) -> np.ndarray:
    return np.frombuffer(data, np.uint64).reshape(tags, -1)


def _larger(held: list[int], more: np.ndarray, carried: np.ndarray, least: float) -> Iterator[list[int]]:
    """Sets of two or more tags that start with those held; carried: the events that carry these with each of `more`."""
    enough = np.bitwise_count(carried).sum(1, dtype=np.int64) >= least
    more, carried = more[enough], carried[enough]
    for i, tag in enumerate(more.tolist()):
        if held:
            yield [*held, tag]
        yield from _larger([*held, tag], more[i + 1:], carried[i + 1:] & carried[i], least)


def _frequent(tags: int, min_share: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The sets of two or more tags that at least min_share of a portion's events carry."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, bits in zip(*(batch.column(c) for c in ("n", "bits")), strict=True):
                least = max(1, min_share * n.as_py() * (1 - 1e-9))
                for sets in batched(_larger([], np.arange(tags), _bits(bits.as_py(), tags), least), SETS, strict=False):
                    yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32()))], names=["set"])

    return search


def _counted(tags: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How many events of a portion carry each of some sets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                bits, sets = _bits(batch.column("bits")[i].as_py(), tags), batch.column("sets")[i].as_py()
                events = [int(np.bitwise_count(np.bitwise_and.reduce(bits[s])).sum(dtype=np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.list_(pa.int32())), pa.array(events, pa.int64())], names=["set", "events"])

    return count


def tag_combinations(tagged: DataFrame, min_share: float, event: str = "event") -> DataFrame:
    """(tags, events, lift) for each set of two or more tags that at least min_share of all events carry.

    tagged: one row for each event and tag; every event has a tag. lift: how many times more events carry the set than if
    tags were independent.
    """
    spark = tagged.sparkSession
    baskets, _ = stage_table(spark, tagged.groupBy(event).agg(F.collect_set("tag").alias("items")).select("items"), "tag-sets")
    total = baskets.count()
    enough = F.col("events") / total >= min_share
    # At most the tags of a usual event, divided by min_share. Rare tags come first, as few others join them.
    single = (baskets.select(F.explode("items").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("events"))
              .where(enough).orderBy("events", "tag").collect()) if total else []
    if not single:
        return spark.createDataFrame([], "tags array<string>, events long, lift double")
    tags = len(single)
    portions = max(1, min(-(-total * tags // PORTION), int(total * min_share / CARRIERS)))
    numbered = baskets.mapInArrow(_numbered([r.tag for r in single]), "items array<int>").repartition(portions)
    bits, _ = stage_table(spark, numbered.mapInArrow(_portion(tags), "n long, bits binary"), "tag-bits")
    sets, _ = stage_table(spark, bits.mapInArrow(_frequent(tags, min_share), "set array<int>").distinct(), "tag-candidates")
    parts = sets.groupBy(F.pmod(F.xxhash64("set"), F.lit(sets.count() // SETS + 1))).agg(F.collect_list("set").alias("sets")).select("sets")
    counts = (bits.select("bits").hint("shuffle_replicate_nl").crossJoin(parts).mapInArrow(_counted(tags), "set array<int>, events long")
              .groupBy("set").agg(F.sum("events").alias("events")).where(enough))
    names = spark.createDataFrame([(i, r.tag, r.events / total) for i, r in enumerate(single)], "place int, tag string, share double")
    return (counts.select("set", "events", F.explode("set").alias("place")).join(names, "place")
            .groupBy("set", "events").agg(F.array_sort(F.collect_list("tag")).alias("tags"), F.product("share").alias("expected"))
            .select("tags", "events", (F.col("events") / (F.col("expected") * total)).alias("lift")))
