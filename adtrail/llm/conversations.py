"""Repair of conversations: find faulty turns, and edit each conversation into legal roles at the least cost.

A turn is blank, a repeat of an earlier turn's role and text, or cut off before its last sentence
ended; its first such fault counts. `edit_auction` tells the edits, their costs and what roles are legal.

Turns are sorted by ranges of (conversation, turn), so a conversation of any length spreads over
many tasks. It is cut into stretches of up to STRETCH turns, which are auctioned apart for every pair of states at
their ends; only one letter per edit and pair then meets in one row, from which the cheapest chain is read. Texts stay behind
until the edits are known. Repeats are found by 128-bit digests.

Defined cases: a null role or text is one space; turns without a number come first, and those
with equal numbers stay in the order of the table; conversations without an id are one; repeated
rows are duplicates; texts of any length are compared and kept whole; an empty table gives empty
results; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from adtrail.llm.edit_auction import KEPT, NEXT, PAIR, crossings, joined
from adtrail.llm.positions import with_positions
from adtrail.llm.words import WORD
from adtrail.session import stage_table

#: A stretch holds 2 to this power turns.
STRETCH_BITS = 6
LEGAL_PAIRS = {"su", "ua", "au"}
INSERTED = {state: "assistant" if after == PAIR else "user" for state, after in NEXT.items()}

COUNTS = ("blank", "duplicate", "truncated", "illegal")
WAY = pa.struct([("state", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("letters", pa.string())])
EDIT = pa.struct([("first", pa.int64()), ("roles", pa.string()), ("state", pa.int32()), ("letters", pa.string())])
#: Each stretch with its ways from state to state; each conversation with the edits of its stretches; each turn that remains.
CROSSED = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("roles", pa.string()), *((c, pa.int64()) for c in COUNTS), ("ways", pa.list_(WAY))])
CHOSEN = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(EDIT))])
SPELLED = pa.schema([("conv_id", pa.int64()), ("row", pa.int64()), ("block", pa.int64()), ("step", pa.int32()), ("role", pa.string())])


def same_conversation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on conv_id, where two missing ids are the same."""
    right = right.withColumnRenamed("conv_id", "_conv_id")
    return left.join(right, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")


def with_faults(placed: DataFrame) -> DataFrame:
    """(conv_id, _row, role, fault) of each turn, in the letters that the auction reads."""
    first = placed.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).agg(F.min("_row").alias("_row"))
    initial = F.substring("role", 1, 1)
    read = placed.select("conv_id", "_row", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("role"),
                         (~F.col("text").rlike(WORD)).alias("blank"), (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    return read.join(first.select("_row", F.lit(True).alias("new")), "_row", "left").select(
        "conv_id", "_row", "role",
        F.when(F.col("blank"), "b").when(F.col("new").isNull(), "d").when(F.col("cut"), "t").otherwise(" ").alias("fault"))


def cross(x: dict) -> Iterator[dict]:
    """The ways through one stretch."""
    roles, faults, beyond = x["roles"], x["faults"], x["next_role"]
    seen = roles + (beyond or "")
    counts = [*map(faults.count, "bdt"), sum(a + b not in LEGAL_PAIRS for a, b in pairwise(seen))]
    ways = crossings(roles, faults, x["is_first"], beyond is None)
    yield {"conv_id": x["conv_id"], "first": x["first"], "roles": roles, **dict(zip(COUNTS, counts, strict=True)),
           "ways": [dict(zip(WAY.names, way, strict=True)) for way in ways]}


def choose(x: dict) -> Iterator[dict]:
    """The cheapest edits of one conversation."""
    cost, steps = joined([[tuple(way.values()) for way in s["ways"]] for s in x["stretches"]])
    edits = [{"first": s["first"], "roles": s["roles"], "state": state, "letters": letters}
             for s, (state, letters) in zip(x["stretches"], steps, strict=True)]
    yield x | {"cost": cost, "audit": "".join(letters for _, letters in steps), "edits": edits}


def spell(x: dict) -> Iterator[dict]:
    """The turns that a stretch's edits leave or insert: the row a turn comes from, and its role if that is new."""
    at, state = 0, x["state"]
    for step, letter in enumerate(x["letters"]):
        turn = {"conv_id": x["conv_id"], "row": None if letter == "I" else x["first"] + at, "block": x["first"], "step": step}
        if letter in "IR":
            yield turn | {"role": INSERTED[state]}
            state = NEXT[state]
        elif letter == "K":
            yield turn | {"role": None}
            state = KEPT[state, x["roles"][at]]
        at += letter != "I"


def mapped(rows: DataFrame, function: Callable[[dict], Iterator[dict]], schema: pa.Schema) -> DataFrame:
    """All results of `function` on each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([result for row in batch.to_pylist() for result in function(row)], schema)

    return rows.mapInArrow(run, from_arrow_schema(schema))


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns and a report on each conversation.

    Turns: conv_id, role and text, in order of (block, step). Report: conv_id; gaps, the turn numbers missing
    between the lowest and the highest; blank, duplicate and truncated, the turns with that fault; illegal, the
    neighbours whose roles may not meet; cost; audit, the letters of the edits.
    """
    spark = turns.sparkSession
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
                        F.monotonically_increasing_id().alias("_order"))
    placed, _ = with_positions(rows, "conv_id", "turn", "_order")

    turn = F.struct("_row", "role", "fault")
    stretches = with_faults(placed).groupBy("conv_id", F.shiftright("_row", STRETCH_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"))
    faults = F.array_join(F.transform("turns", lambda t: t["fault"]), "")
    stretches = stretches.select("conv_id", "block", F.col("turns")[0]["_row"].alias("first"),
                                 F.array_join(F.transform("turns", lambda t: t["role"]), "").alias("roles"), faults.alias("faults"))
    order = Window.partitionBy("conv_id").orderBy("block")
    ends = stretches.withColumn("is_first", F.lag("block").over(order).isNull()).withColumn("next_role", F.substring(F.lead("roles").over(order), 1, 1))
    crossed = mapped(ends.repartition("conv_id", "block"), cross, CROSSED)
    gathered = crossed.groupBy("conv_id").agg(*(F.sum(c).alias(c) for c in COUNTS),
                                              F.array_sort(F.collect_list(F.struct("first", "roles", "ways"))).alias("stretches"))
    chosen, _ = stage_table(spark, mapped(gathered, choose, CHOSEN), "conversation-edits")

    numbers = placed.groupBy("conv_id").agg(F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers"))
    gaps = F.coalesce(F.try_subtract("high", "low") + 1 - F.col("numbers"), F.lit(0))
    report = same_conversation(chosen, numbers).select("conv_id", gaps.alias("gaps"), *COUNTS, "cost", "audit")

    spelled = mapped(chosen.select("conv_id", F.explode("edits").alias("edit")).select("conv_id", "edit.*"), spell, SPELLED)
    old = spelled.where(F.col("row").isNotNull()).withColumnRenamed("role", "new_role").join(
        placed.select(F.col("_row").alias("row"), "role", "text"), "row").withColumn("role", F.coalesce("new_role", "role"))
    new = spelled.where(F.col("row").isNull()).withColumn("text", F.lit(""))
    columns = ["conv_id", "block", "step", "role", "text"]
    return old.select(columns).unionByName(new.select(columns)), report


def transcript_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's turns as `role:text`, joined by line breaks.

    A digest is made in order by its nature, so one task reads a conversation's turns, one batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = ((x["conv_id"], x["line"]) for batch in batches for x in batch.to_pylist())
        for key, own in groupby(lines, itemgetter(0)):
            state, between = hashlib.sha256(), b""
            for _, line in own:
                state.update(between + line.encode())
                between = b"\n"
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array([key], pa.int64()), "sha256": [state.hexdigest()]})

    lines = turns.select("conv_id", "block", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "block", "step").mapInArrow(digest, "conv_id long, sha256 string")


def repair_digest(turns: DataFrame) -> DataFrame:
    """The report on each conversation, with repaired_sha256: the digest of its repaired turns."""
    kept, report = repaired(turns)
    digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))
    return same_conversation(report, transcript_digests(kept)).withColumn("repaired_sha256", digest).drop("sha256")
