"""Language-model scores by a probabilistic suffix tree.

Tree. A context is the last one to DEPTH words before a token. It is a candidate from LEAST
uses in training documents on, so the tree grows with the corpus. It is retained if
its next words diverge from those of its shorter suffix: left out in turn, each of its uses must be
foretold better by the context's other uses than by the suffix, on the whole. A retained
context's distribution is smoothed with that of its longest retained suffix, by as much as its next
words vary. Each token is scored in the longest retained context of what stands before it.

Kinds. Words with the same first letters are of one kind, and a tree of its own learns which kind
follows which. It gives the probabilities of words after contexts that are too rare to be learned:
that of the word's kind, times the word's share in its kind.

Neither counts nor tree are ever sent whole. Documents are dealt into buckets, SHARE for each of
spark.sql.shuffle.partitions, by id and text, so rows that share an id or have none spread too. Each bucket asks for the sums of its own words, phrases and
contexts, packed by ranges of their hashes, and gets them back. A phrase is only asked for if
all but its last word is a candidate, so phrases are counted from short to long. Nor is it asked for if
all but its first word occurs in no other bucket, in documents to learn from or others, or is never
used in those to learn from: its own bucket then has all its uses.

Defined cases: a null or empty text is only its end, which is a token; a table without training documents gives
every token the same probability; repeated rows are scored alike and counted each; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.words import REMEMBERED, in_portions, mix, texts_of
from adtrail.session import drop_stage, even_keys, free_shuffles, stage_buckets, stage_table

#: Words of the longest contexts.
DEPTH = 4
#: Kinds in the longest contexts of kinds.
KIND_DEPTH = 2
#: Uses in training documents that make a context a candidate.
LEAST = 8
#: Buckets for each partition; a Python worker holds one bucket at a time.
SHARE = 4
KINDS = 256
PREFIX = 3
CONTEXT_SUMS = 4
#: Each sum is exchanged in whole steps, so many to one. Counts stay exact, and so do numbers of next words, which are
#: rounded, up to a million buckets; divergence decides which contexts are retained and has finer steps.
STEPS = np.array([[1 << 20], [1 << 20], [1 << 32], [1 << 20]], float)
#: Phrases of kinds are named by their kinds as digits, times this: spread evenly, in as many leading bits as they need.
KIND_STEP = np.uint64((0x9E3779B1 << 8 * (7 - KIND_DEPTH)) % (1 << 64))
END = np.uint64(KINDS - 1)  # no word has this name, as the last kind is its alone


def squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed with bytes of the same rank together: those of small numbers are mostly zero."""
    by_value = np.ascontiguousarray(values).reshape(-1).view(np.uint8).reshape(-1, values.itemsize)
    by_rank = np.empty(by_value.shape[::-1], np.uint8)
    for rank, row in enumerate(by_rank):
        row[:] = by_value[:, rank]
    raw = by_rank.tobytes()
    return len(raw).to_bytes(8, "little") + (pa.compress(raw, "zstd", asbytes=True) if raw else b"")


def restored(data: bytes, kind: type) -> np.ndarray:
    """The array that was squeezed, in one dimension."""
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    raw = pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b""
    by_value = np.empty((size // width, width), np.uint8)
    for rank, row in enumerate(np.frombuffer(raw, np.uint8).reshape(width, size // width)):
        by_value[:, rank] = row
    return by_value.reshape(-1).view(kind)


def squeezed_names(names: np.ndarray) -> bytes:
    """Names in ascending order, as the steps between them."""
    return squeezed(np.diff(names, prepend=np.uint64(0)))


def restored_names(data: bytes) -> np.ndarray:
    return np.cumsum(restored(data, np.uint64), dtype=np.uint64)


def squeezed_sums(sums: np.ndarray) -> bytes:
    """A row of sums for each name, column by column and in whole steps."""
    return squeezed(np.rint(sums.T * STEPS[:sums.shape[1]]).astype(np.int64))


def restored_sums(data: bytes, width: int) -> np.ndarray:
    return (restored(data, np.int64).reshape(width, -1) / STEPS[:width]).T


class _Tokens(dict):
    """A word's name: a hash whose lowest byte is its kind, by its first letters."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word) & ~0xFF | zlib.crc32(word[:PREFIX]) % (KINDS - 1)
        return name


_tokens = _Tokens()


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of several texts (A to Z in lower case), each with its end, and where each text's tokens end."""
    words = [t.lower().split() for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words])
    out = np.full(ends[-1], END)
    last = np.zeros(len(out), bool)
    last[ends - 1] = True
    out[~last] = np.fromiter((_tokens[w] for text in words for w in text), np.uint64, len(out) - len(words))
    return out, ends


BUCKET = "bucket long, ranges long, ids array<long>, learn binary, ends binary, words binary, tokens binary"


def _tokenised(docs: pa.Table) -> pa.Table:
    """A bucket's documents in one row: their distinct words' names, and their tokens as places among these."""
    texts, words, parts, ends = texts_of(docs), np.zeros(0, np.uint64), [], []
    for part in in_portions((len(t) // 6 for t in texts), 1 << 19):
        found, stops = tokens(texts[part])
        own, at = distinct(found)
        parts.append((own, at.astype(np.int32)))
        ends.append(np.diff(stops, prepend=0))
        words = np.union1d(words, own)
    places = np.concatenate([np.searchsorted(words, own).astype(np.int32)[at] for own, at in parts])
    return pa.table({"bucket": docs.column("bucket")[:1], "ranges": docs.column("ranges")[:1],
                     "ids": pa.array([docs.column("doc_id").to_pylist()], pa.list_(pa.int64())), "learn": [np.asarray(docs.column("learn")).tobytes()],
                     "ends": [np.cumsum(np.concatenate(ends)).tobytes()], "words": [squeezed_names(words)], "tokens": [squeezed(places)]})


def distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names in order, and the place of each name among them.

    Leading bits are sorted together with the names' positions, which is faster than sorting positions by name.
    """
    low = np.uint64((1 << len(names).bit_length()) - 1)
    order = (np.sort(names & ~low | np.arange(len(names), dtype=np.uint64)) & low).astype(np.int64)
    ordered = names[order]
    if (ordered[1:] < ordered[:-1]).any():  # different names with the same leading bits
        return np.unique(names, return_inverse=True)
    first = np.ones(len(names), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=first[1:])
    at = np.empty(len(names), np.int64)
    at[order] = np.cumsum(first) - 1
    return ordered[first], at


def _sums(names: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct names in order, and the sums of their values."""
    known, at = distinct(names)
    return known, np.stack([np.bincount(at, v, len(known)) for v in values], 1)


ASKED = "bucket long, range int, names binary, sums binary"


def _asked(bucket: int, ranges: int, names: np.ndarray, sums: np.ndarray, part: int = 0) -> pa.Table:
    """A bucket's own sums for its names, a row for each range of hashes. Each part has ranges of its own."""
    cuts = [0, *np.searchsorted(names, np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)), len(names)]
    return pa.table({"bucket": pa.array([bucket] * ranges, pa.int64()), "range": pa.array(range(part * ranges, (part + 1) * ranges), pa.int32()),
                     "names": [squeezed_names(names[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                     "sums": [squeezed_sums(sums[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]})


ANSWERED = "bucket long, range int, sums binary"


def _retained(sums: np.ndarray) -> np.ndarray:
    """Each context's number of different next words if it is retained, else 0, from the sums of _ask_contexts.

    A context that foretells its next words exactly as well as its suffix isn't retained, however its sums were rounded.
    """
    types, once, diverging, n = sums.T
    types = np.maximum(np.round(types), 1)
    return np.where(diverging + once * np.log(types) > n * (np.log(n - 1 + types) + 1e-9), types, 0)


def _answered(width: int) -> Callable[[pa.Table], pa.Table]:
    """Total sums for every bucket's names of one range, in the order asked; bucket -1 gets the uses and types by kind.

    Counts are answered by the uses and whether other buckets have the name too, column by column;
    sums of contexts by what _retained makes of them.
    """

    def answer(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by("bucket")
        names = [restored_names(x) for x in asked.column("names").to_pylist()]
        sums = np.concatenate([restored_sums(x, width) for x in asked.column("sums").to_pylist()])
        known, at = distinct(np.concatenate(names))
        total = np.stack([np.bincount(at, column, len(known)) for column in sums.T], 1)
        answers = _retained(total)[at] if width == CONTEXT_SUMS else np.stack([total[at, 0], total[at, 1] > sums[:, 1]], 1)
        answers = np.split(answers, np.cumsum([len(n) for n in names])[:-1])
        kind = (known & np.uint64(0xFF)).astype(np.int64)
        whole = np.stack([np.bincount(kind, x, KINDS) for x in (total[:, 0], total[:, 0] > 0)])
        return pa.table({"bucket": pa.array([*asked.column("bucket").to_pylist(), -1], pa.int64()),
                         "range": pa.array([asked.column("range")[0].as_py()] * (len(names) + 1), pa.int32()),
                         "sums": [*(squeezed(x.T) for x in answers), squeezed(whole)]})

    return answer


class Bucket:
    """The tokens of a bucket's documents and what is known of the contexts before them."""

    def __init__(self, row: pa.Table, answers: pa.Table | None = None):
        first = row.to_pylist()[0]
        self.number, self.ranges, self.ids = first["bucket"], first["ranges"], first["ids"]
        self.words, self.at = restored_names(first["words"]), restored(first["tokens"], np.int32)
        self.ends = np.frombuffer(first["ends"], np.int64)
        self.starts = np.r_[0, self.ends[:-1]]
        sizes = self.ends - self.starts
        self.place = np.arange(len(self.at)) - np.repeat(self.starts, sizes)
        self.learn = np.repeat(np.frombuffer(first["learn"], bool), sizes)
        parts: dict[tuple[int, int], list[np.ndarray]] = {}
        for x in answers.sort_by([("step", "ascending"), ("range", "ascending")]).to_pylist() if answers is not None else []:
            parts.setdefault((x["step"], x["range"] // self.ranges), []).append(
                restored(x["sums"], np.float64).reshape(2 if 0 <= x["step"] <= DEPTH else 1, -1))
        self.answers = {key: np.concatenate(x, 1) for key, x in parts.items()}
        if answers is not None:
            self.kind = (self.words & np.uint64(0xFF)).astype(np.int64)[self.at]
            self.kind_uses, self.kind_types = self.answers[-1, 0].reshape(2, KINDS)
            self.uses, self.shared = self.answers[0, 0][:, self.at]

    def levels(self, kinds: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """For contexts of one word, two words and so on: tokens that have a candidate before them, its name
        and uses, and the uses of the phrases that end with these tokens. The last level is that to ask for: it has the
        names of phrases that may occur in other buckets, with their counts in this one. With kinds, all this is about the words' kinds.
        """
        word = self.kind if kinds else self.at
        names = (np.arange(KINDS, dtype=np.uint64) * KIND_STEP)[word] if kinds else mix(self.words)[word]
        phrase, uses = names, self.kind_uses[word] if kinds else self.uses
        settled = uses == 0  # no other bucket has uses of what ends here, or asks for them
        if not kinds:
            settled |= self.shared == 0
        for depth in range(1, (KIND_DEPTH if kinds else DEPTH) + 1):
            # The last token is an end, which also stands before the first text.
            here = np.flatnonzero((np.roll(uses, 1) >= LEAST) & (self.place >= depth - 1))
            context, n = phrase[here - 1], uses[here - 1]
            ending = context * np.uint64(KINDS) + names[here] if kinds else mix(context * np.uint64(3) + names[here] + np.uint64(depth))
            known, at = distinct(ending)
            counts = _counts(at, self.learn[here], len(known))
            elsewhere = np.zeros(len(known), bool)
            elsewhere[at[~settled[here]]] = True
            found = self.answers.get((depth, kinds))
            if found is None:
                yield here, context, n, (known[elsewhere], counts[elsewhere]), None
                return
            alone = ~elsewhere
            total, shared = found
            alone[elsewhere] = (shared == 0) | (total == 0)
            counts[elsewhere, 0] = total
            total = counts[at, 0]
            yield here, context, n, None, total
            phrase, uses, settled = np.zeros_like(names), np.zeros(len(names)), np.zeros(len(names), bool)
            phrase[here], uses[here], settled[here] = ending, total, alone[at]


def _counts(at: np.ndarray, learn: np.ndarray, size: int) -> np.ndarray:
    """For each of `size` names: its uses in documents to learn from, and its occurrences in all."""
    return np.stack([np.bincount(at, learn, size), np.bincount(at, minlength=size)], 1).astype(float)


def _ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            b = Bucket(pa.table(batch.slice(i, 1)))
            yield from _asked(b.number, b.ranges, b.words, _counts(b.at, b.learn, len(b.words))).to_batches()


def _ask_phrases(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Ask for the uses of phrases one word longer than those known."""
    b = Bucket(row, answers)
    out = []
    for kinds in (False, True) if (KIND_DEPTH, True) not in b.answers else (False,):
        for _, _, _, phrases, _ in b.levels(kinds):
            if phrases is not None:
                out.append(_asked(b.number, b.ranges, *phrases, int(kinds)))
    return pa.concat_tables(out)


def _ask_contexts(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Ask for each context's number of different next words, its next words used once, how the others diverge, and its uses.

    Divergence is the sum, over uses of next words used again, of the logarithm of their other
    uses less that of the word's probability after the suffix.
    """
    b = Bucket(row, answers)
    out = []
    for kinds in (False, True):
        before = (b.kind_uses[b.kind] if kinds else b.uses) / max(1.0, b.kind_uses.sum())
        for level, (here, context, n, _, uses) in enumerate(b.levels(kinds)):
            learned, c = b.learn[here], np.maximum(uses, 1)
            diverging = np.log(np.maximum(c - 1, 1)) - np.log(np.where(learned, before[here], 1))
            sums = _sums(context, learned / c, learned & (c == 1), np.where(learned & (c > 1), diverging, 0), learned)
            out.append(_asked(b.number, b.ranges, *sums, 2 * level + kinds))
            before[here] = uses / n
    return pa.concat_tables(out)


def _smoothed(b: Bucket, kinds: bool, plain: np.ndarray) -> np.ndarray:
    """Each token's (or its kind's) probability in its longest retained context; plain: that without context."""
    out = plain.copy()
    for level, (here, context, n, _, c) in enumerate(b.levels(kinds)):
        types = b.answers[DEPTH + 1, 2 * level + kinds][0][distinct(context)[1]]
        out[here] = np.where(types > 0, (c + types * out[here]) / (n + types), out[here])
    return out


def _score(row: pa.Table, answers: pa.Table) -> pa.Table:
    b = Bucket(row, answers)
    train_tokens, room = b.kind_uses.sum(), b.kind_uses + b.kind_types + 1  # one for all words of a kind never seen
    base = (b.uses + 1) / (train_tokens + b.kind_types.sum() + 1)
    tree = _smoothed(b, False, _smoothed(b, True, (room / room.sum())[b.kind]) * (b.uses + 1) / room[b.kind])
    base, tree = (np.add.reduceat(np.log10(x), b.starts) for x in (base, tree))
    return pa.table([pa.array(b.ids, pa.int64()), pa.array(b.ends - b.starts), pa.array(np.add.reduceat((b.uses > 0).astype(np.int64), b.starts)),
                     pa.array(np.full(len(base), int(train_tokens), np.int64)), pa.array(base), pa.array(tree)],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def scored(docs: DataFrame, learn: F.Column) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    learn: whether a document is learned from. base_score is that of single tokens with
    one added to each count, score that of the tree; both are sums of base-10 logarithms.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = even_keys(spark, ranges, SHARE)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), learn.alias("learn"),
                        F.get(buckets, F.pmod(F.xxhash64("doc_id", "text"), F.size(buckets)).cast("int")).alias("bucket"),
                        F.lit(ranges).cast("long").alias("ranges"))
    tables, folders = [], []

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Every later step reads these rows by bucket; stored that way, they are not exchanged again."""
        table, folder = stage_buckets(spark, rows, name, "bucket", ranges)
        tables.append(table)
        folders.append(folder)
        free_shuffles(spark)
        return spark.table(table)

    dealt = stored(texts.groupBy("bucket").applyInArrow(_tokenised, BUCKET), "tokens")

    def answers(asked: DataFrame, step: int, width: int = 2) -> DataFrame:
        # A range's number is its partition's too. Hashes would give some partitions several ranges and others none.
        return asked.repartitionById(ranges, "range").groupBy("range").applyInArrow(_answered(width), ANSWERED).withColumn("step", F.lit(step))

    def add(rows: DataFrame) -> DataFrame:
        """All answers so far, with these."""
        rows.where("bucket >= 0").repartition(ranges, "bucket").write.mode("append").bucketBy(ranges, "bucket").saveAsTable(tables[1], format="parquet")
        free_shuffles(spark)
        return spark.table(tables[1]).where("bucket >= 0")

    def with_answers(function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        return dealt.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(function, schema)

    words = stored(answers(dealt.mapInArrow(_ask_words, ASKED), 0).repartition(ranges, "bucket"), "sums")
    whole = squeezed(np.sum([restored(r.sums, np.float64) for r in words.where("bucket = -1").select("sums").collect()] or [np.zeros(2 * KINDS)], 0))
    known = add(dealt.select("bucket", F.lit(0).alias("range"), F.lit(bytearray(whole)).alias("sums"), F.lit(-1).alias("step")))
    for depth in range(1, DEPTH + 1):
        known = add(answers(with_answers(_ask_phrases, ASKED), depth))
    known = add(answers(with_answers(_ask_contexts, ASKED), DEPTH + 1, CONTEXT_SUMS))
    scores, _ = stage_table(spark, with_answers(_score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"), "scores")
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
    for folder in folders:
        drop_stage(spark, folder)
    return scores
