"""Packing: tokenise documents and lay their pieces into training sequences of equal length.

A document becomes its token ids and one end id, cut after every 1024th. Its pieces
go to one of many randomised groups of documents, about GROUP in each, and the
groups are packed independently, first fit decreasing: longest piece first, each
into the first sequence with room. A tournament tree over the sequences' free
room finds that sequence in logarithmic time. Random groups have alike mixtures
of lengths, so each fills its sequences almost completely, and a group's size
does not grow with the corpus.

Ids are those of the tokenizers library; tiktoken, which is faster, finds the same ones for almost all texts.
Tokenising repeats little work: between words parted by single spaces, a byte
pair encoding never crosses a space, so each word's ids are looked up once in a
Python worker. Texts with other spacing are encoded whole, and so are those that hold
one of the vocabulary's added tokens, such as an end-of-text mark, which is a single id. Texts with very
long white space, on which tiktoken runs out of stack, are encoded by tokenizers.

Documents meet their group as ids, so that tokenising spreads over all tasks however large a group is. An id takes
two bytes until then if the vocabulary allows it, and four in the result.

Defined cases: a null or empty text is just the end id; repeated rows are packed
as often as they occur; other columns are ignored.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtrail.llm.words import give_back, in_portions, key_and_text

LENGTH = 1024
END = 0
#: Documents packed together, on average.
GROUP = 4096
#: Words whose ids a Python worker remembers.
REMEMBERED = 300_000
#: How this vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space too long for tiktoken.
TOO_LONG = 100_000
LONG_SPACE = re.compile(rf"(?<!\s)\s{{{TOO_LONG}}}")

PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary"


class _Irregular(Exception):
    """White space other than single spaces next to a space."""


class WordTokens(dict):
    """Token ids (little-endian, of type `kind`) of a space and the word after it."""

    def __init__(self, ranks_file: str):
        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.whole_file = os.path.splitext(ranks_file)[0] + ".json"
        with open(self.whole_file, encoding="utf-8") as f:
            self.added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.added)
        self.kind = "<u2" if self.encoding.n_vocab <= 1 << 16 else "<u4"

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self.whole_file)

    def plain(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), self.kind).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.plain(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text, the same as encoding it whole."""
        if len(text) >= TOO_LONG and LONG_SPACE.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()
        if any(token in text for token in self.added):
            return np.array(self.encoding.encode(text, allowed_special="all"), self.kind).tobytes()
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            return self.plain(text)
        try:
            return self.plain(first) + b"".join(map(self.__getitem__, rest))
        except _Irregular:
            return self.plain(text)


@lru_cache(maxsize=1)
def encoder(ranks_file: str) -> WordTokens:
    """The encoder that a Python worker uses for all its tasks."""
    return WordTokens(ranks_file)


def pieces(docs: DataFrame, ranks_file: str, length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each document's ids, of the encoder's type, cut after every `length`-th."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(ranks_file).encode, np.array([END], encoder(ranks_file).kind).tobytes()
        width = len(end)
        for batch in batches:
            keys, texts = batch.column("doc_id").to_pylist(), batch.column("text")
            for part in in_portions((len(t) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()), 1 << 22):
                rows = []
                for key, text in zip(keys[part], texts[part].to_pylist(), strict=True):
                    ids = encode(text or "") + end
                    total = len(ids) // width
                    rows += [(key, s, min(length, total - s), total, ids[width * s:width * (s + length)])
                             for s in range(0, total, length)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "length", "doc_tokens", "ids"])
        give_back()

    return key_and_text(docs).mapInArrow(cut, PIECE)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset in the bin) of each item, longest first, each into the first bin with room."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room of any bin below it
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins, offsets


def in_four_bytes(ids: pa.ChunkedArray, lengths: pa.ChunkedArray) -> pa.Array:
    """Pieces' ids with four bytes for each; lengths: how many ids each piece has, at least one."""
    kind = f"<u{len(ids[0].as_py()) // lengths[0].as_py()}"
    return pa.array((np.frombuffer(piece.as_py(), kind).astype("<u4").tobytes() for piece in ids), pa.binary())


def packed(docs: DataFrame, ranks_file: str | None = None, length: int = LENGTH) -> DataFrame:
    """Pieces of documents with their place: sequence_id and offset beside the columns of `pieces`, with four bytes for each id.

    ranks_file: the byte pair vocabulary, by default byte_bpe_50k.tiktoken in
    the folder that TOKENIZER_DIR names. The .json file of the same name beside it
    lists the added tokens. A sequence's unfilled end is padding.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    groups = docs.count() // GROUP + 1
    cut = pieces(docs, ranks_file, length).withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        bins, offsets = first_fit_decreasing(np.asarray(group.column("length")), length)
        sequences = (np.int64(group.column("group")[0].as_py()) << 32) + bins
        group = group.set_column(group.schema.get_field_index("ids"), "ids", in_four_bytes(group.column("ids"), group.column("length")))
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets))

    return cut.groupBy("group").applyInArrow(pack, PIECE + ", sequence_id long, offset long")
