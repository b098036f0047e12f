"""Packing: round trip of the ids, gapless sequences and little padding."""

from __future__ import annotations

import base64
import json
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from adtrail.llm.packing import first_fit_decreasing, packed, pieces


def test_round_trip(spark):
    r = random.Random(3)
    texts = [" ".join("".join(r.choices("abcdeé", k=r.randrange(1, 9))) for _ in range(r.randrange(0, 900))) for _ in range(150)]
    texts += [None, "", " ", "a  b", " a b\n c", "x  y", "it's 3 o'clock\r\n\r\n  ok ", "\t a", "日本 語 ", "word " * 3000, texts[0], texts[0]]
    texts += ["<|endoftext|>", "one<|endoftext|>two", "a  <|endoftext|> \n b <|endoftext|><|endoftext|>", "<|endoftext|", "it <|endoftext|>'s"]
    texts += [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b c", "x" * 1_000_000, "a b" + " " * 99_999 + "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS ids")
    rows = packed(docs).collect()

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got, sequences = defaultdict(list), defaultdict(list)
    for x in sorted(rows, key=lambda x: (x.doc_id, x.start)):
        assert x.start == len(got[x.doc_id]) and x.length == len(x.ids) // 4
        got[x.doc_id] += np.frombuffer(x.ids, "<u4").tolist()
        sequences[x.sequence_id].append((x.offset, x.length))
    for i, text in enumerate(texts):
        assert got[i] == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) <= sum(map(len, got.values())) / 1024 * 1.03 + 1


def test_ids_take_two_bytes_until_they_are_packed_if_the_vocabulary_allows(spark, scratch_dir):
    small, large = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), os.path.join(scratch_dir, "large.tiktoken")
    with open(large, "wb") as f:
        f.writelines(b"%s %d\n" % (base64.b64encode(bytes([i])), i) for i in range(256))
    with open(os.path.join(scratch_dir, "large.json"), "w") as f:
        json.dump({"added_tokens": [{"content": "<|far|>", "id": 70_000}]}, f)
    docs = spark.createDataFrame([(1, "ab<|far|>c"), (2, None), (None, "b"), (None, None)], "doc_id long, text string")
    for file, width in ((small, 2), (large, 4)):
        assert {len(x.ids) // x.length for x in pieces(docs, file).collect()} == {width}
        assert {len(x.ids) // x.length for x in packed(docs, file).collect()} == {4}
    ids = {(x.doc_id, x.length): np.frombuffer(x.ids, "<u4").tolist() for x in packed(docs, large).collect()}
    assert ids == {(1, 5): [97, 98, 70_000, 99, 0], (2, 1): [0], (None, 2): [98, 0], (None, 1): [0]}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string")
    assert sorted(r.offset for r in packed(docs).collect()) == [0, 3, 6]
    assert packed(docs.limit(0)).count() == 0


def test_first_fit_decreasing_equals_a_plain_search():
    r = np.random.default_rng(1)
    for n in (1, 2, 7, 300):
        sizes = r.integers(1, 101, n)
        bins, offsets = first_fit_decreasing(sizes, 100)
        room: list[int] = []
        for i in np.argsort(-sizes, kind="stable"):
            k = next((k for k, x in enumerate(room) if x >= sizes[i]), len(room))
            room += [100] * (k == len(room))
            assert (bins[i], offsets[i]) == (k, 100 - room[k])
            room[k] -= sizes[i]
