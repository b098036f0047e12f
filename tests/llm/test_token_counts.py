"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from adtrail.llm.token_counts import TokensOfWords, proven_whole, token_count


def vocabulary() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_equals_the_tokenizer(spark):
    r = random.Random(4)
    letters = ["a", "B", "the", "'s", "'S", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "é", "É", "İ", "Σ", "ß", "日本", "٣", "0", "12", "!", "?!", "-",
               "̸", "\0", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "🙂"]
    texts = ["".join(r.choices(letters, k=r.randrange(1, 30))) for _ in range(3000)]
    texts += ["", " ", "word " * 50_000, "a" * 300_000, " " * 300_000, texts[0], texts[0]]
    plain = vocabulary()
    frame = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").selectExpr("*", "7 AS n_tokens", "'x' AS count")
    got = {x[0]: x[1] for x in frame.select("doc_id", token_count("text")).collect()}
    assert got == {-1: 0} | {i: len(plain.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert frame.limit(0).select(token_count("text")).count() == 0


def test_whole_words_are_single_tokens_and_memory_is_bounded(monkeypatch):
    monkeypatch.setattr("adtrail.llm.token_counts.REMEMBERED", 10)
    plain = vocabulary()
    whole = proven_whole(plain)
    assert len(whole) > 10_000 and "the" in whole
    words = TokensOfWords(plain, whole)
    assert [words[b"w%d" % i] for i in range(100)] == [len(plain.encode(f"w{i}").ids) for i in range(100)]
    assert words[b"x" * 1000] and len(words) <= 10 and b"x" * 1000 not in words
