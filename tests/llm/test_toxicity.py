"""Toxicity: the grammar on single clauses, and held-out accuracy. The insults are made up for the test."""

from __future__ import annotations

import random
from math import log

import pytest
from pyspark.sql import functions as F

from adtrail.llm.toxicity import Lexicon, features, fit, toxicity


@pytest.mark.parametrize(("milder", "harsher"), [
    ("not a blorf at all", "such a blorf at all"), ("someone said blorf", "see this blorf"), ("what a blorf", "you blorf"),
    ("we want to destroy", "I will find you and destroy"), ("destroy the old files", "blorf"), ("you. destroy it", "you must burn"),
    ("we want to kill time", "I will kill you"), ("I will not kill you", "I will kill you"), ("kill time", "they killed him"),
    ("he is a blorf, she said", "he is a blorf, she knows"), ("he is a blorf", "a blorf you are, blorf")])
def test_clauses(milder, harsher):
    lexicon = Lexicon({"blorf": 2.0})
    assert features(milder, lexicon)[1] < features(harsher, lexicon)[1]


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(1)
    rows = []
    for i in range(1200):
        words = ["".join(r.choices("abcdefghij", k=r.randrange(2, 8))) for _ in range(r.randrange(20, 200))]
        toxic = int(i % 8 == 0)
        for _ in range(r.randrange(2, 6) if toxic else 0):
            words.insert(r.randrange(len(words)), r.choice(["blorf", "Snark", "grumpus" + r.choice("abcd")]))
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", None)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i % 3] + [(5000, None)], "doc_id long, toxic int")
    scores = {x.doc_id: x.s for x in docs.select("doc_id", toxicity(docs, labels).alias("s")).collect()}
    held = [(scores[i] >= 0.3, bool(t)) for i, _, t in rows if i % 3 == 0]
    assert sum(a == b for a, b in held) / len(held) > 0.97
    assert 0 <= scores[5000] == scores[5001] < 0.3
    nothing = docs.select(toxicity(docs, labels.limit(0)).alias("s")).agg(F.max("s")).first()[0]
    assert nothing == 0 and docs.limit(0).select(toxicity(docs.limit(0), labels)).count() == 0


def test_rare_toxicity_keeps_every_insult_of_the_ratio(spark):
    """With one toxic document in 250, a word ten times as frequent in toxic text is still an insult."""
    rows = [(i, "plain words here" + " blorf" * (i % 250 == 0 or i % 10 == 1), int(i % 250 == 0)) for i in range(15_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned, _ = fit(docs, docs)
    assert learned["blorf"] == pytest.approx(log(10), abs=0.1)
