"""Toxicity by a weighted finite-state grammar over clauses.

Three transducers are composed into one machine. The lexicon turns words into
classes: insult, threat, target, negation, reported speech. The second softens an
insult or threat that stands behind a negation or in reported speech. The third
strengthens what is aimed at a target. A clause is read twice, first only for its targets and
reports, because these may also follow what they bear on. Its score is the sum of the weights
along the second path, so "not an idiot" counts less than "you idiot", and a threat counts
only with a target in its clause, before or after it.

Insults differ by language and community, so they are learned: words and word
beginnings that are much more frequent in toxic documents than in others, with the
logarithm of the ratio as weight. A logistic curve over a document's clause scores
gives its probability. Both are fitted on at most SAMPLE labelled documents, chosen by
a hash of their id. The curve is fitted on scores by an insult list from the other
half of the sample, because a document's own words would flatter it. Only texts are scored; nothing else about a document is used.

Defined cases: null and empty texts get the score of a document without any match;
documents without labels are scored alike; null labels are not learned from; without
labels of both kinds every score is 0. Very long texts are read whole. Repeated rows are scored alike,
and learned from as often as they occur. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.words import give_back, texts_of
from adtrail.session import stage_table

SAMPLE = 20_000
#: Lengths of word beginnings that can be insults; 0 is the whole word.
STEMS = (0, 4, 5, 6, 7)
#: An insult is at least this many times as frequent in toxic text, in at least this many toxic documents.
RATIO, LEAST = 4.0, 4
#: Standard deviations by which an insult's documents exceed what chance gives.
CERTAIN = 5.0

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
#: Words of the fixed classes in English, German, French and Spanish; threats as stems, each with the endings it takes.
THREATS = {
    "kill hurt destroy burn shoot stabb beat murder": ("", "s", "ed", "en", "ing"),
    "töt umbring verletz verprügel": ("e", "en", "est", "et", "st", "t", "ete", "eten"),
    "tu frapp brûl massacr": ("er", "e", "es", "ons", "ez", "ent", "erai", "é"),
    "mat golpe quem destroz": ("ar", "o", "as", "a", "amos", "an", "aré", "ado"),
}
CLASSES = {
    THREAT: "stab stabs shot burnt umgebracht " + " ".join(stem + end for stems, ends in THREATS.items() for stem in stems.split() for end in ends),
    TARGET: "you your yourself he she they them him her du dich dein ihr euch tu te toi ton vous tú ti usted ustedes",
    NEGATION: "not never no isn't aren't don't won't nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says called wrote quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n|]+")

#: (state, class) -> (next state, class passed on, weight). Missing arcs keep the state and pass the class on.
Transducer = dict[tuple, tuple]
SOFTEN: Transducer = {
    **{(s, NEGATION): ("denied", OTHER, 1.0) for s in ("plain", "denied")},
    **{(s, REPORT): ("reported", OTHER, 1.0) for s in ("plain", "denied", "reported")},
    **{("denied", c): ("plain", c, 0.5) for c in (INSULT, THREAT)},
    **{("reported", c): ("reported", c, 0.7) for c in (INSULT, THREAT)},
}
AIM: Transducer = {
    **{(s, TARGET): ("aimed", OTHER, 1.0) for s in ("open", "aimed")},
    ("open", THREAT): ("open", OTHER, 0.0),
    ("aimed", INSULT): ("aimed", INSULT, 1.5),
    ("aimed", THREAT): ("aimed", THREAT, 1.5),
}


def compose(first: Transducer, second: Transducer, start: tuple) -> Transducer:
    """One machine that does what `second` does with the output of `first`."""
    arcs, todo, known = {}, [start], {start}
    while todo:
        a, b = state = todo.pop()
        for symbol in range(6):
            next_a, middle, one = first.get((a, symbol), (a, symbol, 1.0))
            next_b, out, two = second.get((b, middle), (b, middle, 1.0))
            arcs[state, symbol] = ((next_a, next_b), out, one * two)
            if (next_a, next_b) not in known:
                known.add((next_a, next_b))
                todo.append((next_a, next_b))
    return arcs


START = ("plain", "open")
GRAMMAR = compose(SOFTEN, AIM, START)


class Lexicon(dict):
    """The class and weight of a word, worked out once."""

    def __init__(self, insults: dict[str, float]):
        self.insults = insults
        self.fixed = {w: (c, 1.0) for c, words in CLASSES.items() for w in words.split()}

    def __missing__(self, word: str) -> tuple[int, float] | None:
        if len(self) > 250_000:
            self.clear()
        weight = max((self.insults.get(s, 0.0) for s in stems(word)), default=0.0)
        out = self[word] = self.fixed.get(word) or ((INSULT, weight) if weight else None)
        return out


def stems(word: str) -> list[str]:
    return [word[:n] + "*" if n else word for n in STEMS if len(word) >= max(n, 3)]


def features(text: str, lexicon: Lexicon) -> tuple[float, float, float]:
    """Of a document's clause scores: the logarithm of the sum, the largest, and the sum per word."""
    text = text.lower()
    words = WORD.findall(text)
    if not any(x and x[0] in (INSULT, THREAT) for x in map(lexicon.__getitem__, words)):
        return 0.0, 0.0, 0.0
    scores = []
    for clause in CLAUSE.split(text):
        state, score = START, 0.0
        read = [x for x in map(lexicon.__getitem__, WORD.findall(clause)) if x]
        for kind, _ in read:
            if kind in (TARGET, REPORT):
                state = GRAMMAR[state, kind][0]
        for found in read:
            state, out, factor = GRAMMAR[state, found[0]]
            if out in (INSULT, THREAT):
                score += factor * found[1]
        scores.append(score)
    total = sum(scores)
    return float(np.log1p(total)), max(scores), 10 * total / (len(words) + 20)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stem of a batch: documents and uses, by half of the sample and label."""
    for batch in batches:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(8, np.int64))
        for text, half, toxic in zip(texts_of(batch), batch.column("half").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            uses: dict[str, int] = defaultdict(int)
            for word in WORD.findall(text.decode().lower()):
                for stem in stems(word):
                    uses[stem] += 1
            for stem, n in uses.items():
                counts = found[stem]
                counts[4 * half + 2 * toxic] += 1
                counts[4 * half + 2 * toxic + 1] += n
        if found:
            table = np.array(list(found.values()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found)), *map(pa.array, table.T)], names=["stem", *COUNTS])


COUNTS = [f"{what}{half}{toxic}" for half in (0, 1) for toxic in (0, 1) for what in ("docs", "uses")]


def insults(counts: pd.DataFrame, halves: tuple[int, ...], sizes: np.ndarray) -> dict[str, float]:
    """Stems typical of toxic documents, by the given halves of the sample. sizes: documents by half and label."""
    docs, uses = ([sum(counts[f"{what}{h}{t}"].to_numpy(float) for h in halves) for t in (0, 1)] for what in ("docs", "uses"))
    clean, toxic = sizes[list(halves)].sum(0)
    if not clean or not toxic:
        return {}
    ratio = (uses[1] / toxic) / ((uses[0] + 0.5) / clean)
    expected = (docs[0] + docs[1]) * toxic / (clean + toxic)
    chosen = (ratio >= RATIO) & (docs[1] >= LEAST) & (docs[1] - expected >= CERTAIN * np.sqrt(expected))
    return dict(zip(counts["stem"][chosen], np.log(ratio[chosen]).round(4).tolist(), strict=True))


def _possible(sizes: np.ndarray) -> F.Column:
    """Whether `insults` could choose a stem by either half of the sample or by both, so that only such stems are fetched."""
    frequent = F.lit(False)
    for halves in ((0,), (1,), (0, 1)):
        clean, toxic = sizes[list(halves)].sum(0).tolist()
        uses = [sum(F.col(f"uses{h}{t}") for h in halves) for t in (0, 1)]
        frequent |= uses[1] * clean >= uses[0] * (RATIO * toxic)
    return (F.col("docs01") + F.col("docs11") >= LEAST) & frequent


def logistic(x: np.ndarray, y: np.ndarray, rounds: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last is the constant) of a logistic regression, by Newton's method."""
    x, w = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w = w + np.clip(np.linalg.solve(curve, x.T @ (y - p) - ridge * w), -5, 5)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], np.ndarray]:
    """(insults, weights) from the texts of labelled documents; labels: doc_id, toxic."""
    spark = docs.sparkSession
    chosen = (labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    sample, _ = stage_table(spark, docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).cast("int").alias("half")), "labelled-sample")
    sizes = np.zeros((2, 2))
    for r in sample.groupBy("half", "toxic").count().collect():
        sizes[r["half"], r["toxic"]] = r["count"]
    if not sizes.sum(0).all():
        return {}, np.array([0, 0, 0, -np.inf])
    counts = (sample.mapInArrow(_counts, "stem string, " + ", ".join(f"{c} long" for c in COUNTS)).groupBy("stem")
              .agg(*[F.sum(c).alias(c) for c in COUNTS]).where(_possible(sizes)).toPandas())
    others = [insults(counts, (1 - half,), sizes) for half in (0, 1)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = [Lexicon(x) for x in others]
        for batch in batches:
            rows = [features(t.decode(), lexicons[h]) for t, h in zip(texts_of(batch), batch.column("half").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(rows).reshape(-1, 3)[:, i]) for i in range(3)] + [batch.column("toxic")],
                                             names=["a", "b", "c", "toxic"])

    seen = sample.mapInArrow(measured, "a double, b double, c double, toxic int").toPandas().to_numpy(float)
    return insults(counts, (0, 1), sizes), logistic(seen[:, :3], seen[:, 3])


def toxicity(docs: DataFrame, labels: DataFrame, text: str = "text") -> F.Column:
    """A column expression with the probability that a text is toxic, learned from `labels` of `docs`."""
    learned, weights = fit(docs, labels)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(learned)
        for texts in batches:
            x = np.array([features(t or "", lexicon) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-(x @ weights[:3] + weights[3]))))
        give_back()

    return score(text)
