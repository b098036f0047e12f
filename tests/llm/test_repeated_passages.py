"""Repeated passages against a brute-force version over every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from adtrail.llm.repeated_passages import WINDOW, cuts, without_repeated_passages
from adtrail.llm.words import word_names


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, str]]:
    words = {i: [w for w in (t or "").encode().split()] for i, t in rows}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for s in range(len(words[i]) - WINDOW + 1):
            first.setdefault(tuple(words[i][s:s + WINDOW]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - WINDOW + 1):
            if first[tuple(w[s:s + WINDOW])] < i:
                gone.update(range(s, s + WINDOW))
        out[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    return out


def made_up_documents(seed: int) -> list[tuple[int, str | None]]:
    """Texts made up for the test: copies, shared passages of every length near the limit, runs and odd rows."""
    r = random.Random(seed)
    prose = lambda n, v=400: [f"w{r.randrange(v)}" for _ in range(n)]
    shared = [prose(n) for n in (49, 50, 51, 60, 75, 120, 300)]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        text = prose(r.randrange(5, 150))
        for p in r.sample(shared, r.randrange(0, 3)):
            a = r.randrange(0, 12)
            text += p[a:] + prose(r.randrange(0, 40))
        rows.append((i, " ".join(text)))
    rows += [(60, rows[3][1]), (61, rows[3][1] + "\n" + rows[5][1]), (62, None), (63, ""), (64, " \t\n"),
             (65, "a " * 200), (66, "b " + "a " * 70), (67, "a b " * 90), (68, "c a b " * 3 + "a b " * 60), (69, "x " * 49),
             (70, " ".join(prose(70_000, 9_000))), (71, "é ü " * 60), (72, "é ü  " * 51)]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, start string, first int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeated_passages(docs.repartition(5)).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_equal_passages_are_cut_alike():
    r = random.Random(5)
    prose = lambda n: [b"%d" % r.randrange(50) for _ in range(n)]
    passage = prose(400)
    places = []
    for before in (30, 77):
        at = cuts(word_names(prose(before) + passage + prose(40))) - before
        places.append([x for x in at if 14 <= x <= 386])
    assert places[0] == places[1] and len(places[0]) > 40
    assert np.diff(places[0]).max() <= 22
