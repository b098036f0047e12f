"""The Jaccard join against all pairs, on texts made up for the test."""

from __future__ import annotations

import random

from adtrail.llm import near_copies as module
from adtrail.llm.near_copies import near_copies


def brute_force(rows):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().split()
        k = min(5, len(w))
        sets[i] = {tuple(w[s:s + k]) for s in range(len(w) - k + 1)} if w else set()
    links = {i: {j for j in sets if j != i and sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    label = {}
    for i in sorted(sets):
        todo = [i]
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = i
                todo += links[x]
    return {i: (label[i], len(links[i])) for i in sets}


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 1 << 13)  # so that groups span several blocks
    r = random.Random(4)
    prose = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    rows = []
    for base in [prose(n) for n in (5, 8, 40, 120, 400, 400)]:
        for _ in range(30):
            text = list(base)
            for _ in range(r.randrange(0, 1 + len(base) // 40)):
                text[r.randrange(len(text))] = "changed"
            rows.append(" ".join(text))
    rows += [None, "", " \n", "a b", "a  b", "b a", " ".join(prose(60_000))] + [" ".join(prose(100)) for _ in range(50)]
    r.shuffle(rows)
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 1, "g") for i, t in rows], "doc_id long, text string, id int, group string").repartition(6)
    got = near_copies(docs).collect()
    assert len(got) == len(rows)
    assert {x.doc_id: (x.class_id, x.n_links) for x in got} == brute_force(rows)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
