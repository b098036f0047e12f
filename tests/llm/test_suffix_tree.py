"""Language-model scores: the base score exactly, the tree by held-out likelihood and its sum over all next tokens."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtrail.llm import suffix_tree
from adtrail.llm.suffix_tree import scored
from adtrail.session import drop_stage, stage_buckets


def test_scores(spark):
    r = random.Random(8)
    rows = []
    for i in range(500):
        letters = "abcd" if i % 2 else "wxyz"
        rows.append((i, " ".join("the" if r.random() < 0.2 else "".join(r.choices(letters, k=r.randrange(1, 5))) for _ in range(r.randrange(0, 120)))))
    rows += [(500, None), (501, ""), (502, " The THE\tthe\n"), (503, "É é never-seen-" + "x" * 9), (504, "the " * 50_000)]
    docs = spark.createDataFrame([(i, t, "b") for i, t in rows], "doc_id long, text string, bucket string")
    got = {x.doc_id: x for x in scored(docs, F.col("doc_id") % 7 != 2).collect()}
    words = {i: ["".join(c.lower() if c.isascii() else c for c in w) for w in (t or "").split()] + [None] for i, t in rows}
    counts = Counter(w for i, ws in words.items() if i % 7 != 2 for w in ws)
    total = sum(counts.values())
    for i, ws in words.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert got[i].base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws))
    held = [got[i] for i in range(500) if i % 7 == 2]
    assert sum(x.score for x in held) > 0.98 * sum(x.base_score for x in held)

    # All one-word texts together can't be more likely than certain.
    single = [(i, w) for i, w in enumerate(sorted({w for ws in words.values() for w in ws if w} - {"x"}))]
    both = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(1000 + i, w) for i, w in single], "doc_id long, text string"))
    ones = scored(both, (F.col("doc_id") % 7 != 2) & (F.col("doc_id") < 1000)).where("doc_id >= 1000").collect()
    assert sum(10 ** x.score for x in ones) < 1


def test_no_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert scored(docs.limit(0), F.lit(True)).count() == 0
    alone = scored(docs, F.lit(False)).first()
    assert (alone.n_tokens, alone.n_known, alone.train_tokens, alone.base_score) == (3, 0, 0, 0)


def test_rare_phrases_are_learned(spark):
    """Each phrase makes up far less than a thousandth of the text; only all words before its last one tell that one."""
    r = random.Random(5)
    phrases = [f"p{i % 40} q{i // 40} r s{r.randrange(400)}x" for i in range(1600)]
    rows = [(i, " ".join(r.choice(phrases) if r.random() < 0.5 else f"n{r.randrange(3000)}" for _ in range(60))) for i in range(1500)]
    rows += [(10_000 + i, phrase) for i, phrase in enumerate(phrases)] + [(20_000 + i, phrase.rsplit(" ", 1)[0] + " s7x") for i, phrase in enumerate(phrases)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x.doc_id: x.score for x in scored(docs, F.col("doc_id") < 10_000).collect()}
    assert sum(got[10_000 + i] > got[20_000 + i] + 1 for i in range(1600)) > 1500


def test_phrases_of_a_single_bucket_are_not_exchanged():
    """Words that no other bucket has are asked for once; their phrases, longer and more in number, never are."""
    r = random.Random(3)
    texts = [" ".join(f"w{r.randrange(300)}" for _ in range(400)) for _ in range(100)]
    docs = pa.table({"bucket": [0] * 100, "ranges": [2] * 100, "doc_id": range(100), "text": texts, "learn": [True] * 100})
    row = suffix_tree._tokenised(docs)
    asked = pa.Table.from_batches(suffix_tree._ask_words(iter(row.to_batches())))

    def answers(asked: pa.Table, step: int) -> pa.Table:
        parts = [suffix_tree._answered(2)(asked.slice(i, 1)) for i in range(len(asked))]
        return pa.concat_tables(parts).append_column("step", pa.array([step] * 2 * len(asked)))

    words = answers(asked, 0).to_pylist()
    whole = next(x for x in words if x["bucket"] == -1)
    halves = [suffix_tree.restored(x["sums"], float) for x in words if x["bucket"] == -1]
    known = [x for x in words if x["bucket"] >= 0] + [whole | {"bucket": 0, "range": 0, "step": -1, "sums": suffix_tree.squeezed(sum(halves))}]
    phrases = suffix_tree._ask_phrases(row, pa.Table.from_pylist(known))
    of_words = [x["names"] for x in phrases.to_pylist() if x["range"] < 2]  # the other ranges are for kinds
    assert len(of_words) == 2 and not any(len(suffix_tree.restored_names(x)) for x in of_words)


def test_held_out_texts_find_phrases_that_one_document_has(spark):
    """Each held-out text repeats a phrase of a single other document, whose last two words are together nowhere else."""
    filler = [(i, "a b c d e " * 5) for i in range(40)]
    phrases = [(100 + i, f"a b x{i}") for i in range(60)]
    again, others = [(200 + i, t) for i, (_, t) in enumerate(phrases)], [(300 + i, f"a b y{i}") for i in range(60)]
    docs = spark.createDataFrame(filler + phrases + again + others, "doc_id long, text string")
    got = {x.doc_id: x.score for x in scored(docs, F.col("doc_id") < 200).collect()}
    assert all(got[200 + i] == pytest.approx(got[100 + i]) and got[200 + i] > got[300 + i] for i in range(60))


def test_exchanged_rows_are_compact():
    """Names of phrases of kinds and sums of contexts take few bytes, as there are many of them; sums come back right."""
    r = np.random.default_rng(4)
    codes = np.unique(r.integers(0, 1 << 24, 100_000).astype(np.uint64))
    names = np.sort(codes * suffix_tree.KIND_STEP)
    assert len(np.unique(names)) == len(codes) and len(suffix_tree.squeezed_names(names)) < 2 * len(names)
    uses = r.integers(1, 5, 100_000)
    sums = np.stack([uses / 3, uses == 1, r.normal(0, 5, 100_000), uses], 1)
    data = suffix_tree.squeezed_sums(sums)
    assert len(data) < 8 * len(sums)
    assert np.abs(suffix_tree.restored_sums(data, 4) - sums).max() < 1e-6


def test_distinct_names_with_the_same_leading_bits():
    names = np.array([7, 5, 1 << 63, 7, 6, 5, (1 << 63) + 1, 1 << 63], np.uint64)
    for some in (names, names[:1], names[:0], names << np.uint64(8)):
        known, at = suffix_tree.distinct(some)
        assert known.tolist() == sorted(set(some.tolist())) and known[at].tolist() == some.tolist()


def test_tokens_stored_by_bucket_are_not_exchanged_again(spark):
    name, folder = stage_buckets(spark, spark.range(100).selectExpr("id % 8 AS bucket", "id"), "tokens", "bucket", 4)
    sizes = spark.table(name).groupBy("bucket").applyInArrow(lambda t: t.slice(0, 1), "bucket long, id long")
    plan = sizes._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and sizes.count() == 8
    spark.sql(f"DROP TABLE {name}")
    drop_stage(spark, folder)


def test_documents_are_dealt_evenly_even_without_ids(spark, monkeypatch):
    """Each of the 8 partitions gets as many buckets, and rows that have no id are not kept together."""
    dealt = []

    def watched(session, rows, name, column, buckets):
        table, folder = stage_buckets(session, rows, name, column, buckets)
        if name == "tokens":
            dealt.extend(session.table(table).select(F.pmod(F.hash("bucket"), F.lit(buckets)), F.size("ids")).collect())
        return table, folder

    monkeypatch.setattr(suffix_tree, "stage_buckets", watched)
    docs = spark.range(3000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("a b "), "id").alias("text"))
    assert scored(docs, F.lit(True)).count() == 3000
    assert Counter(partition for partition, _ in dealt) == dict.fromkeys(range(8), suffix_tree.SHARE)
    assert max(size for _, size in dealt) < 2 * 3000 / len(dealt)


def test_no_table_is_left_in_the_catalog(spark):
    before = {t.name for t in spark.catalog.listTables()}
    assert scored(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), F.lit(True)).count() == 1
    assert {t.name for t in spark.catalog.listTables()} == before


def test_a_context_as_good_as_its_suffix_is_not_retained():
    """Eight uses with one next word, whose probability after the suffix is 7/8: equal but for rounding."""
    even = 8 * (np.log(7) - np.log(7 / 8))
    sums = np.array([[1, 0, even + error, 8] for error in (-1e-9, 0, 1e-9, 1e-3)])
    assert suffix_tree._retained(sums).tolist() == [0, 0, 0, 1]
