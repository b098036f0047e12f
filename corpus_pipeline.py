"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on everything its predecessor
kept. Its result is written as Parquet and read again, so a lost executor never
costs more than one stage. All stages but the last return documents with the
columns that they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.mixing import mixed
from adtrail.llm.near_copies import near_copies
from adtrail.llm.packing import packed
from adtrail.llm.secrets import redacted
from adtrail.llm.toxicity import toxicity
from adtrail.llm.words import WORD
from adtrail.session import stage_table

#: Documents at least this likely to be toxic are dropped.
TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the grammar, fitted to the stored labels, doesn't find toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.withColumn("_toxic", toxicity(docs, labels)).where(F.col("_toxic") < TOXIC).drop("_toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near copies, and all that have none.

    Rows are told apart by numbers of their own, since ids can repeat or be null. Texts
    without words are copies of each other only under the same id.
    """
    rows, _ = stage_table(spark, docs.withColumn("_row", F.monotonically_increasing_id())
                          .withColumn("_words", F.coalesce(F.col("text").rlike(WORD), F.lit(False))), "numbered-documents")
    found = near_copies(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    judged, _ = stage_table(spark, rows.select("_row", "doc_id", "_words").join(found, "_row"), "near-copies")
    group = F.when(F.col("_words"), F.col("class_id")), F.when(~F.col("_words"), F.col("doc_id"))
    first = judged.groupBy(*group).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row")
    copies, _ = stage_table(spark, judged.select("_row").join(first, "_row", "left_anti"), "later-copies")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a mark in place of each password, token and key."""
    return redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences of 1024."""
    return packed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = stage_table(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
