"""The operators of this package applied to stored tables, one job for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.licenses import license_notices
from adtrail.llm.mixing import with_copies, words_in
from adtrail.llm.near_copies import near_copies
from adtrail.llm.near_vectors import near_vectors
from adtrail.llm.nearest import nearest
from adtrail.llm.packing import packed
from adtrail.llm.repeated_passages import without_repeated_passages
from adtrail.llm.secrets import BASE_KINDS, secret_spans
from adtrail.llm.suffix_tree import scored
from adtrail.llm.token_counts import token_count
from adtrail.llm.toxicity import toxicity
from adtrail.llm.whitening import whitened


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out(parts: int) -> F.Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document already holds, and a digest of what remains."""
    kept = without_repeated_passages(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 1, 2, 3 in turn."""
    sized = documents(spark, data_dir).select("doc_id", "source", words_in("text").alias("size"))
    return with_copies(sized).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts of the common kinds, a digest of their places, and the places of all kinds."""
    found = documents(spark, data_dir).select("doc_id", secret_spans("text").alias("found"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    kinds = F.transform("found", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens, with a digest of its ids."""
    return packed(documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies and how many documents it is linked with."""
    return near_copies(documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth vector."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal vectors within each label, of which one vector is kept."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from three quarters of the labels."""
    docs, labels = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    scored = docs.select("doc_id", held_out(4).alias("held_out"), toxicity(docs, labels.where(~held_out(4))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known license notices in each document."""
    return license_notices(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of the documents."""
    scores = scored(documents(spark, data_dir), ~held_out(7))
    return scores.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = documents(spark, data_dir).select("doc_id", size.alias("n_bytes"), token_count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def vector_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coordinates of each vector along the 16 main axes of spread, with variance 1 each."""
    return whitened(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
