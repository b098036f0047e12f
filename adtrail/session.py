"""Where jobs keep their durable intermediate state and their outputs.

Iterative jobs cut lineage with reliable checkpoints, and sinks write to a
shared folder. Both live under the folder the cluster names in
spark.checkpoint.dir, so a lost executor never loses state that another
node needs. Only a local-mode session with no such folder gets a fresh
folder of its own.
"""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for local runs when it is missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="adtrail-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _base(spark: SparkSession) -> str:
    # The checkpoint folder Spark returns has a per-application subfolder;
    # outputs go next to it so they outlive the application.
    root = checkpoint_root(spark)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{_base(spark)}/adtrail-output/{job}/{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, job: str) -> str:
    """A folder that stays the same across applications that share a checkpoint folder (for restartable streams).

    Spark names a subfolder of the checkpoint folder after each application;
    this one lies beside it.
    """
    parent, _, own = _base(spark).rpartition("/")
    shared = parent if re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", own) else _base(spark)
    return f"{shared}/adtrail-output/{job}"


def local_path(path: str) -> str:
    """A file: URI or plain path as a plain path (for embedded databases)."""
    return path[len("file:"):] if path.startswith("file:") else path


def stage_table(spark: SparkSession, df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """Write df once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan
    only once (a checkpoint runs it again to save it). Returns the re-read
    DataFrame and the folder, which the caller may drop when done with it.
    """
    path = job_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), path


def stage_buckets(spark: SparkSession, df: DataFrame, job: str, column: str, buckets: int) -> tuple[str, str]:
    """Write df once, like stage_table, dealt into buckets by a column's hash: grouping or joining by it needs no exchange.

    Returns the name of a new table, as Spark knows buckets only of tables in its catalog, and its
    folder. The caller may drop both when done with them.
    """
    path = job_folder(spark, job)
    name = f"{job}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(name, format="parquet")
    return name, path


def even_keys(spark: SparkSession, partitions: int, each: int) -> Column:
    """An array of numbers, `each` for every partition, to deal rows evenly by a column that holds them.

    Spark places a row by its key's hash, which gives some partitions several of a few
    consecutive keys and others none. These numbers are chosen by their hashes.
    """
    hashed = spark.range(16 * each * partitions).withColumn("partition", F.pmod(F.hash("id"), F.lit(partitions)))
    chosen = hashed.groupBy("partition").agg(F.slice(F.sort_array(F.collect_list("id")), 1, each).alias("keys"))
    keys = sorted(key for row in chosen.collect() for key in row["keys"])
    return F.split(F.lit(",".join(map(str, keys))), ",").cast("array<long>")


def drop_stage(spark: SparkSession, path: str) -> None:
    """Remove a folder written by stage_table in this run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of jobs that are done.

    It does so once the driver's JVM has collected their plans, which can take many jobs.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables in a folder that were written to the end, in order."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().getName() for f in found or [])
