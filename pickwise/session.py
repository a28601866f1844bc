"""Session-level helpers: table loading, shared folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.pickwise.outputDir"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write lineage cuts and resumable state there, so it must be on storage
    every executor can reach. Only a local-mode session without the setting
    gets a fresh folder of its own; on a cluster the setting is required.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        # A single-machine session has no cluster to share with: a fresh
        # folder of its own is enough.
        path = tempfile.mkdtemp(prefix="pickwise-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written results.

    ``spark.pickwise.outputDir`` wins when set; otherwise results go under the
    checkpoint folder. Reruns of the same job write to the same folder.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or f"{checkpoint_dir(spark)}/pickwise-output"
    return "/".join([root.rstrip("/"), *parts])


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run's working tables."""
    return f"{checkpoint_dir(spark)}/pickwise-scratch/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the
    short-lineage copy read back from it.

    Iterative jobs call this once per step: one job computes and stores the
    step, and a lost executor recomputes from the stored step, not from the
    start of the loop.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A scan of few large row groups yields few partitions (one per row group);
    only then are the rows dealt round-robin over the cluster's default
    parallelism. Large inputs, already split into many partitions, pass
    through untouched, so no shuffle is added where it is not needed.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def load_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw line table, spread for parsing (see :func:`spread`)."""
    return spread(load_table(spark, tables_dir, name))
