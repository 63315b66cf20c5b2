"""Reliable checkpoints for intermediate results that must survive executor loss."""

import json
from uuid import uuid4

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from holdfast.session import is_local_mode
from holdfast.sources.folders import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all machines reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may do without the setting. It then uses the folder that
    Spark keeps for the session, and removes with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if path is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        path = SparkFiles.getRootDirectory()
    if checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, path: str | None) -> Folder:
    """Return the folder at `path`, defaulting to a unique path under the shared folder."""
    return (
        Folder(spark, path)
        if path
        else get_shared_folder(spark) / f"holdfast-{uuid4().hex}"
    )


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so downstream steps do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and return it with aggregate metrics, computed without an extra job.

    Avoids `Observation` because Spark 4.1 cannot serialise its own fitted regression models once
    one has been used.
    """
    name = uuid4().hex
    observed = df.observe(
        name, *(value.alias(key) for key, value in aggregates.items())
    )
    checkpointed = materialise(observed)
    return checkpointed, json.loads(
        observed._jdf.queryExecution().observedMetrics().apply(name).json()
    )


def materialise_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and return it with its row count."""
    checkpointed, metrics = materialise_with_metrics(df, rows=count("*"))
    return checkpointed, metrics["rows"]


def delete_materialised(df: DataFrame) -> None:
    """Delete the checkpoint files backing `df`.

    `df` must be the exact DataFrame returned by `materialise` and must not be read afterwards.
    """
    checkpoint_path = df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    fs, path = Folder(df.sparkSession, checkpoint_path).locate()
    fs.delete(path, True)
