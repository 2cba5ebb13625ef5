"""Session helpers: reliable checkpoints in the cluster's shared folder.

Lineage is cut with reliable checkpoints written to the folder the session
names in ``spark.checkpoint.dir`` (a shared file system on a cluster), so a
lost executor does not lose the data. A checkpoint folder is never invented
here; callers that run without one (tests) set ``spark.checkpoint.dir``
themselves.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows of a few numbers that one partition takes at least.
ROWS_PER_PART = 50_000


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder of the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries made and run in here remove their shuffle files as soon as they end.

    Jobs of many steps would otherwise fill the disks until Spark collects its garbage.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def reliable_checkpoint(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Its shuffle files are removed at once, as later steps read the checkpoint.
    """
    checkpoint_root(spark)
    with shuffles_removed(spark):
        return df.select("*").checkpoint(eager=True)  # a new query, as the setting counts from its start


def in_few_parts(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more partitions than ``rows`` narrow rows are worth.

    Every task of a shuffle writes files of its own, so steps over small tables
    cost time and disk by their partitions, not by their rows.
    """
    return df.coalesce(8 + rows // ROWS_PER_PART)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for this run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, "stepwise", f"{purpose}-{uuid.uuid4().hex}")


def stored_table(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a compressed table under the shared checkpoint root and read it back."""
    path = scratch_folder(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
