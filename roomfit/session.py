"""Where jobs keep intermediate and published tables.

Jobs cut lineage and publish through tables under the shared folder named by
``spark.checkpoint.dir``.  On a cluster that setting must be present; a local
session without it gets a fresh private folder so that tests and notebooks run
without setup.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and checkpoints."""
    configured = spark.conf.get(_CONF_KEY, None) or spark.sparkContext.getConf().get(_CONF_KEY, None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{_CONF_KEY} is not set; jobs on a cluster need a shared folder for intermediate tables"
        )
    local = tempfile.mkdtemp(prefix="roomfit-work-")
    spark.conf.set(_CONF_KEY, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in the work folder and read it back.

    Cuts lineage like a checkpoint, but compressed and column by column, so
    that later steps read only what they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df, spark: SparkSession):
    """Cut the lineage of ``df`` with a reliable checkpoint in the work folder."""
    work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=True)


def spread_input(df):
    """Spread rows over the session's parallelism when the source yields fewer splits.

    A large table arrives in many file splits and is left alone; a table
    stored as a few large row groups would otherwise run its per-row parsing
    in a few tasks.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


#: Tasks among which the rows of one input split are dealt.
TASKS_PER_SPLIT = 6


def tasks_for(df: DataFrame) -> int:
    """Number of tasks for dealing the rows of ``df``, which grows with its input splits."""
    return TASKS_PER_SPLIT * max(1, df.rdd.getNumPartitions())


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows to tasks by the hash of their keys, in more tasks the more splits the input has.

    A split holds a bounded part of the input, so a task that then groups or
    sorts its rows needs the same memory however large the table is.
    """
    return df.repartition(tasks_for(df), *keys)
