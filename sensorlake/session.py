"""Session settings and the shared folder that jobs write to.

Jobs that write tables or files put them under the folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and lineage can be cut by
reading a written table back.  The setting is read from the session; this
module never invents a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced towards this size at run time; scan splits are cut to the same size.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}

# Bytes of input per shuffle partition before adaptive coalescing, and the fewest partitions.
PARTITION_BYTES = 256 << 20
MIN_SHUFFLE_PARTITIONS = 200

# The most sample rows in a task of a shuffle that keeps them in memory.
TASK_ROWS = 1 << 17

# How many tasks Spark starts at most to list the folders below a path.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/sensorlake/{name}/{uuid.uuid4().hex}"


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> int:
    """A shuffle partition count that gives each task about ``partition_bytes`` of the input.

    The widest shuffles (de-duplicating the samples, the clock join) move
    about the whole sample table, so sizing by its bytes keeps every task's
    share within executor memory; adaptive execution then merges partitions
    that came out small.
    """
    wanted = -(-int(input_bytes) // int(partition_bytes))
    return max(MIN_SHUFFLE_PARTITIONS, wanted)


def shuffle_width(spark: SparkSession, rows: int = 0) -> int:
    """A partition count for shuffles whose tasks must stay small: the session's own, or eight for each core if more.

    With ``rows``, the number of rows to be shuffled, no task gets more than about ``TASK_ROWS`` of them.
    Given to ``repartition``, it keeps adaptive execution from merging the
    partitions.  That goes by compressed bytes, which tell neither how much
    memory the rows take nor how many files a task will write.
    """
    least = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 8 * spark.sparkContext.defaultParallelism)
    return max(least, -(-rows // TASK_ROWS))


@contextmanager
def wide_folders(spark: SparkSession) -> Iterator[None]:
    """Open a path with very many folders inside this block: Spark lists them when it opens the path.

    By itself it starts up to 10,000 tasks for that, which takes far longer than the listing.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(shuffle_width(spark)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def apply_recommended(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set the session options the jobs are designed for (adaptive execution, dynamic overwrite).

    With ``input_bytes`` (the size of the sample table on storage), the
    shuffle partition count is sized for it as well.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes is not None:
        n = shuffle_partitions_for(input_bytes)
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
