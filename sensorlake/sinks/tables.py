"""Partitioned Parquet writes of derived results.

A derived result (signals, events, metrics) is stored partitioned by study,
flow and target.  ``overwrite=True`` replaces, for every target present in
the written data, all earlier rows of that flow and target (dynamic
partition overwrite) and leaves every other partition alone; ``overwrite=False``
appends.  An overwrite that was stopped can simply be run again.  So can an
append that has a ``run_id``: its rows carry the id, a record under ``_runs``
tells that the run is complete, and a repeated run adds only what is missing.

Before writing, rows are hash-partitioned on the partition columns plus
optional ``spread`` keys (such as the sensor and a chunk of ``row_no``,
``row_chunk``) and sorted within each task by the partition and cluster
columns: each task writes its folders one after another, a very large target
is split over many tasks instead of one, and no sampling pass over the input
is needed (as a range partitioning would).  Creating a file takes far longer than
writing a small target's rows, so the folders are dealt to many tasks even where
one could hold all rows.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import shuffle_width

# Rows per chunk of one target's positions when spreading a large target over tasks.
DEFAULT_CHUNK_ROWS = 4 << 20


def row_chunk(col: str = "row_no", rows: int = DEFAULT_CHUNK_ROWS) -> Column:
    """A spread key: consecutive runs of ``rows`` positions of ``col``."""
    return F.floor(F.col(col) / F.lit(int(rows)))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    overwrite: bool = True,
    cluster_cols: Sequence[str] = (),
    spread: Sequence[Column | str] = (),
    replace_all: bool = False,
) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols`` (dynamic overwrite or append).

    With ``replace_all`` an overwrite also removes partitions that ``df`` has no rows for.
    """
    partition_cols = list(partition_cols)
    order = [*partition_cols, *[c for c in cluster_cols if c not in partition_cols]]
    keys = [*partition_cols, *spread]
    clustered = df.repartition(shuffle_width(df.sparkSession), *keys) if keys else df
    if order:
        clustered = clustered.sortWithinPartitions(*order)
    writer = clustered.write.partitionBy(*partition_cols).option(
        "partitionOverwriteMode", "static" if replace_all else "dynamic")
    writer.mode("overwrite" if overwrite else "append").parquet(path)


def stored_rows(spark: SparkSession, path: str, columns: DataFrame) -> DataFrame:
    """The table stored at ``path`` with the columns of ``columns``; no rows if nothing is stored there yet."""
    try:
        return spark.read.schema(columns.schema).parquet(path).select(*columns.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return columns.limit(0)


def append_once(df: DataFrame, path: str, partition_cols: Sequence[str], flow: str, run_id: str, **layout) -> None:
    """Append the rows of one run, exactly once however often the run is repeated.

    Spark moves a job's files into the table one by one, so a stop may leave
    some of them.  A run without a record therefore first looks for rows with
    its id and adds only the others; a run with a record changes nothing.  A
    repeated run must give the same rows.
    """
    spark = df.sparkSession
    record = f"{path}/_runs/{urllib.parse.quote(flow, safe='')}/{urllib.parse.quote(run_id, safe='')}"
    done = spark.createDataFrame([(run_id,)], "value string")
    if stored_rows(spark, record, done).take(1):
        return
    rows = df.withColumn("run_id", F.lit(run_id))
    left = stored_rows(spark, path, rows).filter((F.col("flow") == flow) & (F.col("run_id") == run_id))
    if left.take(1):
        rows = rows.exceptAll(left)
    write_partitioned(rows, path, partition_cols, overwrite=False, **layout)
    done.write.mode("overwrite").parquet(record)


def write_derived(
    df: DataFrame,
    path: str,
    flow: str,
    target_cols: Sequence[str] = ("respondent_id",),
    overwrite: bool = True,
    cluster_cols: Sequence[str] = (),
    spread: Sequence[Column | str] = (),
    run_id: str | None = None,
) -> None:
    """Store a flow's derived rows partitioned by ``study_id``, ``flow`` and the target columns.

    An append with a ``run_id`` can be repeated (``append_once``).
    """
    if not flow:
        raise ValueError("a flow name is required")
    tagged = df.withColumn("flow", F.lit(flow))
    partition_cols = ["study_id", "flow", *target_cols]
    if run_id is not None and not overwrite:
        append_once(tagged, path, partition_cols, flow, run_id, cluster_cols=cluster_cols, spread=spread)
    else:
        write_partitioned(tagged, path, partition_cols, overwrite, cluster_cols, spread)
