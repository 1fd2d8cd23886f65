"""Read per-AOI, per-respondent state files.

Each state log is a Parquet file under a ``result_id=<id>`` folder with a
``Timestamp`` and four 0/1 flags.  A zero-byte file means the AOI was never
active; Spark's file scan skips zero-length files, so such logs yield no rows
and no error.  ``row_no`` is the row's position in its file
(``_metadata.row_index``), never a generated id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import wide_folders

STATE_FILE_SCHEMA = (
    "Timestamp double, IsActiveAOI long, IsGazeInAOI long, IsMouseInAOI long, IsMouseDown long, result_id long"
)


def read_state_files(spark: SparkSession, root: str, logs: DataFrame) -> DataFrame:
    """State rows on the recording clock: ``Timestamp + start_media_offset`` of the log (from ``logs``)."""
    with wide_folders(spark):
        raw = spark.read.schema(STATE_FILE_SCHEMA).parquet(root)
    rows = raw.select(
        "result_id",
        F.col("_metadata.row_index").alias("row_no"),
        "Timestamp",
        F.col("IsActiveAOI").cast("boolean").alias("active"),
        F.col("IsGazeInAOI").cast("boolean").alias("gaze_in"),
        F.col("IsMouseInAOI").cast("boolean").alias("mouse_in"),
        F.col("IsMouseDown").cast("boolean").alias("mouse_down"),
    )
    offsets = logs.select("result_id", "start_media_offset").dropDuplicates(["result_id"])
    return rows.join(offsets, "result_id", "inner").select(
        "result_id", "row_no", (F.col("Timestamp") + F.col("start_media_offset")).alias("ts_ms"),
        "active", "gaze_in", "mouse_in", "mouse_down",
    )
