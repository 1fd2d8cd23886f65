"""The signal ingest and stimulus interval jobs as restartable streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import intervals, signals
from sensorlake.schemas import TABLES
from sensorlake.sinks.tables import row_chunk
from sensorlake.sources.tables import read_stored
from sensorlake.streaming.incremental import landed_schema, run_incremental


def signal_ingest_stream(
    spark: SparkSession, source_dir: str, clock_corrections: DataFrame, root: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Clean signal rows from Parquet sample files arriving in ``source_dir``.

    Output ``<root>/table`` has the layout of the batch ``signal_ingest``
    table (partitioned by study and respondent, quarantined rows marked by
    ``reason``) and, once every file is consumed, holds the same rows.  Every
    touched respondent has at least one row, clean or quarantined, so its
    partition is always rewritten and never keeps rows from an earlier batch.
    """
    src = (
        spark.readStream.schema(TABLES["samples"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    )

    def recompute(landed: DataFrame) -> DataFrame:
        # The clocks of all other sensors would be counted in every batch.
        return signals.ingest_rows(landed, signals.of_sensors(clock_corrections, signals.sensor_ids(landed)))

    return run_incremental(
        src, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", ["study_id", "respondent_id"],
        ["study_id", "respondent_id"], landed_schema(spark, TABLES["samples"]), recompute,
        cluster_cols=["sensor_id", "row_no"], spread=["sensor_id", row_chunk()],
    )


def marker_intervals_stream(
    spark: SparkSession,
    source_dir: str,
    sensors: DataFrame,
    respondents: DataFrame,
    studies: DataFrame,
    root: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Stimulus intervals from slide-event marker files arriving in any order and batches.

    A start whose end arrives later is rewritten when its sensor is recomputed.  ``<root>/table`` ends equal to
    the batch ``stimulus_intervals`` result.
    """
    src = spark.readStream.schema(TABLES["markers"]).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)

    def recompute(landed: DataFrame) -> DataFrame:
        return intervals.stimulus_intervals(landed, sensors, respondents, studies)

    return run_incremental(
        src, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", ["sensor_id"], ["study_id", "respondent_id"],
        landed_schema(spark, TABLES["markers"]), recompute, cluster_cols=["marker_row_no"],
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_stored(spark, path, schema)

