"""Removal of withdrawn respondents from every stored table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import joins, signals
from sensorlake.plans import signal_jobs
from sensorlake.session import fresh_dir
from sensorlake.sinks.tables import row_chunk, write_partitioned
from sensorlake.sources.tables import read_stored, read_table, study_tables

PERSONAL_TABLES = ["respondents", "sensors", "samples", "clock_corrections", "markers", "scene_fragments", "annotations",
                   "aoi_states", "aoi_metrics"]


def without(df: DataFrame, ids: Sequence[str], sensors: DataFrame) -> DataFrame:
    """``df`` without the rows, or the annotation fragments, of the respondents ``ids`` and their ``sensors``."""
    if "fragments" in df.columns:
        others = F.filter("fragments", lambda f: ~F.coalesce(f["respondent_id"].isin(*ids), F.lit(False)))
        return df.withColumn("fragments", others)
    if "respondent_id" in df.columns:
        df = df.filter(~F.coalesce(F.col("respondent_id").isin(*ids), F.lit(False)))
    return df.join(sensors, "sensor_id", "left_anti") if "sensor_id" in df.columns else df


def amount(df: DataFrame) -> DataFrame:
    """One row with ``n``: the rows of a table, or the fragments of all annotations."""
    return df.agg(F.coalesce(F.sum(F.size(F.coalesce("fragments", F.array()))), F.lit(0)).alias("n")
                  if "fragments" in df.columns else F.count(F.lit(1)).alias("n"))


def respondent_withdrawal(spark: SparkSession, base: str, respondent_ids: Sequence[str] | None = None,
                          out: str | None = None) -> DataFrame:
    """Write every table again without the data of some respondents; report what was removed and what stays.

    ``out`` becomes a folder of study tables with the signal table in
    ``signals``; without one in ``base`` it is made from the samples that stay.
    Nothing of the withdrawn is written anywhere.  Each written table is read
    again, quarantined rows included, and the job fails if one still names a
    withdrawn respondent or sensor.  Without ``respondent_ids``: the smallest id
    of each study.
    """
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "withdrawal")
    if respondent_ids is None:
        respondent_ids = [r.r for r in t.respondents.groupBy("study_id").agg(F.min("respondent_id").alias("r")).collect()]
    ids = list(respondent_ids)
    sensors = joins.small_side(t.sensors.filter(F.col("respondent_id").isin(*ids)).select("sensor_id").distinct())
    report = []

    def check(name: str, written: DataFrame) -> None:
        if amount(without(written, ids, sensors)).first().n != amount(written).first().n:
            raise RuntimeError(f"{name} still holds data of withdrawn respondents")

    def compare(name: str, before: DataFrame, after: DataFrame) -> None:
        left = amount(after).first().n
        report.append(amount(before).select(F.lit(name).alias("table_name"), (F.col("n") - left).alias("n_removed"),
                                            F.lit(left).cast("long").alias("n_left")))

    for name in PERSONAL_TABLES:
        before = getattr(t, name)
        without(before, ids, sensors).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        check(name, read_table(spark, out, name))
        compare(name, before, read_table(spark, out, name))
    rows = (read_stored(spark, t.signals, signal_jobs.SIGNAL_TABLE_SCHEMA) if t.signals
            else signals.ingest_rows(t.samples, t.clock_corrections))
    write_partitioned(without(rows, ids, sensors), f"{out}/signals", ["study_id", "respondent_id"],
                      cluster_cols=["sensor_id", "row_no"], spread=["sensor_id", row_chunk()])
    check("signals", read_stored(spark, f"{out}/signals", signal_jobs.SIGNAL_TABLE_SCHEMA))
    compare("signals", signals.clean_rows(rows), signal_jobs.read_signal_table(spark, f"{out}/signals"))
    return reduce(DataFrame.unionByName, report)
