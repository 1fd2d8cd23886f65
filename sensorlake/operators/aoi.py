"""AOI state logs: flattening, activation intervals, gaze and mouse transitions.

A state log is one ``aoi_states`` row whose ``aoi_in_outs`` array holds the
change rows of one AOI for one respondent.  De-duplicating logs shuffles once
on ``result_id``; every window below is partitioned by ``result_id`` too, so
they reuse that partitioning and no log is larger than one input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators import catalog

LOG_KEYS = ["result_id", "respondent_id", "aoi_id"]
STATE_COLUMNS = [*LOG_KEYS, "row_no", "ts_ms", "active", "gaze_in", "mouse_in", "mouse_down"]


def flatten_states(aoi_states: DataFrame) -> DataFrame:
    """One row per state of each distinct log, on the recording clock (``timestamp + start_media_offset``)."""
    logs = catalog.distinct_logs(aoi_states)
    e = logs.select(*LOG_KEYS, "stimulus_id", "start_media_offset", F.explode("aoi_in_outs").alias("s"))
    return e.filter(F.col("s").isNotNull()).select(
        *LOG_KEYS,
        "stimulus_id",
        F.col("s.row_number").alias("row_no"),
        (F.col("s.timestamp") + F.col("start_media_offset")).alias("ts_ms"),
        F.col("s.active_aoi").alias("active"),
        F.col("s.gaze_in_aoi").alias("gaze_in"),
        F.col("s.mouse_in_aoi").alias("mouse_in"),
        F.col("s.mouse_down").alias("mouse_down"),
    )


def trim_inactive(states: DataFrame) -> DataFrame:
    """Drop each log's states before its first active one; never-active logs keep nothing."""
    w = Window.partitionBy("result_id")
    first = F.min(F.when(F.col("active"), F.col("row_no"))).over(w)
    return states.withColumn("__first", first).filter(F.col("row_no") >= F.col("__first")).drop("__first")


def _changes(states: DataFrame, flag: str) -> DataFrame:
    """States whose ``flag`` differs from the previous state's (null is a value of its own), and the first."""
    w = Window.partitionBy("result_id").orderBy("row_no")
    prev = F.lag(F.col(flag)).over(w)
    is_first = F.row_number().over(w) == 1
    return states.withColumn("__keep", is_first | ~F.col(flag).eqNullSafe(prev)).filter("__keep").drop("__keep")


def gaze_transitions(trimmed: DataFrame) -> DataFrame:
    """Points where gaze entered or left the AOI."""
    return _changes(trimmed, "gaze_in").select(*LOG_KEYS, "row_no", "ts_ms", "gaze_in")


def mouse_events(trimmed: DataFrame) -> DataFrame:
    """Mouse transitions and every click, in time order (``seq``); a click on a transition gives two rows."""
    cols = [*LOG_KEYS, "row_no", "ts_ms", "mouse_in", "mouse_down"]
    transitions = _changes(trimmed, "mouse_in").select(*cols, F.lit("transition").alias("kind"))
    clicks = trimmed.filter(F.col("mouse_down")).select(*cols, F.lit("click").alias("kind"))
    both = transitions.unionByName(clicks)
    w = Window.partitionBy("result_id").orderBy("ts_ms", "row_no", F.col("kind").desc())
    return both.withColumn("seq", F.row_number().over(w).cast("long")).select(
        *LOG_KEYS, "row_no", "kind", "seq", "ts_ms", "mouse_in", "mouse_down"
    )


def activation_runs(trimmed: DataFrame) -> DataFrame:
    """One row per run of active states: ``start_ms``, ``end_ms`` (first state of the next inactive run)."""
    w = Window.partitionBy("result_id").orderBy("row_no")
    act = F.coalesce(F.col("active"), F.lit(False))
    starts = (
        trimmed.withColumn("__act", act)
        .withColumn("__prev", F.lag("__act").over(w))
        .filter(F.col("__prev").isNull() | (F.col("__act") != F.col("__prev")))
    )
    return (
        starts.withColumn("end_ms", F.lead("ts_ms").over(w))
        .filter("__act")
        .select(*LOG_KEYS, "stimulus_id", "row_no", F.col("ts_ms").alias("start_ms"), "end_ms")
    )


def activity_intervals(aoi_states: DataFrame, aoi_definitions: DataFrame, studies: DataFrame,
                       respondents: DataFrame) -> DataFrame:
    """AOI activation intervals of every log in the interval shape, numbered ``seq`` per log.

    A log with no active state gives one row with null bounds and duration 0;
    a run that never closes has a null end and duration 0.
    """
    states = flatten_states(aoi_states)
    runs = activation_runs(trim_inactive(states))
    logs = catalog.distinct_logs(aoi_states).select(*LOG_KEYS, "stimulus_id")
    never = logs.join(runs.select("result_id"), "result_id", "left_anti").select(
        *LOG_KEYS, "stimulus_id", F.lit(None).cast("long").alias("row_no"),
        F.lit(None).cast("double").alias("start_ms"), F.lit(None).cast("double").alias("end_ms"),
    )
    allrows = runs.unionByName(never)
    w = Window.partitionBy("result_id").orderBy(F.col("row_no").asc_nulls_last())
    defs = aoi_definitions.select(
        "aoi_id", F.col("study_id").alias("__aoi_study"), F.col("name").alias("__aoi_name"),
        F.col("stimulus_id").alias("__aoi_stimulus"),
    ).dropDuplicates(["aoi_id"])
    resp = respondents.select("respondent_id", F.col("study_id").alias("__resp_study"))
    names = catalog.study_stimuli(studies).select(
        F.col("study_id").alias("__ns"), F.col("stimulus_id").alias("__nid"), F.col("name").alias("parent_name")
    ).dropDuplicates(["__ns", "__nid"])
    out = (
        allrows.join(defs, "aoi_id", "left")
        .join(resp, "respondent_id", "left")
        .withColumn("study_id", F.coalesce("__aoi_study", "__resp_study"))
        .withColumn("parent_id", F.coalesce("__aoi_stimulus", "stimulus_id"))
    )
    out = out.join(names, (out["study_id"] == names["__ns"]) & (out["parent_id"] == names["__nid"]), "left")
    dur = F.when(F.col("end_ms").isNotNull(), F.col("end_ms") - F.col("start_ms")).otherwise(F.lit(0.0))
    return out.select(
        "result_id", "study_id", "respondent_id", "aoi_id",
        F.row_number().over(w).cast("long").alias("seq"),
        F.lit("AOI").alias("type"), F.col("__aoi_name").alias("name"), "start_ms", "end_ms",
        dur.alias("duration_ms"), "parent_id", "parent_name", F.lit(None).cast("string").alias("text"),
    )


def active_time(activity: DataFrame) -> DataFrame:
    """Per log: number of activation runs, total active time and first activation."""
    return activity.groupBy("result_id").agg(
        F.min("study_id").alias("study_id"), F.min("respondent_id").alias("respondent_id"),
        F.min("aoi_id").alias("aoi_id"), F.count("start_ms").alias("n_runs"),
        F.sum("duration_ms").alias("active_ms"), F.min("start_ms").alias("first_active_ms"),
    )


def gaze_entries(aoi_states: DataFrame) -> DataFrame:
    """Per log: gaze entries, first gaze time and clicks; never-active logs give 0, null and 0."""
    trimmed = trim_inactive(flatten_states(aoi_states))
    g = gaze_transitions(trimmed).filter(F.col("gaze_in")).groupBy("result_id").agg(
        F.count(F.lit(1)).alias("gaze_entries"), F.min("ts_ms").alias("first_gaze_ms")
    )
    c = mouse_events(trimmed).filter(F.col("kind") == "click").groupBy("result_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    logs = catalog.distinct_logs(aoi_states).select("result_id", "respondent_id", "aoi_id")
    return logs.join(g, "result_id", "left").join(c, "result_id", "left").select(
        "result_id", "respondent_id", "aoi_id",
        F.coalesce("gaze_entries", F.lit(0)).cast("long").alias("gaze_entries"),
        "first_gaze_ms",
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"),
    )
