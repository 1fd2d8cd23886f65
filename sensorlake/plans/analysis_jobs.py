"""Analyses across sensors, AOIs and respondent groups: one common clock, gaze scored anew, and group comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.geometry import inside_outline, outline_edges
from sensorlake.functions.statistics import student_p
from sensorlake.operators import catalog, joins
from sensorlake.plans import response_jobs, signal_jobs
from sensorlake.plans.response_jobs import RESPONDENT
from sensorlake.schemas import CHANNELS
from sensorlake.session import fresh_dir
from sensorlake.sinks.tables import row_chunk, write_partitioned
from sensorlake.sources.tables import read_stored, study_tables

# ------------------------------------------------------------------ comparing respondent groups


def group_response_test(spark: SparkSession, base: str, baseline_ms: float = 500.0) -> DataFrame:
    """Whether respondent groups reacted differently to a stimulus: Welch's t-test for each channel and pair of groups.

    A respondent's response is the mean change from the baseline over all
    showings, so every respondent weighs the same.  Groups with fewer than two
    responses are left out.  The p-values aren't corrected for their number.
    """
    t = study_tables(spark, base)
    where = ["study_id", "stimulus_id", "channel"]
    changes = response_jobs.stimulus_baseline_response(spark, t, baseline_ms).filter("change is not null")
    responses = changes.groupBy(*where, "respondent_id").agg(F.avg("change").alias("response"))
    people = catalog.respondents(t.respondents).select(*RESPONDENT, "group").filter("group is not null")
    differ = F.min("response") < F.max("response")
    groups = joins.materialize(joins.join_small(responses, people, RESPONDENT).groupBy(*where, "group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("response").alias("mean"),
        # The squared standard error of the mean.
        F.when(differ, F.var_samp("response") / F.count(F.lit(1))).otherwise(0.0).alias("error")).filter("n >= 2"))

    def side(name: str) -> DataFrame:
        return groups.select(*where, *[F.col(c).alias(f"{c}_{name}") for c in ("group", "n", "mean", "error")])

    error = F.col("error_a") + F.col("error_b")
    freedom = error * error / (F.col("error_a") ** 2 / (F.col("n_a") - 1) + F.col("error_b") ** 2 / (F.col("n_b") - 1))
    tested = side("a").join(side("b"), where).filter("group_a < group_b").select(
        *where, "group_a", "group_b", "n_a", "n_b", "mean_a", "mean_b", (F.col("mean_b") - F.col("mean_a")).alias("difference"),
        F.when(error > 0, (F.col("mean_b") - F.col("mean_a")) / F.sqrt(error)).alias("t_value"),
        F.when(error > 0, freedom).alias("df"))
    return tested.withColumn("p_value", student_p("t_value", "df"))


# ------------------------------------------------------------------ gaze on AOIs that were drawn anew


def aoi_outlines(aoi_definitions: DataFrame) -> DataFrame:
    """``(study_id, stimulus_id, aoi_id, edges, shown_from, shown_until)``: each outline of an AOI and when it holds.

    Times count from the stimulus onset.  A static AOI keeps its first
    keyframe; another one has each keyframe until the next, and the later one
    of two at the same time.  Keyframes that enclose nothing are left out.
    """
    static = F.coalesce(F.col("aoi_type") == "Static", F.lit(False))
    frames = aoi_definitions.select("study_id", "stimulus_id", "aoi_id", static.alias("static"),
                                    F.posexplode("timeline").alias("position", "frame"))
    frames = frames.select("*", F.when(F.col("static"), float("-inf")).otherwise(F.col("frame.ts")).alias("shown_from"),
                           outline_edges("frame.points").alias("edges"))
    used = frames.filter((F.col("static") & (F.col("position") == 0)) | (~F.col("static") & ~F.isnan("shown_from")))
    until = F.lead("shown_from").over(Window.partitionBy("aoi_id").orderBy("shown_from", "position"))
    # Of keyframes at the same time all but the last hold for no time.
    return used.withColumn("shown_until", F.coalesce(until, F.lit(float("inf")))).filter("edges is not null").select(
        "study_id", "stimulus_id", "aoi_id", "edges", "shown_from", "shown_until")


def aoi_gaze_rescore(spark: SparkSession, base: str) -> DataFrame:
    """How much each respondent looked at each AOI, and when first, worked out from raw gaze and today's outlines.

    The samples are never shuffled by respondent or AOI: stimulus spans and
    outlines are joined to them, and hits are counted before the exchange.
    """
    t = study_tables(spark, base)
    outlines = joins.small_side(aoi_outlines(t.aoi_definitions))
    wanted = outlines.select("study_id", F.col("stimulus_id").alias("interval_id")).distinct()
    showings = signal_jobs.closed_stimulus_intervals(t).join(wanted, ["study_id", "interval_id"], "left_semi")
    spans = response_jobs.on_screen(showings, per=["interval_id"]).select(*RESPONDENT, "from_ms", "to_ms", "stimulus_id", "onset_ms")
    gaze = signal_jobs.clean(t).filter("gaze_x is not null and gaze_y is not null").select(*RESPONDENT, "ts_ms", "gaze_x", "gaze_y")
    seen = response_jobs.place_on_screen(gaze, spans, how="inner").withColumn("at_ms", F.col("ts_ms") - F.col("onset_ms"))
    placed = seen.join(outlines, ["study_id", "stimulus_id"]).filter("at_ms >= shown_from and at_ms < shown_until").select(
        *RESPONDENT, "aoi_id", "at_ms", inside_outline("gaze_x", "gaze_y", "edges").alias("hit"))
    return placed.groupBy(*RESPONDENT, "aoi_id").agg(
        F.count(F.lit(1)).alias("n_gaze"), F.count_if("hit").alias("n_hits"),
        (F.count_if("hit") / F.count(F.lit(1))).alias("hit_share"), F.min(F.when(F.col("hit"), F.col("at_ms"))).alias("first_hit_ms"))


# ------------------------------------------------------------------ all sensors on one clock

# Steps of one respondent that a task carries values over; a longer recording is spread over several tasks.
CHUNK_STEPS = 1 << 14

ALIGNED_SCHEMA = "study_id string, respondent_id string, step bigint, t_ms double, stimulus_id string, " + ", ".join(
    f"{c} double" for c in CHANNELS)


def first_step(ts: str, step_ms: float) -> Column:
    """The first time step at or after ``ts``, exact where the division rounds."""
    width, near = F.lit(float(step_ms)), F.ceil(F.col(ts) / F.lit(float(step_ms)))
    return F.when(near * width < F.col(ts), near + 1).when((near - 1) * width >= F.col(ts), near - 1).otherwise(near)


def aligned(signal: DataFrame, step_ms: float = 100.0, max_age_ms: float = 1000.0) -> DataFrame:
    """``(study_id, respondent_id, step, t_ms, <channels>)``: every channel's latest value at each time step.

    A value is used until it is ``max_age_ms`` old.  Per respondent and channel
    only the sensor with the most values counts, then the smallest id.  The
    samples are reduced to the last value of each sensor and step in one pass;
    everything after works on those.
    """
    def last_value(c: str) -> Column:
        return F.max(F.when(F.col(c).isNotNull(), F.struct("ts_ms", "row_no", F.col(c).alias("value")))).alias(c)

    cells = joins.materialize(signal.withColumn("step", first_step("ts_ms", step_ms)).groupBy(*RESPONDENT, "sensor_id", "step").agg(
        *[last_value(c) for c in CHANNELS], *[F.count(c).alias(f"n_{c}") for c in CHANNELS]))
    totals = cells.groupBy(*RESPONDENT, "sensor_id").agg(*[F.sum(f"n_{c}").alias(f"n_{c}") for c in CHANNELS])
    chosen = totals.groupBy(*RESPONDENT).agg(*[
        F.min(F.when(F.col(f"n_{c}") > 0, F.struct(-F.col(f"n_{c}"), "sensor_id")))["sensor_id"].alias(f"from_{c}") for c in CHANNELS])
    rows = joins.join_small(cells, chosen, RESPONDENT).groupBy(*RESPONDENT, "step").agg(
        *[F.max(F.when(F.col("sensor_id") == F.col(f"from_{c}"), F.col(c))).alias(c) for c in CHANNELS])

    # A chunk also gets the steps before it whose values can reach into it.
    reach = math.ceil(max_age_ms / step_ms)
    size = max(CHUNK_STEPS, reach)
    chunks = F.array_distinct(F.array(F.floor(F.col("step") / size), F.floor((F.col("step") + reach) / size)))
    order = Window.partitionBy(*RESPONDENT, "chunk").orderBy("step")
    carried = rows.withColumn("chunk", F.explode(chunks)).select(
        *RESPONDENT, "chunk", "step", F.lead("step").over(order).alias("next"),
        *[F.last(c, ignorenulls=True).over(order).alias(c) for c in CHANNELS])
    begin = F.greatest("step", F.col("chunk") * size)
    end = F.least(F.col("step") + reach, F.col("next") - 1, (F.col("chunk") + 1) * size - 1)
    steps = carried.filter(begin <= end).withColumn("step", F.explode(F.sequence(begin, end))).withColumn(
        "t_ms", F.col("step") * F.lit(float(step_ms)))
    fresh = [F.when(F.col(c)["ts_ms"] > F.col("t_ms") - F.lit(float(max_age_ms)), F.col(c)["value"]).alias(c) for c in CHANNELS]
    return steps.select(*RESPONDENT, "step", "t_ms", *fresh).filter(F.coalesce(*CHANNELS).isNotNull())


def signal_align_build(spark: SparkSession, base: str, step_ms: float = 100.0, max_age_ms: float = 1000.0,
                       out: str | None = None) -> DataFrame:
    """Write all of a respondent's sensors as one table with a row per time step and the stimulus on screen."""
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "aligned_signals")
    spans = response_jobs.on_screen(signal_jobs.closed_stimulus_intervals(t))
    rows = response_jobs.place_on_screen(aligned(signal_jobs.clean(t), step_ms, max_age_ms), spans, "t_ms")
    columns = [c.split()[0] for c in ALIGNED_SCHEMA.split(", ")]
    write_partitioned(rows.select(*columns), out, RESPONDENT, cluster_cols=["step"], spread=[row_chunk("step")])
    return read_stored(spark, out, ALIGNED_SCHEMA).select(*columns)
