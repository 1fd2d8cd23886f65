"""Signal jobs over a folder of study tables.

Every job takes the folder of the raw tables and cleans their samples itself.
To clean them once for many jobs, write the table with ``signal_ingest`` and
pass ``StudyTables(spark, folder, signals="<out>/table")`` instead of the folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import is_number
from sensorlake.operators import catalog, intervals, joins, ordered, quantiles, ranges, signals
from sensorlake.schemas import CHANNELS, SIGNAL_COLUMNS, TABLES
from sensorlake.session import fresh_dir
from sensorlake.sinks.annotated_csv import write_annotated_csv
from sensorlake.sinks.tables import row_chunk, write_derived, write_partitioned
from sensorlake.sources.annotated_csv import list_targets, read_annotated_csv
from sensorlake.sources.tables import StudyTables, read_stored, study_tables

SIGNAL_SCHEMA = "sensor_id string, row_no bigint, study_id string, respondent_id string, ts_ms double, " \
    "source_ts_ms double, " + ", ".join(f"{c} double" for c in CHANNELS) + ", arrived_at timestamp_ntz"
SIGNAL_TABLE_SCHEMA = SIGNAL_SCHEMA + ", reason string"
DERIVED_SCHEMA = "study_id string, respondent_id string, sensor_id string, row_no bigint, ts_ms double, " \
    "temp_f double, temp_c double, flow string"


def clean(t: StudyTables) -> DataFrame:
    """Clean signal rows: from the stored table where ``t`` names one, else from the raw samples."""
    if t.signals:
        return read_signal_table(t.spark, t.signals)
    return signals.clean_signals(t.samples, t.clock_corrections)


def stimulus_intervals_of(t: StudyTables) -> DataFrame:
    return intervals.stimulus_intervals(t.markers, t.sensors, t.respondents, t.studies)


def closed_stimulus_intervals(t: StudyTables) -> DataFrame:
    return stimulus_intervals_of(t).filter(F.col("end_ms").isNotNull())


def respondent_intervals(t: StudyTables, kinds: Sequence[str]) -> DataFrame:
    return intervals.respondent_intervals(
        t.markers, t.sensors, t.respondents, t.studies, t.scene_fragments, t.annotations, kinds
    )


# ------------------------------------------------------------------ ingest and projection


def signal_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the signal table, partitioned by study and respondent, and return its clean rows.

    The table at ``<out>/table`` holds every distinct row with a ``reason``
    column: null for clean rows, else why the row is quarantined (``nan_ts``,
    ``negative_ts``, or one ``clock_length_mismatch`` row per rejected
    sensor).  Clean and quarantined rows are written by one job, so the
    samples are de-duplicated once; ``read_signal_table`` and
    ``read_quarantine`` give the two views.
    """
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "signals")
    rows = signals.ingest_rows(t.samples, t.clock_corrections)
    write_partitioned(rows, f"{out}/table", ["study_id", "respondent_id"], cluster_cols=["sensor_id", "row_no"],
                      spread=["sensor_id", row_chunk()])
    return read_signal_table(spark, f"{out}/table")


def read_signal_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean rows of a signal table written by ``signal_ingest`` or the ingest stream."""
    return signals.clean_rows(read_stored(spark, path, SIGNAL_TABLE_SCHEMA))


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a signal table written by ``signal_ingest`` or the ingest stream."""
    return signals.quarantined_rows(read_stored(spark, path, SIGNAL_TABLE_SCHEMA))


def signal_project(spark: SparkSession, base: str,
                   channels: Sequence[str] = ("pupil_left", "no_such_channel", "gaze_x")) -> DataFrame:
    return signals.project_channels(study_tables(spark, base).samples, channels)


# ------------------------------------------------------------------ cutting and rebasing

TRUNCATE_COLUMNS = ["sensor_id", "row_no", "study_id", "respondent_id", "ts_ms", "orig_row", *CHANNELS]


def truncate_keep(spark: SparkSession, base: str, kinds: Sequence[str] = ("Stimulus",)) -> DataFrame:
    t = study_tables(spark, base)
    return signals.truncate(clean(t), respondent_intervals(t, kinds), keep=True).select(*TRUNCATE_COLUMNS)


def truncate_drop(spark: SparkSession, base: str, kinds: Sequence[str] = ("Stimulus",)) -> DataFrame:
    t = study_tables(spark, base)
    return signals.truncate(clean(t), respondent_intervals(t, kinds), keep=False).select(*TRUNCATE_COLUMNS)


def truncate_gap_runs(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive surviving rows per sensor after cutting to stimulus intervals."""
    kept = truncate_keep(spark, base).select("sensor_id", "orig_row", "ts_ms")
    ranked = ordered.ordinal(kept, ["sensor_id"], "orig_row", "__k")
    runs = ranked.groupBy("sensor_id", (F.col("orig_row") - F.col("__k")).alias("__island")).agg(
        F.min("orig_row").alias("first_orig_row"), F.max("orig_row").alias("last_orig_row"),
        F.count(F.lit(1)).alias("n_rows"), F.min_by("ts_ms", "orig_row").alias("start_ts_ms"),
        F.max_by("ts_ms", "orig_row").alias("end_ts_ms"),
    )
    w = Window.partitionBy("sensor_id").orderBy("first_orig_row")
    return runs.select(
        "sensor_id", F.row_number().over(w).cast("long").alias("run_no"), "first_orig_row", "last_orig_row",
        "n_rows", "start_ts_ms", "end_ts_ms",
    )


def rebase_signals(spark: SparkSession, base: str,
                   kinds: Sequence[str] = intervals.KINDS) -> DataFrame:
    t = study_tables(spark, base)
    return signals.rebase_signals(clean(t), respondent_intervals(t, kinds)).select(
        "study_id", "respondent_id", "sensor_id", "row_no", "type", "interval_id", "ts_ms", "rebased_ms"
    )


def rebase_timestamps(spark: SparkSession, base: str, stimulus_id: str | None = None,
                      outside: str = "drop") -> DataFrame:
    """Marker times of each respondent rebased to one stimulus's fragments.

    Without ``stimulus_id``: the stimulus with most closed intervals (ties: smallest id).
    """
    t = study_tables(spark, base)
    frags = closed_stimulus_intervals(t)
    if stimulus_id is None:
        top = frags.groupBy("interval_id").count().orderBy(F.col("count").desc(), "interval_id").first()
        if top is None:
            raise LookupError("no stimulus intervals")
        stimulus_id = top.interval_id
    frags = frags.filter(F.col("interval_id") == F.lit(stimulus_id))
    slide = intervals.slide_event_sensors(t.sensors, t.respondents).select("sensor_id", "respondent_id")
    times = intervals.distinct_markers(t.markers).select("sensor_id", "row_no", "ts_ms").join(slide, "sensor_id")
    times = times.join(frags.select("respondent_id").distinct(), "respondent_id", "left_semi")
    out = ranges.rebase(times, frags.select("respondent_id", "start_ms", "end_ms", "duration_ms"),
                        ["respondent_id"], [], outside=outside)
    return out.select("respondent_id", "sensor_id", "row_no", "ts_ms", "rebased_ms")


# ------------------------------------------------------------------ rates and calibration


def sample_rate(spark: SparkSession, base: str) -> DataFrame:
    t = study_tables(spark, base)
    return signals.sample_rate(clean(t)).select(
        "sensor_id", "study_id", "respondent_id", "n_rows", "median_gap_ms", "rate_hz"
    )


def sample_rate_approx(spark: SparkSession, base: str) -> DataFrame:
    t = study_tables(spark, base)
    return signals.sample_rate(clean(t), approx=True).select("sensor_id", "n_rows", "median_gap_ms", "rate_hz")


def skin_temperature_calibrate(spark: SparkSession, base: str, gain: float = 1.0) -> DataFrame:
    return signals.calibrate_temperature(study_tables(spark, base).samples, gain)


def skin_temperature_rows(t: StudyTables, gain: float = 1.0, exact: bool = False) -> DataFrame:
    """Calibrated rows of each respondent's chosen skin sensor; only those sensors' samples are cleaned."""
    choice = joins.materialize(catalog.skin_sensor_choice(t.sensors, t.respondents))
    ids = signals.sensor_ids(choice)
    if t.signals:
        return signals.skin_temperature(clean(t), ids, gain, exact)
    samples = signals.of_sensors(t.samples, ids)
    clocks = signals.of_sensors(t.clock_corrections, ids)
    return signals.skin_temperature(signals.clean_signals(samples, clocks), ids, gain, exact)


def skin_temperature_flow(spark: SparkSession, base: str, gain: float = 1.0, exact: bool = False,
                          flow: str = "skin_temperature", out: str | None = None, version: str = "1.0") -> DataFrame:
    """Calibrate each respondent's chosen skin channel and store it as a derived sensor.

    The rows are stored partitioned by study, flow and respondent, replacing
    this flow's earlier rows for those respondents.  The annotated CSVs, per
    respondent, are written from the stored rows, which are returned.
    Respondents without rows are listed in ``<out>/rejected`` before anything is
    stored.
    """
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "derived")
    people = ["study_id", "respondent_id"]
    rows = joins.materialize(skin_temperature_rows(t, gain, exact))
    with_rows = joins.small_side(rows.select(*people).distinct())
    t.respondents.select(*people).join(with_rows, people, "left_anti").write.mode("overwrite").parquet(f"{out}/rejected")
    write_derived(rows, f"{out}/table", flow, cluster_cols=["sensor_id", "row_no"], spread=["sensor_id", row_chunk()])
    stored = read_stored(spark, f"{out}/table", DERIVED_SCHEMA).filter(F.col("flow") == flow).join(
        with_rows, people, "left_semi")
    write_annotated_csv(
        stored, f"{out}/csv", people, ["ts_ms", "temp_f", "temp_c"], ["row_no"],
        kind="signals", version=version, flow_name=flow, sample_name="Skin temperature", script=flow,
        parameters={"gain": gain, "celsius": "exact" if exact else "approx"},
        metadata={"Units": {"ts_ms": "ms", "temp_f": "F", "temp_c": "C"}},
        unique_order=True,
    )
    return stored.select(
        "study_id", "respondent_id", "sensor_id", "row_no", "ts_ms", "temp_f", "temp_c"
    )


def output_validation(spark: SparkSession, base: str) -> DataFrame:
    """Respondents whose skin-temperature result cannot be stored: ``no_rows`` or ``no_channel``."""
    t = study_tables(spark, base)
    per = skin_temperature_rows(t).groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("temp_c").alias("n_values")
    )
    return t.respondents.select("study_id", "respondent_id").join(per, "respondent_id", "left").select(
        "study_id", "respondent_id",
        F.when(F.col("n").isNull(), F.lit("no_rows")).when(F.col("n_values") == 0, F.lit("no_channel")).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def derived_signal_overwrite(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Four runs of the skin-temperature flow into one stored table, showing overwrite and append.

    Run 1: flow ``skin_temp``, gain 1, everyone.  Run 2: same flow, gain 2,
    overwrite, only the largest study's respondents.  Run 3: flow
    ``skin_temp_f``, gain 5, append, everyone, done twice.  Each of the four
    can be repeated in the same ``out`` after a stop.
    """
    from sensorlake.plans.catalog_jobs import largest_study

    t = study_tables(spark, base)
    path = f"{out or fresh_dir(spark, 'derived_runs')}/table"
    big = largest_study(t)
    runs = [
        (1, "skin_temp", 1.0, True, None),
        (2, "skin_temp", 2.0, True, big),
        (3, "skin_temp_f", 5.0, False, None),
        (3, "skin_temp_f", 5.0, False, None),
    ]
    for number, (run, flow, gain, overwrite, study) in enumerate(runs):
        rows = skin_temperature_rows(t, gain)
        if study is not None:
            rows = rows.filter(F.col("study_id") == F.lit(study))
        write_derived(rows.withColumn("run", F.lit(run)), path, flow, overwrite=overwrite, run_id=str(number),
                      cluster_cols=["sensor_id", "row_no"], spread=["sensor_id", row_chunk()])
    stored = read_stored(spark, path, DERIVED_SCHEMA + ", run int")
    return stored.select("flow", "run", "study_id", "respondent_id", "sensor_id", "row_no", "ts_ms", "temp_f", "temp_c")


# ------------------------------------------------------------------ per-stimulus summaries


def stimulus_skin_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Mean Celsius per respondent and stimulus, and how far into the stimulus the last sample fell."""
    t = study_tables(spark, base)
    temps = skin_temperature_rows(t)
    iv = closed_stimulus_intervals(t)
    rebased = signals.rebase_signals(temps, iv, group=["interval_id"])
    return rebased.groupBy("study_id", "respondent_id", F.col("interval_id").alias("stimulus_id")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("temp_c").alias("mean_temp_c"),
        F.max("rebased_ms").alias("last_rebased_ms"),
    )


def segment_stimulus_skin_temperature(spark: SparkSession, base: str) -> DataFrame:
    """Mean skin temperature per segment and stimulus, each respondent weighted equally."""
    t = study_tables(spark, base)
    per = stimulus_skin_temperature(spark, base)
    members = catalog.segment_members(t.studies, t.respondents).filter(F.col("respondent_id").isNotNull())
    return per.join(members.select("study_id", "segment_id", "respondent_id"), ["study_id", "respondent_id"]).groupBy(
        "study_id", "segment_id", "stimulus_id"
    ).agg(
        F.count(F.lit(1)).alias("n_respondents"), F.sum("n_samples").alias("n_samples"),
        F.avg("mean_temp_c").alias("mean_temp_c"),
    )


def stimulus_temperature_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of skin temperature per stimulus (mergeable sketches)."""
    t = study_tables(spark, base)
    temps = skin_temperature_rows(t).filter(F.col("temp_c").isNotNull())
    inside = signals.rebase_signals(temps, closed_stimulus_intervals(t), group=["interval_id"])
    q = F.percentile_approx("temp_c", [0.1, 0.5, 0.9], 10000)
    return inside.groupBy("study_id", F.col("interval_id").alias("stimulus_id")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("__q")
    ).select("study_id", "stimulus_id", "n_values", *[F.col("__q")[i].alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


def stimulus_reach_approx(spark: SparkSession, base: str) -> DataFrame:
    """Respondents with signal inside each stimulus's intervals.

    Counting distinct ``(stimulus, respondent)`` pairs after a partial
    aggregation is exact and stays small (pairs, not samples), so no sketch
    error is needed.
    """
    t = study_tables(spark, base)
    pairs = ranges.range_join(
        clean(t).select("study_id", "respondent_id", "ts_ms"),
        closed_stimulus_intervals(t).select("study_id", "respondent_id", F.col("interval_id").alias("stimulus_id"),
                                            "start_ms", "end_ms"),
        ["study_id", "respondent_id"],
    ).select("study_id", "stimulus_id", "respondent_id").distinct()
    return pairs.groupBy("study_id", "stimulus_id").agg(F.count(F.lit(1)).cast("double").alias("approx_respondents"))


def interval_means(signal: DataFrame, iv: DataFrame, id_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Per interval row (``id_col`` unique per respondent): rows inside and the mean of each value column."""
    joined = ranges.range_join(
        signal.select("study_id", "respondent_id", "ts_ms", *value_cols),
        iv.select("study_id", "respondent_id", F.col(id_col).alias("__iv"), "start_ms", "end_ms"),
        ["study_id", "respondent_id"],
    )
    return joined.groupBy("study_id", "respondent_id", F.col("__iv").alias(id_col)).agg(
        F.count(F.lit(1)).alias("n_samples"), *[F.avg(c).alias(f"mean_{c}") for c in value_cols]
    )


def stimulus_pupil_metrics(t: StudyTables) -> DataFrame:
    iv = closed_stimulus_intervals(t)
    means = interval_means(clean(t), iv, "marker_row_no", ["pupil_left", "pupil_right"])
    rows = iv.join(means, ["study_id", "respondent_id", "marker_row_no"], "left").select(
        "study_id", "respondent_id", F.col("interval_id").alias("stimulus_id"), F.col("start_ms").alias("ts_ms"),
        F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "mean_pupil_left", "mean_pupil_right",
    )
    w = Window.partitionBy("study_id", "respondent_id").orderBy("ts_ms", "stimulus_id")
    return rows.withColumn("seq", F.row_number().over(w).cast("long")).select(
        "study_id", "respondent_id", "seq", "stimulus_id", "ts_ms", "n_samples", "mean_pupil_left", "mean_pupil_right"
    )


def stimulus_pupil_metrics_write(spark: SparkSession, base: str, out: str | None = None,
                                 flow: str = "pupil_metrics", version: str = "1.0") -> DataFrame:
    """Per respondent and stimulus interval, mean pupil sizes stored as time-sorted metrics."""
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "metrics")
    rows = stimulus_pupil_metrics(t)
    write_derived(rows, f"{out}/table", flow, cluster_cols=["seq"])
    schema = ("study_id string, respondent_id string, seq bigint, stimulus_id string, ts_ms double, n_samples bigint, "
              "mean_pupil_left double, mean_pupil_right double, flow string")
    stored = read_stored(spark, f"{out}/table", schema).filter(F.col("flow") == flow)
    write_annotated_csv(
        stored, f"{out}/csv", ["study_id", "respondent_id"],
        ["stimulus_id", "ts_ms", "n_samples", "mean_pupil_left", "mean_pupil_right"], ["ts_ms", "stimulus_id"],
        kind="metrics", version=version, flow_name=flow, sample_name="Pupil metrics", script=flow,
    )
    return stored.select(
        "study_id", "respondent_id", "seq", "stimulus_id", "ts_ms", "n_samples", "mean_pupil_left", "mean_pupil_right"
    )


def stimulus_signal_bins(spark: SparkSession, base: str, bin_ms: float = 1000.0) -> DataFrame:
    """Mean pupil size across respondents in fixed bins from each stimulus's onset."""
    t = study_tables(spark, base)
    sig = clean(t)
    rebased = signals.rebase_signals(sig.select("study_id", "respondent_id", "sensor_id", "row_no", "ts_ms",
                                                "pupil_left"), respondent_intervals(t, ["Stimulus"]))
    return rebased.groupBy(
        "study_id", F.col("interval_id").alias("stimulus_id"),
        F.floor(F.col("rebased_ms") / F.lit(float(bin_ms))).cast("long").alias("bin"),
    ).agg(
        F.countDistinct("respondent_id").alias("n_respondents"), F.count("pupil_left").alias("n_values"),
        F.avg("pupil_left").alias("mean_pupil_left"),
    )


def scene_pupil_response(spark: SparkSession, base: str) -> DataFrame:
    """Mean pupil size per respondent and scene over the scene's fragments."""
    t = study_tables(spark, base)
    scenes = intervals.scene_intervals(t.scene_fragments, t.respondents, t.studies).filter(
        F.col("start_ms") < F.col("end_ms")
    )
    n_frag = scenes.groupBy("study_id", "respondent_id", F.col("interval_id").alias("scene_id")).agg(
        F.count(F.lit(1)).alias("n_fragments")
    )
    inside = signals.rebase_signals(
        clean(t).select("study_id", "respondent_id", "sensor_id", "row_no", "ts_ms", "pupil_left", "pupil_right"),
        scenes, group=["interval_id"],
    )
    stats = inside.groupBy("study_id", "respondent_id", F.col("interval_id").alias("scene_id")).agg(
        F.count("pupil_left").alias("n_values"), F.avg("pupil_left").alias("mean_pupil_left"),
        F.avg("pupil_right").alias("mean_pupil_right"),
    )
    return n_frag.join(stats, ["study_id", "respondent_id", "scene_id"], "left").select(
        "study_id", "respondent_id", "scene_id", "n_fragments",
        F.coalesce("n_values", F.lit(0)).alias("n_values"), "mean_pupil_left", "mean_pupil_right",
    )


def annotation_heart_rate(spark: SparkSession, base: str) -> DataFrame:
    """Mean heart rate during each kind (name) of annotation, per study."""
    t = study_tables(spark, base)
    ann = intervals.annotation_intervals(t.annotations, t.respondents, t.studies)
    n_iv = ann.groupBy("study_id", "name").agg(F.count(F.lit(1)).alias("n_intervals"))
    hr = clean(t).filter(F.col("heart_rate").isNotNull()).select(
        "study_id", "respondent_id", "sensor_id", "row_no", "ts_ms", "heart_rate"
    )
    inside = signals.rebase_signals(hr, ann.withColumnRenamed("name", "__name"), group=["__name"])
    stats = inside.groupBy("study_id", F.col("__name").alias("name")).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("heart_rate").alias("mean_heart_rate")
    )
    return n_iv.join(stats, ["study_id", "name"], "left").select(
        "study_id", "name", "n_intervals", F.coalesce("n_samples", F.lit(0)).alias("n_samples"), "mean_heart_rate"
    )


def annotation_stimulus_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of annotation and stimulus intervals of one respondent that meet, with the overlap length."""
    t = study_tables(spark, base)
    ann = intervals.annotation_fragments(t.annotations, t.respondents, t.studies).filter(
        F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()
    ).select(
        "study_id", "respondent_id", "annotation_id",
        F.col("name").alias("annotation_name"), F.col("start_ms").alias("a_start_ms"), F.col("end_ms").alias("a_end_ms"),
    )
    stim = closed_stimulus_intervals(t).select(
        F.col("study_id").alias("__s"), F.col("respondent_id").alias("__r"), F.col("interval_id").alias("stimulus_id"),
        F.col("start_ms").alias("s_start_ms"), F.col("end_ms").alias("s_end_ms"),
    )
    cond = (
        (F.col("study_id") == F.col("__s")) & (F.col("respondent_id") == F.col("__r"))
        & (F.col("a_start_ms") <= F.col("s_end_ms")) & (F.col("s_start_ms") <= F.col("a_end_ms"))
    )
    joined = ann.join(stim, cond, "inner")
    overlap = F.least("a_end_ms", "s_end_ms") - F.greatest("a_start_ms", "s_start_ms")
    return joined.select(
        "study_id", "respondent_id", "annotation_id", "annotation_name", "a_start_ms", "a_end_ms", "stimulus_id",
        "s_start_ms", "s_end_ms", overlap.alias("overlap_ms"),
    ).filter(F.col("overlap_ms") >= 0)


# ------------------------------------------------------------------ data-quality reports


def sensor_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor: raw, distinct, untimed, negative, corrected and clean row counts."""
    t = study_tables(spark, base)
    raw = t.samples.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_raw"))
    d = signals.distinct_samples(t.samples.select("sensor_id", "row_no", "ts_ms"))
    ts = F.col("ts_ms")
    dist = d.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(F.isnan(ts), 1)).alias("n_nan_ts"),
        F.count(F.when(ts < 0, 1)).alias("n_negative_ts"),
        F.min(F.when(is_number(ts), ts)).alias("first_ts_ms"),
        F.max(F.when(is_number(ts), ts)).alias("last_ts_ms"),
    )
    clocks = t.clock_corrections.dropDuplicates(signals.ROW_KEY).groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("__n_clock")
    )
    n_clean = clean(t).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n_clean"))
    z = F.lit(0).cast("long")
    return (
        t.sensors.select("sensor_id")
        .join(raw, "sensor_id", "left").join(dist, "sensor_id", "left").join(clocks, "sensor_id", "left")
        .join(n_clean, "sensor_id", "left")
        .select(
            "sensor_id",
            *[F.coalesce(c, z).alias(c) for c in ("n_raw", "n_distinct", "n_nan_ts", "n_negative_ts")],
            "first_ts_ms", "last_ts_ms",
            F.col("__n_clock").isNotNull().alias("has_clock"),
            (F.col("__n_clock").isNotNull() & (F.col("__n_clock") != F.coalesce("n_distinct", z))).alias(
                "clock_mismatch"),
            F.coalesce("n_clean", z).alias("n_clean"),
        )
    )


def late_sample_report(spark: SparkSession, base: str, threshold_s: float = 3600.0) -> DataFrame:
    """Per sensor, rows that landed more than ``threshold_s`` after they were recorded."""
    t = study_tables(spark, base)
    rows = signals.distinct_samples(t.samples.select("sensor_id", "row_no", "study_id", "respondent_id", "ts_ms",
                                                     "arrived_at")).filter(is_number("ts_ms"))
    # One row per sensor, broadcast after a count, so the samples are never shuffled by (possibly hot) sensor.
    starts = joins.small_side(t.sensors.select("sensor_id", "recording_start"))
    delay = (
        F.expr("timestampdiff(MICROSECOND, recording_start, arrived_at)") / F.lit(1e6) - F.col("ts_ms") / F.lit(1000.0)
    )
    d = rows.join(starts, "sensor_id", "left").withColumn("delay_s", delay)
    agg = d.groupBy("sensor_id").agg(
        F.min("study_id").alias("study_id"), F.min("respondent_id").alias("respondent_id"),
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("delay_s") > threshold_s, 1)).alias("n_late"),
        F.max("delay_s").alias("max_delay_s"),
    )
    return agg.filter(F.col("n_late") > 0)


def sample_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Per sensor, repeated ``(sensor_id, row_no)`` keys and repeats whose rows differ.

    Rows are grouped on every column (nulls equal, NaN equal), then per key.
    """
    t = study_tables(spark, base)
    cols = [f.name for f in TABLES["samples"].fields]
    variants = t.samples.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    keys = variants.groupBy("sensor_id", "row_no").agg(
        F.sum("__copies").alias("__rows"), F.count(F.lit(1)).alias("__variants")
    ).filter(F.col("__rows") > 1)
    return keys.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_repeated_keys"), F.sum(F.col("__rows") - 1).alias("n_extra_rows"),
        F.count(F.when(F.col("__variants") > 1, 1)).alias("n_conflicting_keys"),
    )


def respondent_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """One overview row per respondent."""
    t = study_tables(spark, base)
    iv = stimulus_intervals_of(t).groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("n_stimulus_intervals"), F.sum("duration_ms").alias("stimulus_ms")
    )
    ns = t.sensors.filter(F.col("respondent_id").isNotNull()).groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("n_sensors")
    )
    sig = clean(t).groupBy("respondent_id").agg(
        F.count(F.lit(1)).alias("n_signal_rows"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )
    slide = intervals.slide_event_sensors(t.sensors, t.respondents).select("respondent_id", "recording_start")
    z = F.lit(0).cast("long")
    return (
        t.respondents.select("study_id", "respondent_id")
        .join(iv, "respondent_id", "left").join(ns, "respondent_id", "left").join(sig, "respondent_id", "left")
        .join(slide, "respondent_id", "left")
        .select(
            "study_id", "respondent_id", F.coalesce("n_stimulus_intervals", z).alias("n_stimulus_intervals"),
            F.coalesce("stimulus_ms", F.lit(0.0)).alias("stimulus_ms"), F.coalesce("n_sensors", z).alias("n_sensors"),
            F.coalesce("n_signal_rows", z).alias("n_signal_rows"), "first_ts_ms", "last_ts_ms", "recording_start",
        )
    )


# ------------------------------------------------------------------ annotated CSV round trip


def write_sensor_csv(t: StudyTables, out: str, version: str = "1.0") -> None:
    """Write each sensor's distinct samples as one annotated CSV, ordered by ``row_no``."""
    rows = signals.distinct_samples(t.samples).withColumnRenamed("ts_ms", "Timestamp")
    write_annotated_csv(
        rows, out, ["sensor_id"], ["Timestamp", *CHANNELS], ["row_no"], kind="signals", version=version,
        flow_name="signal_export", sample_name="Signals", script="signal_export",
        metadata={"Units": {"Timestamp": "ms", "temp_raw": "V", "temp_filtered": "V", "heart_rate": "bpm"}},
        unique_order=True,
    )


def annotated_csv_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write one annotated CSV per sensor and read the files back (an exact round trip of the distinct rows)."""
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "signal_csv")
    write_sensor_csv(t, out)
    return read_annotated_csv(list_targets(spark, out, "sensor_id", "*.txt"))


# ------------------------------------------------------------------ coverage and segment quality


def respondent_stimulus_coverage(spark: SparkSession, base: str, max_gap_factor: float = 2.0) -> DataFrame:
    """Per respondent, closed stimulus interval and sensor: how much of the interval the clean samples cover.

    A gap between two successive rows of a sensor (by ``row_no``) counts as
    covered time when both rows lie inside the interval and the gap is
    between 0 and ``max_gap_factor`` times the sensor's exact median gap;
    longer gaps are dropouts.  ``coverage`` is the covered time over the
    interval's length (null for an empty interval).  Every sensor of the
    respondent with clean rows gets a row for every interval, with zeros
    where it recorded nothing.  Intervals whose bounds are not numbers in
    order are left out.

    The previous row comes from the bucketed lag (no per-sensor window),
    computed once and shared by the medians and the coverage; rows meet
    intervals through the range join, and the per-sensor medians are a table
    of one row per sensor, broadcast after a count.
    """
    t = study_tables(spark, base)
    rows = clean(t)
    gaps = signals.gap_rows(rows)
    rates = signals.sample_rate(rows, gaps=gaps)
    medians = joins.small_side(rates.select("sensor_id", "study_id", "respondent_id", "median_gap_ms"))
    iv = closed_stimulus_intervals(t).filter(is_number("start_ms") & is_number("end_ms") & (F.col("start_ms") <= F.col("end_ms")))
    iv = joins.materialize(iv.select(
        "study_id", "respondent_id", F.col("interval_id").alias("stimulus_id"), "marker_row_no", "start_ms", "end_ms",
    ))
    inside = ranges.range_join(
        gaps, iv.select(
            "study_id", "respondent_id", F.col("stimulus_id").alias("__stim"), F.col("marker_row_no").alias("__mrow"),
            F.col("start_ms").alias("__start"), F.col("end_ms").alias("__end"),
        ),
        ["study_id", "respondent_id"], start="__start", end="__end",
    ).join(medians.select("sensor_id", "median_gap_ms"), "sensor_id")
    gap, prev = F.col("gap_ms"), F.col("ts_ms") - F.col("gap_ms")
    counted = (
        prev.between(F.col("__start"), F.col("__end")) & (gap >= 0)
        & (gap <= F.lit(float(max_gap_factor)) * F.col("median_gap_ms"))
    )
    per = inside.groupBy(
        "study_id", "respondent_id", F.col("__stim").alias("stimulus_id"), F.col("__mrow").alias("marker_row_no"),
        "sensor_id",
    ).agg(
        F.count(F.lit(1)).alias("__n"), F.sum(F.when(counted, gap).otherwise(F.lit(0.0))).alias("__covered")
    )
    keys = ["study_id", "respondent_id", "stimulus_id", "marker_row_no", "sensor_id"]
    pairs = iv.join(medians.select("sensor_id", "study_id", "respondent_id"), ["study_id", "respondent_id"])
    length = F.col("end_ms") - F.col("start_ms")
    covered = F.coalesce("__covered", F.lit(0.0))
    return pairs.join(per, keys, "left").select(
        *keys, "start_ms", "end_ms", F.coalesce("__n", F.lit(0).cast("long")).alias("n_samples"),
        covered.alias("covered_ms"), F.when(length > 0, covered / length).alias("coverage"),
    )


def sensor_kind(sensors: DataFrame) -> DataFrame:
    """Recording sensors (not slide events, not derived results) with their kind: the device, else the name."""
    return sensors.filter((F.col("source_type") == "Sensor") & ~F.coalesce(F.col("device") == "R Analysis", F.lit(False))) \
        .select("sensor_id", F.coalesce("device", "name").alias("sensor_kind"))


def segment_signal_quality(spark: SparkSession, base: str, late_after_s: float = 3600.0) -> DataFrame:
    """Per segment and sensor kind: shares of clean and of late rows, and the median sample rate of members.

    Over the recording sensors of the segment's member respondents:
    ``clean_share`` is clean rows over distinct rows, ``late_share`` is rows
    that landed more than ``late_after_s`` after they were recorded over
    distinct rows, and ``median_rate_hz`` is the exact median of the member
    sensors' rates.  A respondent in several segments counts in each.

    Per-sensor figures are computed once over all samples (partial
    aggregation, the bucketed lag, the banded exact median); only the small
    per-sensor table meets the memberships.
    """
    t = study_tables(spark, base)
    distinct = signals.distinct_samples(
        t.samples.select("sensor_id", "row_no", "ts_ms", "arrived_at")
    ).join(joins.small_side(t.sensors.select("sensor_id", "recording_start")), "sensor_id", "left")
    delay = F.expr("timestampdiff(MICROSECOND, recording_start, arrived_at)") / F.lit(1e6) - F.col("ts_ms") / F.lit(1000.0)
    counts = distinct.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_number("ts_ms") & (delay > F.lit(float(late_after_s))), 1)).alias("n_late"),
    )
    rates = signals.sample_rate(clean(t)).select("sensor_id", F.col("n_rows").alias("n_clean"), "rate_hz")
    per_sensor = joins.materialize(
        sensor_kind(t.sensors).join(counts, "sensor_id", "inner").join(rates, "sensor_id", "left")
        .join(t.sensors.select("sensor_id", "respondent_id"), "sensor_id")
    )
    members = catalog.segment_members(t.studies, t.respondents).filter(F.col("respondent_id").isNotNull()) \
        .select("study_id", "segment_id", "respondent_id").distinct()
    rows = members.join(per_sensor, "respondent_id").withColumn(
        "__group", F.struct("study_id", "segment_id", "sensor_kind")
    )
    totals = rows.groupBy("__group").agg(
        F.countDistinct("respondent_id").alias("n_respondents"), F.count(F.lit(1)).alias("n_sensors"),
        F.sum("n_rows").alias("n_rows"), F.sum(F.coalesce("n_clean", F.lit(0))).alias("n_clean"),
        F.sum("n_late").alias("n_late"),
    )
    medians = quantiles.exact_median(rows, "__group", "rate_hz", "median_rate_hz").select("__group", "median_rate_hz")
    return totals.join(medians, "__group", "left").select(
        F.col("__group.study_id").alias("study_id"), F.col("__group.segment_id").alias("segment_id"),
        F.col("__group.sensor_kind").alias("sensor_kind"), "n_respondents", "n_sensors", "n_rows", "n_clean", "n_late",
        (F.col("n_clean") / F.col("n_rows")).alias("clean_share"), (F.col("n_late") / F.col("n_rows")).alias("late_share"),
        "median_rate_hz",
    )
