"""AOI jobs over a folder of study tables: state logs, activation, transitions and stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.values import clean_missing
from sensorlake.operators import aoi, catalog, ranges, signals
from sensorlake.schemas import AOI_METRICS
from sensorlake.session import fresh_dir
from sensorlake.sinks.annotated_csv import read_lines, write_export
from sensorlake.sinks.aoi_metrics import metric_records, nest_descriptions, validate_aoi_metrics
from sensorlake.sources.tables import StudyTables

FLAT_COLUMNS = aoi.STATE_COLUMNS


def aoi_state_flatten(spark: SparkSession, base: str) -> DataFrame:
    return aoi.flatten_states(StudyTables(spark, base).aoi_states).select(*FLAT_COLUMNS)


def aoi_trim_inactive(spark: SparkSession, base: str) -> DataFrame:
    return aoi.trim_inactive(aoi.flatten_states(StudyTables(spark, base).aoi_states)).select(*FLAT_COLUMNS)


def aoi_gaze_transitions(spark: SparkSession, base: str) -> DataFrame:
    return aoi.gaze_transitions(aoi.trim_inactive(aoi.flatten_states(StudyTables(spark, base).aoi_states)))


def aoi_mouse_events(spark: SparkSession, base: str) -> DataFrame:
    return aoi.mouse_events(aoi.trim_inactive(aoi.flatten_states(StudyTables(spark, base).aoi_states)))


def activity(t: StudyTables) -> DataFrame:
    return aoi.activity_intervals(t.aoi_states, t.aoi_definitions, t.studies, t.respondents)


def aoi_activity_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write AOI activation intervals, gaze transitions and mouse events; return the written intervals."""
    t = StudyTables(spark, base)
    out = out or fresh_dir(spark, "aoi_activity")
    trimmed = aoi.trim_inactive(aoi.flatten_states(t.aoi_states))
    built = activity(t)
    built.write.mode("overwrite").parquet(f"{out}/intervals")
    aoi.gaze_transitions(trimmed).write.mode("overwrite").parquet(f"{out}/gaze_transitions")
    aoi.mouse_events(trimmed).write.mode("overwrite").parquet(f"{out}/mouse_events")
    return spark.read.schema(built.schema).parquet(f"{out}/intervals")


def aoi_active_time(spark: SparkSession, base: str) -> DataFrame:
    return aoi.active_time(activity(StudyTables(spark, base))).select(
        "result_id", "study_id", "respondent_id", "aoi_id", "n_runs", "active_ms", "first_active_ms"
    )


def aoi_gaze_entries(spark: SparkSession, base: str) -> DataFrame:
    return aoi.gaze_entries(StudyTables(spark, base).aoi_states)


def segment_aoi_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per segment and AOI: members holding logs for it, members activating it, and their mean active time."""
    t = StudyTables(spark, base)
    per_log = aoi.active_time(activity(t))
    per_member = per_log.groupBy("respondent_id", "aoi_id").agg(
        F.sum("active_ms").alias("active_ms"), F.max("n_runs").alias("max_runs")
    )
    members = catalog.segment_members(t.studies, t.respondents).filter(F.col("respondent_id").isNotNull()).select(
        "study_id", "segment_id", "respondent_id"
    )
    return members.join(per_member, "respondent_id", "inner").groupBy("study_id", "segment_id", "aoi_id").agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.count(F.when(F.col("max_runs") > 0, 1)).alias("n_active"),
        F.avg("active_ms").alias("mean_active_ms"),
    )


def aoi_rebase_signals(spark: SparkSession, base: str) -> DataFrame:
    """Signal rows on the clock of each AOI's concatenated activation intervals, per respondent."""
    t = StudyTables(spark, base)
    frags = activity(t).filter(F.col("start_ms").isNotNull() & F.col("end_ms").isNotNull()).select(
        "respondent_id", "aoi_id", "start_ms", "end_ms", "duration_ms"
    )
    sig = signals.clean_signals(t.samples, t.clock_corrections).select("respondent_id", "sensor_id", "row_no", "ts_ms")
    return ranges.rebase(sig, frags, ["respondent_id"], ["aoi_id"]).select(
        "respondent_id", "aoi_id", "sensor_id", "row_no", "ts_ms", "rebased_ms"
    )


def aoi_respondent_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Stored metrics of each state log that has them, copied unchanged."""
    t = StudyTables(spark, base)
    logs = catalog.distinct_logs(t.aoi_states).select("result_id", "aoi_id", "respondent_id", "stimulus_id")
    return logs.join(t.aoi_metrics.select("result_id", *AOI_METRICS), "result_id", "inner")


def aoi_metrics_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Validate stored metrics, write JSON records and the rejected groups; return the published rows."""
    t = StudyTables(spark, base)
    out = out or fresh_dir(spark, "aoi_metrics")
    published, rejected = validate_aoi_metrics(t.aoi_metrics, t.aoi_definitions)
    metric_records(published).select("study_id", "record").write.mode("overwrite").partitionBy("study_id").text(
        f"{out}/records"
    )
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return published.select("aoi_id", "respondent_id", "study_id", *AOI_METRICS)


def segment_aoi_metrics_publish(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Publish AOI metrics per segment: each metric's mean over the members that have it, every member weighing the same.

    Takes the metrics that ``aoi_metrics_publish`` accepts; one JSON record per segment and AOI is written.
    """
    t = StudyTables(spark, base)
    out = out or fresh_dir(spark, "segment_aoi_metrics")
    published, _ = validate_aoi_metrics(t.aoi_metrics, t.aoi_definitions)
    members = catalog.segment_members(t.studies, t.respondents).select("study_id", "segment_id", "respondent_id")
    rows = published.join(members, ["study_id", "respondent_id"]).groupBy("study_id", "segment_id", "aoi_id").agg(
        F.count(F.lit(1)).alias("n_respondents"), *[F.avg(m).alias(m) for m in AOI_METRICS],
        F.min("updated_date").alias("updated_date"))
    rows.write.mode("overwrite").parquet(f"{out}/table")
    stored = spark.read.schema(rows.schema).parquet(f"{out}/table")
    metric_records(stored, holder="segment_id").select("study_id", "record").write.mode("overwrite").partitionBy(
        "study_id").text(f"{out}/records")
    return stored


def export_table(t: StudyTables) -> DataFrame:
    """Per-respondent AOI metrics report rows, sentinels and NaN blanked."""
    m = t.aoi_metrics.dropDuplicates()
    resp = t.respondents.select("respondent_id", "study_id", F.col("label").alias("respondent_label"))
    names = t.aoi_definitions.select("aoi_id", F.col("name").alias("aoi_name")).dropDuplicates(["aoi_id"])
    return m.join(resp, "respondent_id", "inner").join(names, "aoi_id", "left").select(
        "study_id", "result_id", "respondent_label", "aoi_name", *[clean_missing(c).alias(c) for c in AOI_METRICS]
    )


def _study_names(t: StudyTables) -> DataFrame:
    return t.studies.select("study_id", "study_name")


def export_aoi_metrics(spark: SparkSession, base: str, out: str | None = None, locale: str = "en") -> DataFrame:
    """Write the AOI metrics report (one export file per study) and return its rows."""
    t = StudyTables(spark, base)
    out = out or fresh_dir(spark, "export")
    rows = export_table(t)
    data_cols = ["result_id", "respondent_label", "aoi_name", *AOI_METRICS]
    write_export(rows, _study_names(t), out, data_cols, "result_id", locale=locale)
    return rows.join(_study_names(t), "study_id", "left").select("study_name", *data_cols)


def export_csv_da(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the AOI metrics export in the ``da`` locale and return the written lines."""
    out = out or fresh_dir(spark, "export_da")
    export_aoi_metrics(spark, base, out, locale="da")
    return read_lines(spark, out, "study_id string")


def metric_descriptions(t: StudyTables) -> DataFrame:
    """One description row per stored AOI metric: its group, unit, and how often and how large it is."""
    stack = ", ".join(f"{i}, '{c}', {c}" for i, c in enumerate(AOI_METRICS))
    long = t.aoi_metrics.select(F.expr(f"stack({len(AOI_METRICS)}, {stack}) as (position, metric, value)"))
    stats = long.groupBy("position", "metric").agg(
        F.count(clean_missing("value")).alias("n_values"), F.avg(clean_missing("value")).alias("mean")
    )
    family = F.split("metric", "_")[0]
    unit = F.when(F.col("metric").endswith("_ms"), F.lit("ms")).when(F.col("metric").endswith("_px"), F.lit("px")) \
        .otherwise(F.lit(""))
    return stats.select(
        family.alias("Group"), F.concat(F.lit("Metrics on "), family).alias("Group description"),
        "position", F.col("metric").alias("Name"), unit.alias("Units"), "n_values", "mean",
    )


def aoi_metadata_groups(spark: SparkSession, base: str) -> DataFrame:
    """Nest the stored metrics' descriptions under their group, as JSON, in metric order."""
    return nest_descriptions(metric_descriptions(StudyTables(spark, base)), "position")


def aoi_dwell_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per stimulus and AOI: mean stored dwell time and time to first fixation across respondents.

    NaN and the missing-value sentinel are left out.  Each respondent counts
    once: a respondent's stored rows for an AOI are averaged first, then the
    respondents' values are averaged, so a respondent with repeated results
    does not outweigh the others.  ``n_dwell`` and ``n_ttff`` count the
    respondents that have a usable value; AOIs without a definition are left
    out, since they have no stimulus.  Both steps are partially aggregated
    before their shuffles, so one AOI seen by most respondents costs no more
    than any other.
    """
    t = StudyTables(spark, base)
    per = t.aoi_metrics.groupBy("aoi_id", "respondent_id").agg(
        F.avg(clean_missing("dwell_time_ms")).alias("__dwell"), F.avg(clean_missing("ttff_ms")).alias("__ttff")
    )
    stats = per.groupBy("aoi_id").agg(
        F.count(F.lit(1)).alias("n_respondents"),
        F.count("__dwell").alias("n_dwell"), F.avg("__dwell").alias("mean_dwell_time_ms"),
        F.count("__ttff").alias("n_ttff"), F.avg("__ttff").alias("mean_ttff_ms"),
    )
    defs = t.aoi_definitions.select("aoi_id", "study_id", "stimulus_id", F.col("name").alias("aoi_name"))
    return stats.join(defs, "aoi_id", "inner").select(
        "study_id", "stimulus_id", "aoi_id", "aoi_name", "n_respondents", "n_dwell", "mean_dwell_time_ms",
        "n_ttff", "mean_ttff_ms",
    )
