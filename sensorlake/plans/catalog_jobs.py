"""Catalog jobs: each takes a session and the folder holding the study tables.

Jobs that need a single study, stimulus or respondent as a parameter take it
as a keyword; left out, it is chosen from the data by a small aggregate (the
study with most respondents, its most-seen stimulus, ...), so the job runs
over whatever tables it is given.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import catalog
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import StudyTables


def largest_study(t: StudyTables) -> str:
    """The study with most respondents (ties: smallest id)."""
    row = (
        t.respondents.groupBy("study_id").count()
        .orderBy(F.col("count").desc(), F.col("study_id")).select("study_id").first()
    )
    if row is None:
        raise LookupError("no respondents")
    return row.study_id


def most_seen_stimulus(t: StudyTables, study_id: str) -> str | None:
    row = (
        catalog.exposures(t.respondents.filter(F.col("study_id") == study_id))
        .groupBy("stimulus_id").count().orderBy(F.col("count").desc(), "stimulus_id").first()
    )
    return None if row is None else row.stimulus_id


def largest_segment(t: StudyTables, study_id: str) -> str | None:
    row = (
        catalog.memberships(t.respondents.filter(F.col("study_id") == study_id))
        .groupBy("segment_id").count().orderBy(F.col("count").desc(), "segment_id").first()
    )
    return None if row is None else row.segment_id


def study_list(spark: SparkSession, base: str) -> DataFrame:
    """All studies by id and name."""
    return StudyTables(spark, base).studies.select("study_id", "study_name")


def stimuli(spark: SparkSession, base: str, relevant_only: bool = True) -> DataFrame:
    return catalog.stimuli(StudyTables(spark, base).studies, relevant_only)


def respondent_stimuli(spark: SparkSession, base: str, relevant_only: bool = True) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.respondent_stimuli(t.respondents, t.studies, relevant_only)


def respondents(spark: SparkSession, base: str) -> DataFrame:
    return catalog.respondents(StudyTables(spark, base).respondents)


def respondent_variables(spark: SparkSession, base: str) -> DataFrame:
    return catalog.respondent_variables(StudyTables(spark, base).respondents)


def segment_members(spark: SparkSession, base: str) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.segment_members(t.studies, t.respondents)


def respondents_filtered(
    spark: SparkSession,
    base: str,
    study_id: str | None = None,
    stimulus_id: str | None = None,
    aoi_id: str | None = None,
    segment_id: str | None = None,
) -> DataFrame:
    """Respondents of a study exposed to a stimulus (or with logs for an AOI), within a segment.

    Without parameters: the largest study, its most-seen stimulus and its
    largest segment.
    """
    t = StudyTables(spark, base)
    if study_id is None:
        study_id = largest_study(t)
        if stimulus_id is None and aoi_id is None:
            stimulus_id = most_seen_stimulus(t, study_id)
        if segment_id is None:
            segment_id = largest_segment(t, study_id)
    return catalog.respondents_filtered(t.respondents, t.aoi_states, study_id, stimulus_id, aoi_id, segment_id)


def respondent_lookup(
    spark: SparkSession, base: str, study_id: str | None = None, respondent_id: str | None = None
) -> DataFrame:
    """One respondent by exact id; fails unless exactly one row matches.

    Without parameters: the respondent with the smallest id in the largest study.
    """
    t = StudyTables(spark, base)
    if study_id is None:
        study_id = largest_study(t)
    if respondent_id is None:
        respondent_id = (
            t.respondents.filter(F.col("study_id") == study_id).agg(F.min("respondent_id").alias("r")).first().r
        )
    found = catalog.lookup_one(t.respondents, study_id=study_id, respondent_id=respondent_id)
    return catalog.respondents(t.respondents).join(found.select("respondent_id"), "respondent_id", "left_semi").select(
        *catalog.RESPONDENT_COLUMNS
    )


def first_ids(df: DataFrame, *keys: str) -> tuple[str, ...]:
    """The smallest ``keys`` of a table, compared in their order."""
    first = df.agg(F.min(F.struct(*keys)).alias("k")).first().k
    if first is None:
        raise LookupError(f"no rows to take {', '.join(keys)} from")
    return tuple(first)


def stimulus_lookup(spark: SparkSession, base: str, study_id: str | None = None,
                    stimulus_id: str | None = None) -> DataFrame:
    """One relevant stimulus by exact id; fails unless exactly one matches.  Without parameters: the first one."""
    found = stimuli(spark, base)
    if study_id is None or stimulus_id is None:
        study_id, stimulus_id = first_ids(found, "study_id", "stimulus_id")
    return catalog.lookup_one(found, study_id=study_id, stimulus_id=stimulus_id)


def segment_lookup(spark: SparkSession, base: str, study_id: str | None = None, segment_id: str | None = None) -> DataFrame:
    """One segment by exact id; fails unless exactly one matches.  Without parameters: the first one."""
    found = catalog.segments(StudyTables(spark, base).studies).select(
        "study_id", "segment_id", F.col("segment_name").alias("name"))
    if study_id is None or segment_id is None:
        study_id, segment_id = first_ids(found, "study_id", "segment_id")
    return catalog.lookup_one(found, study_id=study_id, segment_id=segment_id)


def aoi_lookup(spark: SparkSession, base: str, study_id: str | None = None, aoi_id: str | None = None) -> DataFrame:
    """One AOI by exact id; an unknown id gives a warning and no rows.  Without parameters: the first one."""
    found = aois(spark, base)
    if study_id is None or aoi_id is None:
        study_id, aoi_id = first_ids(found, "study_id", "aoi_id")
    found = found.filter((F.col("study_id") == study_id) & (F.col("aoi_id") == aoi_id))
    if found.isEmpty():
        warnings.warn(f"no AOI {aoi_id!r} in study {study_id!r}", stacklevel=2)
    return found


def sensor_catalog(spark: SparkSession, base: str, target: str = "respondent") -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.sensor_catalog(t.sensors, t.respondents, t.studies, target)


def channel_metadata(spark: SparkSession, base: str) -> DataFrame:
    return catalog.channel_metadata(StudyTables(spark, base).sensors)


def sensor_metadata(spark: SparkSession, base: str) -> DataFrame:
    return catalog.sensor_metadata(StudyTables(spark, base).sensors)


def entity_subset(spark: SparkSession, base: str) -> DataFrame:
    """Signal-producing sensors, with their ids, device and name only."""
    sensors = StudyTables(spark, base).sensors
    return catalog.subset(
        sensors, F.col("source_type") == "Sensor", ["sensor_id", "study_id", "respondent_id", "device", "name"]
    )


def skin_sensor_choice(spark: SparkSession, base: str, device: str = "Biopac", instance_pattern: str = "SKT100C",
                       preferred_instance: str | None = None) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.skin_sensor_choice(t.sensors, t.respondents, device, instance_pattern, preferred_instance)


def aois(spark: SparkSession, base: str) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.aois(t.aoi_definitions, t.studies)


def aois_from_timelines(spark: SparkSession, base: str) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.aois_from_timelines(t.aoi_definitions, t.studies)


def aoi_keyframe_area(spark: SparkSession, base: str) -> DataFrame:
    return catalog.aoi_keyframe_area(StudyTables(spark, base).aoi_definitions)


def aois_filtered(spark: SparkSession, base: str, stimulus_id: str | None = None,
                  respondent_id: str | None = None) -> DataFrame:
    """AOIs of a stimulus and/or respondent; by default the stimulus and respondent of the most-logged AOI."""
    t = StudyTables(spark, base)
    if stimulus_id is None and respondent_id is None:
        top = (
            t.aoi_states.groupBy("stimulus_id", "respondent_id").count()
            .orderBy(F.col("count").desc(), "stimulus_id", "respondent_id").first()
        )
        if top is None:
            raise LookupError("no AOI state logs")
        stimulus_id, respondent_id = top.stimulus_id, top.respondent_id
    return catalog.aois_filtered(t.aoi_definitions, t.aoi_states, t.studies, stimulus_id, respondent_id)


def aoi_details(spark: SparkSession, base: str) -> DataFrame:
    t = StudyTables(spark, base)
    return catalog.aoi_details(t.aoi_definitions, t.aoi_states, t.aoi_metrics)


def catalog_tables(t: StudyTables) -> dict[str, DataFrame]:
    """The six catalog tables built from manifests, respondents and AOI definitions."""
    stim = catalog.study_stimuli(t.studies).drop("relevant", "parent_id")
    return {
        "stimuli": stim,
        "segments": catalog.segments(t.studies),
        "respondents": t.respondents.select("study_id", "respondent_id", "label", "age", "gender", "variables"),
        "exposures": catalog.exposures(t.respondents),
        "segment_members": catalog.memberships(t.respondents),
        "aois": t.aoi_definitions,
    }


def catalog_build(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the six catalog tables under ``out`` (a fresh shared folder by default) and report row counts."""
    t = StudyTables(spark, base)
    out = out or fresh_dir(spark, "catalog")
    counts = []
    for name, df in catalog_tables(t).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        written = spark.read.schema(df.schema).parquet(f"{out}/{name}")
        counts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def stimulus_exposure_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per stimulus, respondents exposed and respondents with a paired interval for it."""
    from sensorlake.operators import intervals

    t = StudyTables(spark, base)
    stim = catalog.study_stimuli(t.studies).select("study_id", "stimulus_id")
    exposed = catalog.exposures(t.respondents).groupBy("study_id", "stimulus_id").agg(
        F.count(F.lit(1)).alias("n_exposed")
    )
    iv = intervals.stimulus_intervals(t.markers, t.sensors, t.respondents, t.studies).groupBy(
        "study_id", F.col("interval_id").alias("stimulus_id")
    ).agg(F.countDistinct("respondent_id").alias("n_with_interval"), F.count(F.lit(1)).alias("n_intervals"))
    return stim.join(exposed, ["study_id", "stimulus_id"], "left").join(iv, ["study_id", "stimulus_id"], "left").select(
        "study_id", "stimulus_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_exposed", "n_with_interval", "n_intervals")],
    )

