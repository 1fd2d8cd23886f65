"""Respondent intervals from slide markers, scene fragments and annotations.

Each function returns one row per interval fragment in the shared interval
shape (``sensorlake.schemas.INTERVAL_COLUMNS``) for every respondent at once.
Windows here are partitioned by one respondent's marker log or annotation
groups, which stay small however many respondents a study has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators import catalog
from sensorlake.schemas import INTERVAL_COLUMNS

SLIDE_EVENTS_SENSOR = "SlideEvents"
START_MEDIA = "StartMedia"
END_MEDIA = "EndMedia"
KINDS = ("Stimulus", "Scene", "Annotation")


def slide_event_sensors(sensors: DataFrame, respondents: DataFrame) -> DataFrame:
    """The one ``SlideEvents`` sensor of each respondent that has exactly one."""
    slide = sensors.filter(
        (F.col("name") == SLIDE_EVENTS_SENSOR) & F.col("respondent_id").isNotNull()
    ).join(respondents.select("study_id", "respondent_id"), ["study_id", "respondent_id"], "left_semi")
    single = slide.groupBy("study_id", "respondent_id").agg(F.count(F.lit(1)).alias("__n")).filter("__n = 1")
    return slide.join(single, ["study_id", "respondent_id"], "left_semi").select(
        "sensor_id", "study_id", "respondent_id", "recording_start"
    )


def distinct_markers(markers: DataFrame) -> DataFrame:
    """Marker lines with verbatim repeats removed."""
    return markers.dropDuplicates(["sensor_id", "row_no"])


def pair_media_markers(lines: DataFrame, name_col: str = "source_stimulus_name") -> DataFrame:
    """Pair the n-th ``StartMedia`` with the n-th ``EndMedia`` of each sensor and name, by ``row_no``.

    Returns one row per start with ``start_ms``, ``end_ms`` (null when no end
    is left) and ``marker_row_no``; surplus ends are dropped.
    """
    media = lines.filter(F.col("slide_event").isin(START_MEDIA, END_MEDIA))
    w = Window.partitionBy("sensor_id", name_col, "slide_event").orderBy("row_no")
    numbered = media.withColumn("__n", F.row_number().over(w))
    starts = numbered.filter(F.col("slide_event") == START_MEDIA)
    ends = numbered.filter(F.col("slide_event") == END_MEDIA).select(
        "sensor_id", name_col, "__n", F.col("ts_ms").alias("end_ms")
    )
    return starts.join(ends, ["sensor_id", name_col, "__n"], "left").select(
        starts["*"], F.col("end_ms")
    ).withColumnRenamed("ts_ms", "start_ms").withColumnRenamed("row_no", "marker_row_no").drop("__n")


def stimulus_intervals(
    markers: DataFrame, sensors: DataFrame, respondents: DataFrame, studies: DataFrame
) -> DataFrame:
    """Stimulus intervals from each respondent's slide-event log.

    Only ``StartMedia``/``EndMedia`` lines naming (exactly) a relevant stimulus
    the respondent saw are kept; the n-th start pairs with the n-th end of the
    same name.  Adds ``marker_row_no``, the start line's position.
    """
    slide = slide_event_sensors(sensors, respondents).drop("recording_start")
    seen = catalog.seen_relevant_stimuli(respondents, studies).select(
        "study_id", "respondent_id", "stimulus_id", F.col("name").alias("source_stimulus_name")
    )
    lines = (
        distinct_markers(markers)
        .filter(F.col("slide_event").isin(START_MEDIA, END_MEDIA))
        .join(slide, "sensor_id", "inner")
        .join(seen, ["study_id", "respondent_id", "source_stimulus_name"], "inner")
    )
    paired = pair_media_markers(lines)
    return paired.select(
        "study_id",
        "respondent_id",
        F.lit("Stimulus").alias("type"),
        F.col("stimulus_id").alias("interval_id"),
        F.col("source_stimulus_name").alias("name"),
        "start_ms",
        "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.lit(None).cast("string").alias("parent_id"),
        F.lit("").alias("parent_name"),
        F.lit("").alias("text"),
        "marker_row_no",
    )


def scene_intervals(scene_fragments: DataFrame, respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Scene fragments of expected scenes, plus a zero interval for each expected scene without one.

    A respondent with no scene fragments at all gets no rows.  Durations are
    taken as recorded.  Adds ``fragment_id`` (null on zero rows).
    """
    expected = catalog.expected_scenes(respondents, studies)
    frags = scene_fragments.join(expected, ["respondent_id", "scene_id"], "inner").select(
        "study_id", "respondent_id", "scene_id", "name", "parent_id", "parent_name",
        F.col("fragment_start").alias("start_ms"), F.col("fragment_end").alias("end_ms"),
        F.col("fragment_duration").alias("duration_ms"), "fragment_id",
    )
    with_any = scene_fragments.select("respondent_id").distinct()
    have = scene_fragments.select("respondent_id", "scene_id").distinct()
    missing = (
        expected.join(with_any, "respondent_id", "left_semi")
        .join(have, ["respondent_id", "scene_id"], "left_anti")
        .select(
            "study_id", "respondent_id", "scene_id", "name", "parent_id", "parent_name",
            F.lit(0.0).alias("start_ms"), F.lit(0.0).alias("end_ms"), F.lit(0.0).alias("duration_ms"),
            F.lit(None).cast("long").alias("fragment_id"),
        )
    )
    return frags.unionByName(missing).select(
        "study_id", "respondent_id", F.lit("Scene").alias("type"), F.col("scene_id").alias("interval_id"), "name",
        "start_ms", "end_ms", "duration_ms", "parent_id", "parent_name", F.lit("").alias("text"), "fragment_id",
    )


def annotation_targets(respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Stimuli an annotation may sit on, per respondent, with the parent name to show.

    Relevant seen stimuli show their name; scenes (seen, or expected through
    their parent) show ``parent name|scene name``.
    """
    seen = catalog.seen_relevant_stimuli(respondents, studies).select(
        "study_id", "respondent_id", "stimulus_id",
        F.when(catalog.is_scene(F.col("type")), F.concat_ws("|", "parent_name", "name"))
        .otherwise(F.col("name")).alias("target_name"),
    )
    scenes = catalog.expected_scenes(respondents, studies).select(
        "study_id", "respondent_id", F.col("scene_id").alias("stimulus_id"),
        F.concat_ws("|", "parent_name", "name").alias("target_name"),
    )
    return seen.unionByName(scenes).dropDuplicates(["study_id", "respondent_id", "stimulus_id"])


def annotation_fragments(annotations: DataFrame, respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Annotation fragments on known stimuli, each with the ``annotation_id`` and ``name`` of its annotation."""
    frags = annotations.select(
        "annotation_id", "study_id", "name", F.posexplode("fragments").alias("__pos", "f")
    ).filter(F.col("f").isNotNull()).select(
        "annotation_id", "study_id", "name", "__pos",
        F.col("f.stimulus_id").alias("stimulus_id"), F.col("f.respondent_id").alias("respondent_id"),
        F.col("f.text").alias("text"), F.col("f.range_start").alias("start_ms"),
        F.col("f.range_end").alias("end_ms"),
    )
    return frags.join(annotation_targets(respondents, studies), ["study_id", "respondent_id", "stimulus_id"], "inner")


def annotation_intervals(annotations: DataFrame, respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Annotation fragments on known stimuli as intervals.

    ``interval_id`` numbers each respondent's ``(parent_id, name)`` groups by
    first appearance (annotation id as a number, then array position).
    """
    kept = annotation_fragments(annotations, respondents, studies)
    order_key = F.struct(
        F.col("annotation_id").try_cast("double").alias("n"), F.col("annotation_id").alias("s"), F.col("__pos")
    )
    groups = kept.groupBy("study_id", "respondent_id", "stimulus_id", "name").agg(F.min(order_key).alias("__first"))
    w = Window.partitionBy("study_id", "respondent_id").orderBy("__first")
    numbered = groups.select(
        "study_id", "respondent_id", "stimulus_id", "name",
        F.dense_rank().over(w).cast("string").alias("interval_id"),
    )
    return kept.join(numbered, ["study_id", "respondent_id", "stimulus_id", "name"], "inner").select(
        "study_id", "respondent_id", F.lit("Annotation").alias("type"), "interval_id", "name", "start_ms", "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), F.col("stimulus_id").alias("parent_id"),
        F.col("target_name").alias("parent_name"), F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def respondent_intervals(
    markers: DataFrame,
    sensors: DataFrame,
    respondents: DataFrame,
    studies: DataFrame,
    scene_fragments: DataFrame,
    annotations: DataFrame,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Union of the chosen interval kinds with ``seq``, each respondent's rows numbered by time."""
    kinds = list(kinds)
    unknown = set(kinds) - set(KINDS)
    if unknown:
        raise ValueError(f"unknown interval kinds {sorted(unknown)}")
    parts = []
    if "Stimulus" in kinds:
        parts.append(stimulus_intervals(markers, sensors, respondents, studies).select(*INTERVAL_COLUMNS))
    if "Scene" in kinds:
        parts.append(scene_intervals(scene_fragments, respondents, studies).select(*INTERVAL_COLUMNS))
    if "Annotation" in kinds:
        parts.append(annotation_intervals(annotations, respondents, studies).select(*INTERVAL_COLUMNS))
    if not parts:
        raise ValueError("choose at least one interval kind")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("study_id", "respondent_id").orderBy(
        F.col("start_ms").asc_nulls_last(), F.col("end_ms").asc_nulls_last(), "type", "interval_id", "name"
    )
    return out.withColumn("seq", F.row_number().over(w).cast("long"))
