"""Explicit schemas of the study tables and of the tables this library produces.

Times are fractional milliseconds since a respondent's recording began, kept as
doubles.  Wall-clock columns are ``timestamp_ntz``.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STIMULUS = _struct(
    ("stimulus_id", S), ("name", S), ("type", S), ("parent_stimuli", S), ("tags", S),
    ("image_url", S), ("video_url", S), ("exposure_ms", L), ("display_order", I),
)
SEGMENT = _struct(("segment_id", S), ("name", S), ("processing_state", S))
POINT = _struct(("x", D), ("y", D))
KEYFRAME = _struct(("ts", D), ("points", T.ArrayType(POINT)))
STATE = _struct(
    ("row_number", L), ("timestamp", D), ("mouse_down", B), ("mouse_in_aoi", B),
    ("gaze_in_aoi", B), ("active_aoi", B),
)
FRAGMENT = _struct(
    ("fragment_id", S), ("stimulus_id", S), ("respondent_id", S), ("text", S),
    ("range_start", D), ("range_end", D),
)

CHANNELS = ["temp_raw", "temp_filtered", "pupil_left", "pupil_right", "gaze_x", "gaze_y", "gsr_raw", "heart_rate"]

AOI_METRICS = [
    "dwell_count", "dwell_time_ms", "fix_count", "ttff_ms", "revisit_count", "mouse_click_count",
    "mouse_hover_ms", "first_fix_duration_ms", "respondent_ratio", "area_px",
]

TABLES: dict[str, T.StructType] = {
    "studies": _struct(
        ("study_id", S), ("study_name", S), ("stimuli", T.ArrayType(STIMULUS)), ("segments", T.ArrayType(SEGMENT)),
    ),
    "respondents": _struct(
        ("respondent_id", S), ("study_id", S), ("label", S), ("age", I), ("gender", S),
        ("variables", T.MapType(S, S)), ("segment_ids", T.ArrayType(S)), ("stimuli_seen", T.ArrayType(S)),
    ),
    "sensors": _struct(
        ("sensor_id", S), ("study_id", S), ("respondent_id", S), ("segment_id", S), ("stimulus_id", S),
        ("source_type", S), ("device", S), ("name", S), ("instance", S), ("channels", T.ArrayType(S)),
        ("channel_meta", T.MapType(S, T.MapType(S, S))), ("settings", S), ("data_path", S),
        ("recording_start", NTZ),
    ),
    "samples": _struct(
        ("sensor_id", S), ("row_no", L), ("study_id", S), ("respondent_id", S), ("ts_ms", D),
        *[(c, D) for c in CHANNELS], ("arrived_at", NTZ),
    ),
    "clock_corrections": _struct(("sensor_id", S), ("row_no", L), ("ts_ms", D)),
    "markers": _struct(
        ("sensor_id", S), ("row_no", L), ("slide_event", S), ("ts_ms", D), ("stim_type", S),
        ("duration_ms", L), ("collection_phase", S), ("source_stimulus_name", S),
    ),
    "scene_fragments": _struct(
        ("fragment_id", L), ("scene_id", S), ("respondent_id", S), ("fragment_start", D),
        ("fragment_end", D), ("fragment_duration", D),
    ),
    "annotations": _struct(
        ("annotation_id", S), ("study_id", S), ("name", S), ("display_color", S), ("hot_key", I),
        ("fragments", T.ArrayType(FRAGMENT)),
    ),
    "aoi_definitions": _struct(
        ("aoi_id", S), ("study_id", S), ("stimulus_id", S), ("name", S), ("aoi_type", S), ("aoi_group", S),
        ("area", D), ("timeline", T.ArrayType(KEYFRAME)), ("updated_date", S),
    ),
    "aoi_states": _struct(
        ("result_id", L), ("stimulus_id", S), ("respondent_id", S), ("aoi_id", S),
        ("start_media_offset", D), ("end_media_offset", D), ("aoi_in_outs", T.ArrayType(STATE)),
    ),
    "aoi_metrics": _struct(("result_id", L), ("aoi_id", S), ("respondent_id", S), *[(c, D) for c in AOI_METRICS]),
}

# One row per interval fragment: the shared shape of stimulus, scene, annotation and AOI intervals.
INTERVAL_COLUMNS = [
    "study_id", "respondent_id", "type", "interval_id", "name", "start_ms", "end_ms", "duration_ms",
    "parent_id", "parent_name", "text",
]
INTERVAL = _struct(
    ("study_id", S), ("respondent_id", S), ("type", S), ("interval_id", S), ("name", S), ("start_ms", D),
    ("end_ms", D), ("duration_ms", D), ("parent_id", S), ("parent_name", S), ("text", S),
)

# Columns of a cleaned signal row.
SIGNAL_COLUMNS = ["sensor_id", "row_no", "study_id", "respondent_id", "ts_ms", "source_ts_ms", *CHANNELS, "arrived_at"]
