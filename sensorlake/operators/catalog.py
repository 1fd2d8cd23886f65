"""Flatten study manifests into catalog tables and filter them.

All ids are compared exactly (``100`` never matches ``1001``).  Per-study facts
(such as whether any respondent carries a ``Group`` variable) are computed with
``groupBy`` and joined back, never with a window over a whole study, so one
large study does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.geometry import SCREEN_HEIGHT, SCREEN_WIDTH, polygon_area
from sensorlake.functions.values import decode_gender
from sensorlake.operators import joins

NOT_RELEVANT_TAG = "non-relevant"
SCENE_MARKER = "_SCENE"
GROUP_VARIABLE = "Group"
DEFAULT_GROUP = "Default"
UNKNOWN_NAME = "N/A"

STIMULUS_COLUMNS = [
    "study_id", "stimulus_id", "name", "type", "image_url", "video_url", "exposure_ms", "display_order",
    "relevant", "parent_id", "parent_name",
]
RESPONDENT_COLUMNS = ["study_id", "respondent_id", "name", "group", "age", "gender"]
AOI_COLUMNS = ["study_id", "stimulus_id", "stimulus_name", "aoi_id", "name", "type", "group", "area"]


# ---------------------------------------------------------------- stimuli


def is_relevant(tags: Column) -> Column:
    """False exactly when the tags contain ``non-relevant`` (case-sensitive); null tags are relevant."""
    return F.coalesce(~tags.contains(NOT_RELEVANT_TAG), F.lit(True))


def is_scene(type_col: Column) -> Column:
    return F.coalesce(type_col.contains(SCENE_MARKER), F.lit(False))


def study_stimuli(studies: DataFrame) -> DataFrame:
    """One row per element of ``studies.stimuli`` with ``relevant`` and ``parent_id``; parents unresolved."""
    s = studies.select("study_id", F.explode("stimuli").alias("s")).filter(F.col("s").isNotNull())
    return s.select(
        "study_id",
        *[F.col(f"s.{c}").alias(c) for c in ("stimulus_id", "name", "type", "parent_stimuli", "tags",
                                              "image_url", "video_url", "exposure_ms", "display_order")],
    ).select(
        "*",
        is_relevant(F.col("tags")).alias("relevant"),
        F.when(is_scene(F.col("type")), F.col("parent_stimuli")).alias("parent_id"),
    )


def resolve_parent_names(stim: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``parent_name``: empty without a parent, the parent's name from ``lookup``, or ``N/A``.

    ``lookup`` holds ``keys``, ``stimulus_id`` and ``name`` of the stimuli a
    parent may be found among.
    """
    keys = list(keys)
    names = lookup.select(*keys, F.col("stimulus_id").alias("__pid"), F.col("name").alias("__pname")).dropDuplicates(
        [*keys, "__pid"]
    )
    cond = [stim[k] == names[k] for k in keys] + [stim["parent_id"] == names["__pid"]]
    joined = stim.join(names, cond, "left").select(
        stim["*"],
        F.when(stim["parent_id"].isNull(), F.lit("")).otherwise(F.coalesce(names["__pname"], F.lit(UNKNOWN_NAME)))
        .alias("parent_name"),
    )
    return joined


def stimuli(studies: DataFrame, relevant_only: bool = True) -> DataFrame:
    """Flattened stimuli; parent names resolved over all of a study's stimuli before the relevance filter."""
    stim = study_stimuli(studies)
    out = resolve_parent_names(stim, stim, ["study_id"])
    if relevant_only:
        out = out.filter("relevant")
    return out.select(*STIMULUS_COLUMNS)


def exposures(respondents: DataFrame) -> DataFrame:
    """Distinct ``(study_id, respondent_id, stimulus_id)`` from ``stimuli_seen``."""
    return (
        respondents.select("study_id", "respondent_id", F.explode("stimuli_seen").alias("stimulus_id"))
        .filter(F.col("stimulus_id").isNotNull())
        .dropDuplicates(["study_id", "respondent_id", "stimulus_id"])
    )


def respondent_stimuli(respondents: DataFrame, studies: DataFrame, relevant_only: bool = True) -> DataFrame:
    """The stimuli each respondent saw; parent names resolved only among the stimuli that respondent saw."""
    seen = exposures(respondents).join(study_stimuli(studies), ["study_id", "stimulus_id"], "inner")
    out = resolve_parent_names(seen, seen, ["study_id", "respondent_id"])
    if relevant_only:
        out = out.filter("relevant")
    return out.select("respondent_id", *STIMULUS_COLUMNS)


def seen_relevant_stimuli(respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Relevant study stimuli in each respondent's ``stimuli_seen``, with parents resolved over the study."""
    return exposures(respondents).join(stimuli(studies, relevant_only=True), ["study_id", "stimulus_id"], "inner")


def expected_scenes(respondents: DataFrame, studies: DataFrame) -> DataFrame:
    """Relevant scene stimuli whose parent a respondent saw: ``(study_id, respondent_id, scene_id, ...)``."""
    scenes = stimuli(studies, relevant_only=True).filter(is_scene(F.col("type")))
    seen = exposures(respondents).withColumnRenamed("stimulus_id", "parent_id")
    return scenes.join(seen, ["study_id", "parent_id"], "inner").select(
        "study_id", "respondent_id", F.col("stimulus_id").alias("scene_id"), "name", "parent_id", "parent_name"
    )


# ---------------------------------------------------------------- respondents and segments


def respondents(respondents_df: DataFrame) -> DataFrame:
    """Respondents with ``name``, ``group`` and decoded ``gender``.

    ``group`` is ``Default`` in a study where no respondent has a ``Group``
    variable, otherwise the respondent's ``Group`` value (possibly null).
    """
    has_key = F.coalesce(F.map_contains_key(F.col("variables"), F.lit(GROUP_VARIABLE)), F.lit(False))
    per_study = respondents_df.groupBy("study_id").agg(F.bool_or(has_key).alias("__has_group"))
    return respondents_df.join(per_study, "study_id", "left").select(
        "study_id",
        "respondent_id",
        F.col("label").alias("name"),
        F.when(F.coalesce(F.col("__has_group"), F.lit(False)),
               F.try_element_at(F.col("variables"), F.lit(GROUP_VARIABLE)))
        .otherwise(F.lit(DEFAULT_GROUP)).alias("group"),
        "age",
        decode_gender(F.col("gender")).alias("gender"),
    )


def variable_keys(respondents_df: DataFrame) -> list[str]:
    """Distinct custom-variable keys other than ``Group`` (a schema-sized collect)."""
    rows = (
        respondents_df.select(F.explode(F.map_keys("variables")).alias("k"))
        .filter(F.col("k").isNotNull() & (F.col("k") != GROUP_VARIABLE))
        .distinct()
        .collect()
    )
    return sorted(r.k for r in rows)


def respondent_variables(respondents_df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One column per custom variable key except ``Group``, next to the respondent ids."""
    keys = variable_keys(respondents_df) if keys is None else list(keys)
    return respondents_df.select(
        "study_id",
        "respondent_id",
        *[F.try_element_at(F.col("variables"), F.lit(k)).alias(k) for k in keys],
    )


def segments(studies: DataFrame) -> DataFrame:
    """``(study_id, segment_id, segment_name, processing_state)`` per study segment."""
    g = studies.select("study_id", F.explode("segments").alias("g")).filter(F.col("g").isNotNull())
    return g.select(
        "study_id",
        F.col("g.segment_id").alias("segment_id"),
        F.col("g.name").alias("segment_name"),
        F.col("g.processing_state").alias("processing_state"),
    )


def memberships(respondents_df: DataFrame) -> DataFrame:
    """Distinct ``(study_id, respondent_id, segment_id)`` from ``segment_ids``."""
    return (
        respondents_df.select("study_id", "respondent_id", F.explode("segment_ids").alias("segment_id"))
        .filter(F.col("segment_id").isNotNull())
        .dropDuplicates(["study_id", "respondent_id", "segment_id"])
    )


def segment_members(studies: DataFrame, respondents_df: DataFrame) -> DataFrame:
    """Segments with their members; a segment without members gives one row with a null respondent."""
    key = ["study_id", "segment_id"]
    segs = joins.small_side(segments(studies).dropDuplicates(key))
    # Segments are few and members many: the members stay where they are, and each segment's are never gathered.
    members = memberships(respondents_df)
    filled = members.join(segs, key)
    empty = segs.join(members.select(*key).distinct(), key, "left_anti")
    return filled.unionByName(empty, allowMissingColumns=True).select(
        "study_id", "segment_id", "segment_name", "processing_state", "respondent_id"
    )


def respondents_filtered(
    respondents_df: DataFrame,
    aoi_states: DataFrame,
    study_id: str,
    stimulus_id: str | None = None,
    aoi_id: str | None = None,
    segment_id: str | None = None,
) -> DataFrame:
    """Respondents of a study exposed to a stimulus or holding logs for an AOI, optionally in a segment."""
    if stimulus_id is not None and aoi_id is not None:
        raise ValueError("give at most one of stimulus_id and aoi_id")
    base = respondents_df.filter(F.col("study_id") == F.lit(study_id))
    if stimulus_id is not None:
        base = base.filter(F.array_contains(F.col("stimuli_seen"), F.lit(stimulus_id)))
    if segment_id is not None:
        base = base.filter(F.array_contains(F.col("segment_ids"), F.lit(segment_id)))
    out = respondents(respondents_df).join(base.select("respondent_id"), "respondent_id", "left_semi")
    if aoi_id is not None:
        holders = aoi_states.filter(F.col("aoi_id") == F.lit(aoi_id)).select("respondent_id")
        out = out.join(holders, "respondent_id", "left_semi")
    return out.select(*RESPONDENT_COLUMNS)


def lookup_one(df: DataFrame, **equals: str) -> DataFrame:
    """The single row whose columns equal the given values; raises unless exactly one matches."""
    cond = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    found = df.filter(cond)
    n = found.limit(2).count()
    if n != 1:
        what = ", ".join(f"{k}={v!r}" for k, v in equals.items())
        raise LookupError(f"expected exactly one row with {what}, found {'none' if n == 0 else 'several'}")
    return found


def subset(df: DataFrame, where: Column | str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Filter rows and select columns of any catalog table."""
    out = df if where is None else df.filter(where)
    return out if columns is None else out.select(*columns)


# ---------------------------------------------------------------- AOIs


def _stimulus_names(studies: DataFrame) -> DataFrame:
    return study_stimuli(studies).select(
        "study_id", "stimulus_id", F.col("name").alias("stimulus_name")
    ).dropDuplicates(["study_id", "stimulus_id"])


def aois(aoi_definitions: DataFrame, studies: DataFrame) -> DataFrame:
    """AOIs on a known stimulus of their study, with the stimulus name; a stored area of 0 becomes null."""
    return aoi_definitions.join(_stimulus_names(studies), ["study_id", "stimulus_id"], "inner").select(
        "study_id", "stimulus_id", "stimulus_name", "aoi_id", "name",
        F.col("aoi_type").alias("type"), F.col("aoi_group").alias("group"),
        F.when(F.col("area") != 0, F.col("area")).alias("area"),
    )


def aois_from_timelines(
    aoi_definitions: DataFrame, studies: DataFrame, width: float = SCREEN_WIDTH, height: float = SCREEN_HEIGHT
) -> DataFrame:
    """AOIs with keyframes; static ones get the pixel area of their first keyframe."""
    with_frames = aoi_definitions.filter(F.size("timeline") > 0)
    return with_frames.join(_stimulus_names(studies), ["study_id", "stimulus_id"], "left").select(
        "study_id", "stimulus_id",
        F.coalesce(F.col("stimulus_name"), F.lit(UNKNOWN_NAME)).alias("stimulus_name"),
        "aoi_id", "name", F.col("aoi_type").alias("type"), F.col("aoi_group").alias("group"),
        F.when(F.col("aoi_type") == "Static", polygon_area(F.col("timeline")[0]["points"], width, height))
        .alias("area"),
    )


def aoi_keyframe_area(aoi_definitions: DataFrame, width: float = SCREEN_WIDTH, height: float = SCREEN_HEIGHT) -> DataFrame:
    """Pixel area of every keyframe polygon of every AOI."""
    kf = aoi_definitions.select("aoi_id", F.posexplode("timeline").alias("position", "kf"))
    pts = F.col("kf.points")
    return kf.select(
        "aoi_id",
        F.col("position").cast("int").alias("position"),
        F.col("kf.ts").alias("ts"),
        F.when(pts.isNotNull(), F.size(pts)).cast("int").alias("n_points"),
        F.when(F.col("kf").isNotNull(), polygon_area(pts, width, height)).alias("area_px"),
    )


def aois_filtered(
    aoi_definitions: DataFrame,
    aoi_states: DataFrame,
    studies: DataFrame,
    stimulus_id: str | None = None,
    respondent_id: str | None = None,
) -> DataFrame:
    """AOIs of a stimulus, of a respondent (having a state log), or both."""
    if stimulus_id is None and respondent_id is None:
        raise ValueError("give stimulus_id, respondent_id or both")
    out = aois(aoi_definitions, studies)
    if stimulus_id is not None:
        out = out.filter(F.col("stimulus_id") == F.lit(stimulus_id))
    if respondent_id is not None:
        held = aoi_states.filter(F.col("respondent_id") == F.lit(respondent_id)).select("aoi_id")
        out = out.join(held, "aoi_id", "left_semi")
    return out.select(*AOI_COLUMNS)


def distinct_logs(aoi_states: DataFrame) -> DataFrame:
    """One row per AOI state log; verbatim repeated rows count once."""
    return aoi_states.dropDuplicates(["result_id"])


def aoi_details(aoi_definitions: DataFrame, aoi_states: DataFrame, aoi_metrics: DataFrame) -> DataFrame:
    """Each known AOI's per-respondent state log and whether stored metrics exist for it."""
    logs = distinct_logs(aoi_states).join(aoi_definitions.select("aoi_id", "study_id"), "aoi_id", "inner")
    metric_ids = aoi_metrics.select(F.col("result_id").alias("metrics_result_id")).distinct()
    return logs.join(metric_ids, logs["result_id"] == metric_ids["metrics_result_id"], "left").select(
        "result_id", "study_id", "aoi_id", "respondent_id", "stimulus_id",
        F.coalesce(F.size("aoi_in_outs") > 0, F.lit(False)).alias("has_states"),
        "metrics_result_id",
    )


# ---------------------------------------------------------------- sensors

SENSOR_TARGETS = ("respondent", "respondent_stimulus", "segment_stimulus")
SENSOR_COLUMNS = [
    "study_id", "respondent_id", "segment_id", "stimulus_id", "sensor_id", "source_type", "device", "name",
    "instance", "channels", "path", "settings",
]


def sensor_catalog(
    sensors: DataFrame, respondents_df: DataFrame, studies: DataFrame, target: str = "respondent"
) -> DataFrame:
    """Sensors of respondents, of respondents per stimulus, or of segments per stimulus."""
    r, st, sg = F.col("respondent_id"), F.col("stimulus_id"), F.col("segment_id")
    if target == "respondent":
        picked = sensors.filter(r.isNotNull() & st.isNull())
    elif target == "respondent_stimulus":
        picked = sensors.filter(r.isNotNull() & st.isNotNull())
    elif target == "segment_stimulus":
        picked = sensors.filter(sg.isNotNull() & st.isNotNull() & r.isNull())
    else:
        raise ValueError(f"target must be one of {SENSOR_TARGETS}")
    known_resp = respondents_df.select("study_id", "respondent_id", F.lit(True).alias("__r"))
    known_seg = segments(studies).select("study_id", "segment_id", F.lit(True).alias("__s")).dropDuplicates(
        ["study_id", "segment_id"]
    )
    kept = (
        picked.join(known_resp, ["study_id", "respondent_id"], "left")
        .join(known_seg, ["study_id", "segment_id"], "left")
        .filter(F.coalesce(F.col("__r"), F.lit(False)) | F.coalesce(F.col("__s"), F.lit(False)))
    )
    return kept.select(*[F.col("data_path").alias("path") if c == "path" else F.col(c) for c in SENSOR_COLUMNS])


def _number_or_null(c: Column) -> Column:
    x = c.try_cast("double")
    return F.when(~F.isnan(x), x)


def channel_metadata(sensors: DataFrame) -> DataFrame:
    """One row per channel description of each sensor: name, unit, category and numeric range."""
    e = sensors.select("sensor_id", F.explode("channel_meta").alias("channel_key", "m"))

    def get(k: str) -> Column:
        return F.try_element_at(F.col("m"), F.lit(k))

    return e.select(
        "sensor_id", "channel_key",
        get("name").alias("name"), get("unit").alias("unit"), get("category").alias("category"),
        _number_or_null(get("rangeMin")).alias("range_min"),
        _number_or_null(get("rangeMax")).alias("range_max"),
    )


def settings_key_types(sensors: DataFrame) -> list[tuple[str, str]]:
    """Infer a Spark type for each key of the sensors' JSON settings (a schema-sized collect).

    Keys that are empty or only ever null are left out.  Whole numbers give
    ``bigint``, other numbers ``double``, true/false ``boolean``, JSON lists
    ``array<string>``; anything mixed stays ``string``.
    """
    m = F.from_json(F.col("settings"), "map<string,string>")
    kv = sensors.select(F.explode(m).alias("k", "v")).filter(
        F.col("k").isNotNull() & (F.col("k") != "") & F.col("v").isNotNull()
    )
    v = F.col("v")
    rows = (
        kv.groupBy("k")
        .agg(
            F.bool_and(v.rlike(r"^-?[0-9]+$")).alias("is_long"),
            F.bool_and(v.try_cast("double").isNotNull() & ~v.startswith("[")).alias("is_double"),
            F.bool_and(v.isin("true", "false")).alias("is_bool"),
            F.bool_and(v.startswith("[")).alias("is_list"),
        )
        .collect()
    )
    out = []
    for r in sorted(rows, key=lambda r: r.k):
        t = ("bigint" if r.is_long else "double" if r.is_double else "boolean" if r.is_bool
             else "array<string>" if r.is_list else "string")
        out.append((r.k, t))
    return out


def sensor_metadata(sensors: DataFrame, key_types: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Widen each sensor's JSON settings into typed columns, one row per sensor."""
    key_types = settings_key_types(sensors) if key_types is None else list(key_types)
    m = F.from_json(F.col("settings"), "map<string,string>")
    cols = []
    for k, t in key_types:
        v = F.try_element_at(m, F.lit(k))
        if t == "array<string>":
            cols.append(F.from_json(v, "array<string>").alias(k))
        elif t == "string":
            cols.append(v.alias(k))
        else:
            cols.append(v.try_cast(t).alias(k))
    return sensors.select("sensor_id", *cols)


def skin_sensor_choice(
    sensors: DataFrame,
    respondents_df: DataFrame,
    device: str = "Biopac",
    instance_pattern: str = "SKT100C",
    preferred_instance: str | None = None,
) -> DataFrame:
    """One raw skin-temperature sensor and channel per respondent.

    Candidates are the respondent's ``Sensor`` sources of ``device`` whose
    instance contains ``instance_pattern``.  The preferred instance wins when
    exactly one candidate has it, otherwise the first by instance then id.
    """
    cand = sensors.filter(
        (F.col("source_type") == "Sensor")
        & (F.col("device") == F.lit(device))
        & (F.col("device") != "R Analysis")
        & F.col("instance").contains(instance_pattern)
        & F.col("respondent_id").isNotNull()
    ).join(respondents_df.select("study_id", "respondent_id"), ["study_id", "respondent_id"], "left_semi")
    per = Window.partitionBy("study_id", "respondent_id")
    if preferred_instance is None:
        pref = F.lit(False)
    else:
        is_pref = (F.col("instance") == F.lit(preferred_instance)).cast("int")
        pref = (F.sum(is_pref).over(per) == 1) & (F.col("instance") == F.lit(preferred_instance))
    ranked = cand.select(
        "*",
        F.count(F.lit(1)).over(per).alias("n_candidates"),
        pref.alias("__pref"),
    ).withColumn(
        "__rank", F.row_number().over(per.orderBy(F.col("__pref").desc(), "instance", "sensor_id"))
    )
    chosen = ranked.filter(F.col("__rank") == 1).select(
        "study_id", "respondent_id", "sensor_id", "instance",
        F.try_element_at(F.filter("channels", lambda c: c.contains("Raw")), F.lit(1)).alias("channel"),
        "n_candidates",
    )
    return chosen.filter(F.col("channel").isNotNull())
