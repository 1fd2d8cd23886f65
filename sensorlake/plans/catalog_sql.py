"""Reference SQL for the catalog jobs, as a second, independent statement of what they return.

Each constant is one DuckDB query over the study tables registered as views
under their own names.  The tests run it next to the Spark job and compare the
rows.  Shared building blocks are common table expressions composed below.
"""

# Every stimulus of every study, with relevance and parent id; parents resolved over the whole study.
STUDY_STIMULI_CTE = """
study_stimuli AS (
    SELECT study_id, s.stimulus_id, s.name, s.type, s.parent_stimuli, s.tags, s.image_url, s.video_url,
           s.exposure_ms, s.display_order,
           coalesce(NOT contains(s.tags, 'non-relevant'), true) AS relevant,
           CASE WHEN coalesce(contains(s.type, '_SCENE'), false) THEN s.parent_stimuli END AS parent_id
    FROM (SELECT study_id, unnest(stimuli) AS s FROM studies)
    WHERE s IS NOT NULL
),
stimuli_named AS (
    SELECT a.*, CASE WHEN a.parent_id IS NULL THEN '' ELSE coalesce(p.name, 'N/A') END AS parent_name
    FROM study_stimuli a
    LEFT JOIN study_stimuli p ON p.study_id = a.study_id AND p.stimulus_id = a.parent_id
),
exposures AS (
    SELECT DISTINCT study_id, respondent_id, sid AS stimulus_id
    FROM (SELECT study_id, respondent_id, unnest(stimuli_seen) AS sid FROM respondents)
    WHERE sid IS NOT NULL
),
seen_relevant AS (
    SELECT e.respondent_id, s.*
    FROM exposures e JOIN stimuli_named s ON s.study_id = e.study_id AND s.stimulus_id = e.stimulus_id
    WHERE s.relevant
),
expected_scenes AS (
    SELECT e.study_id, e.respondent_id, sc.stimulus_id AS scene_id, sc.name, sc.parent_id, sc.parent_name
    FROM stimuli_named sc JOIN exposures e ON e.study_id = sc.study_id AND e.stimulus_id = sc.parent_stimuli
    WHERE sc.relevant AND coalesce(contains(sc.type, '_SCENE'), false)
)"""

STIMULUS_SELECT = (
    "study_id, stimulus_id, name, type, image_url, video_url, exposure_ms, display_order, relevant, parent_id, "
    "parent_name"
)

STUDY_LIST = "SELECT study_id, study_name FROM studies"

STIMULI = f"""
WITH {STUDY_STIMULI_CTE}
SELECT {STIMULUS_SELECT} FROM stimuli_named WHERE relevant
"""

RESPONDENT_STIMULI = f"""
WITH {STUDY_STIMULI_CTE},
seen AS (
    SELECT e.respondent_id, s.*
    FROM exposures e JOIN study_stimuli s ON s.study_id = e.study_id AND s.stimulus_id = e.stimulus_id
)
SELECT a.respondent_id, a.study_id, a.stimulus_id, a.name, a.type, a.image_url, a.video_url, a.exposure_ms,
       a.display_order, a.relevant, a.parent_id,
       CASE WHEN a.parent_id IS NULL THEN '' ELSE coalesce(p.name, 'N/A') END AS parent_name
FROM seen a
LEFT JOIN seen p ON p.respondent_id = a.respondent_id AND p.study_id = a.study_id AND p.stimulus_id = a.parent_id
WHERE a.relevant
"""

RESPONDENTS_CTE = """
study_group AS (
    SELECT study_id, bool_or(coalesce(list_contains(map_keys(variables), 'Group'), false)) AS has_group
    FROM respondents GROUP BY study_id
),
respondent_rows AS (
    SELECT r.study_id, r.respondent_id, r.label AS name,
           CASE WHEN g.has_group THEN r.variables['Group'] ELSE 'Default' END AS "group",
           r.age,
           CASE r.gender WHEN '0' THEN 'MALE' WHEN '1' THEN 'FEMALE' WHEN '4' THEN 'OTHER' ELSE r.gender END AS gender
    FROM respondents r JOIN study_group g USING (study_id)
)"""

RESPONDENTS = f"""
WITH {RESPONDENTS_CTE}
SELECT * FROM respondent_rows
"""

SEGMENTS_CTE = """
study_segments AS (
    SELECT DISTINCT study_id, g.segment_id, g.name AS segment_name, g.processing_state
    FROM (SELECT study_id, unnest(segments) AS g FROM studies) WHERE g IS NOT NULL
),
memberships AS (
    SELECT DISTINCT study_id, respondent_id, sid AS segment_id
    FROM (SELECT study_id, respondent_id, unnest(segment_ids) AS sid FROM respondents)
    WHERE sid IS NOT NULL
),
segment_members AS (
    SELECT s.study_id, s.segment_id, s.segment_name, s.processing_state, m.respondent_id
    FROM study_segments s
    LEFT JOIN memberships m ON m.study_id = s.study_id AND m.segment_id = s.segment_id
)"""

SEGMENT_MEMBERS = f"""
WITH {SEGMENTS_CTE}
SELECT * FROM segment_members
"""

# The default parameters of the filtered queries: the study with most respondents (ties: smallest id),
# its most-seen stimulus and its largest segment.
LARGEST_STUDY_CTE = """
largest_study AS (
    SELECT study_id FROM respondents GROUP BY study_id ORDER BY count(*) DESC, study_id LIMIT 1
)"""

RESPONDENTS_FILTERED = f"""
WITH {RESPONDENTS_CTE}, {LARGEST_STUDY_CTE},
seen AS (
    SELECT DISTINCT respondent_id, sid AS stimulus_id
    FROM (SELECT respondent_id, unnest(stimuli_seen) AS sid FROM respondents
          WHERE study_id = (SELECT study_id FROM largest_study))
    WHERE sid IS NOT NULL
),
top_stimulus AS (
    SELECT stimulus_id FROM seen GROUP BY stimulus_id ORDER BY count(*) DESC, stimulus_id LIMIT 1
),
member AS (
    SELECT DISTINCT respondent_id, sid AS segment_id
    FROM (SELECT respondent_id, unnest(segment_ids) AS sid FROM respondents
          WHERE study_id = (SELECT study_id FROM largest_study))
    WHERE sid IS NOT NULL
),
top_segment AS (
    SELECT segment_id FROM member GROUP BY segment_id ORDER BY count(*) DESC, segment_id LIMIT 1
)
SELECT r.* FROM respondent_rows r JOIN respondents src USING (respondent_id)
WHERE src.study_id = (SELECT study_id FROM largest_study)
  AND list_contains(src.stimuli_seen, (SELECT stimulus_id FROM top_stimulus))
  AND ((SELECT count(*) FROM top_segment) = 0 OR list_contains(src.segment_ids, (SELECT segment_id FROM top_segment)))
"""

RESPONDENT_LOOKUP = f"""
WITH {RESPONDENTS_CTE}, {LARGEST_STUDY_CTE}
SELECT * FROM respondent_rows
WHERE study_id = (SELECT study_id FROM largest_study)
  AND respondent_id = (SELECT min(respondent_id) FROM respondents
                       WHERE study_id = (SELECT study_id FROM largest_study))
"""

SENSOR_CATALOG = f"""
WITH {SEGMENTS_CTE}
SELECT s.study_id, s.respondent_id, s.segment_id, s.stimulus_id, s.sensor_id, s.source_type, s.device, s.name,
       s.instance, s.channels, s.data_path AS path, s.settings
FROM sensors s
WHERE s.respondent_id IS NOT NULL AND s.stimulus_id IS NULL
  AND (EXISTS (SELECT 1 FROM respondents r WHERE r.study_id = s.study_id AND r.respondent_id = s.respondent_id)
       OR EXISTS (SELECT 1 FROM study_segments g WHERE g.study_id = s.study_id AND g.segment_id = s.segment_id))
"""

CHANNEL_METADATA = """
WITH entries AS (
    SELECT sensor_id, unnest(map_entries(channel_meta)) AS e FROM sensors
),
typed AS (
    SELECT sensor_id, e.key AS channel_key, e.value AS m,
           TRY_CAST(e.value['rangeMin'] AS DOUBLE) AS lo, TRY_CAST(e.value['rangeMax'] AS DOUBLE) AS hi
    FROM entries
)
SELECT sensor_id, channel_key, m['name'] AS name, m['unit'] AS unit, m['category'] AS category,
       CASE WHEN (CAST(lo AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE lo END AS range_min,
       CASE WHEN (CAST(hi AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE hi END AS range_max
FROM typed
"""

ENTITY_SUBSET = """
SELECT sensor_id, study_id, respondent_id, device, name FROM sensors WHERE source_type = 'Sensor'
"""

SKIN_SENSOR_CHOICE_CTE = """
skin_candidates AS (
    SELECT s.*, count(*) OVER (PARTITION BY s.study_id, s.respondent_id) AS n_candidates,
           row_number() OVER (PARTITION BY s.study_id, s.respondent_id ORDER BY s.instance, s.sensor_id) AS rk
    FROM sensors s JOIN respondents r ON r.study_id = s.study_id AND r.respondent_id = s.respondent_id
    WHERE s.source_type = 'Sensor' AND s.device = 'Biopac' AND contains(s.instance, 'SKT100C')
),
skin_choice AS (
    SELECT study_id, respondent_id, sensor_id, instance,
           list_filter(channels, lambda c: contains(c, 'Raw'))[1] AS channel, n_candidates
    FROM skin_candidates
    WHERE rk = 1 AND list_filter(channels, lambda c: contains(c, 'Raw'))[1] IS NOT NULL
)"""

SKIN_SENSOR_CHOICE = f"""
WITH {SKIN_SENSOR_CHOICE_CTE}
SELECT * FROM skin_choice
"""

STIMULUS_NAMES_CTE = """
stimulus_names AS (
    SELECT DISTINCT study_id, s.stimulus_id, s.name AS stimulus_name
    FROM (SELECT study_id, unnest(stimuli) AS s FROM studies) WHERE s IS NOT NULL
)"""

AOI_ROWS_CTE = f"""
{STIMULUS_NAMES_CTE},
aoi_rows AS (
    SELECT a.study_id, a.stimulus_id, n.stimulus_name, a.aoi_id, a.name, a.aoi_type AS type, a.aoi_group AS "group",
           CASE WHEN a.area = 0 THEN NULL ELSE a.area END AS area
    FROM aoi_definitions a JOIN stimulus_names n ON n.study_id = a.study_id AND n.stimulus_id = a.stimulus_id
)"""

AOIS = f"""
WITH {AOI_ROWS_CTE}
SELECT * FROM aoi_rows
"""


def _shoelace(points: str) -> str:
    """Absolute shoelace area of a ring of points scaled to 1920 x 1080: null for null points, 0 below 3."""
    nxt = f"(i % len({points})) + 1"
    term = (
        f"{points}[i].x * 1920 * {points}[{nxt}].y * 1080 - {points}[{nxt}].x * 1920 * {points}[i].y * 1080"
    )
    return (
        f"CASE WHEN {points} IS NULL THEN NULL WHEN len({points}) < 3 THEN 0.0 "
        f"ELSE abs(list_sum(list_transform(range(1, len({points}) + 1), lambda i: {term}))) / 2 END"
    )


AOIS_FROM_TIMELINES = f"""
WITH {STIMULUS_NAMES_CTE}
SELECT a.study_id, a.stimulus_id, coalesce(n.stimulus_name, 'N/A') AS stimulus_name, a.aoi_id, a.name,
       a.aoi_type AS type, a.aoi_group AS "group",
       CASE WHEN a.aoi_type = 'Static' THEN {_shoelace("a.timeline[1].points")} END AS area
FROM aoi_definitions a
LEFT JOIN stimulus_names n ON n.study_id = a.study_id AND n.stimulus_id = a.stimulus_id
WHERE len(a.timeline) > 0
"""

AOI_KEYFRAME_AREA = f"""
WITH kf AS (
    SELECT aoi_id, unnest(timeline) AS k, generate_subscripts(timeline, 1) - 1 AS position FROM aoi_definitions
)
SELECT aoi_id, CAST(position AS INTEGER) AS position, k.ts AS ts, CAST(len(k.points) AS INTEGER) AS n_points,
       {_shoelace("k.points")} AS area_px
FROM kf
"""

AOIS_FILTERED = f"""
WITH {AOI_ROWS_CTE},
top_pair AS (
    SELECT stimulus_id, respondent_id FROM aoi_states GROUP BY ALL
    ORDER BY count(*) DESC, stimulus_id, respondent_id LIMIT 1
)
SELECT * FROM aoi_rows
WHERE stimulus_id = (SELECT stimulus_id FROM top_pair)
  AND aoi_id IN (SELECT aoi_id FROM aoi_states WHERE respondent_id = (SELECT respondent_id FROM top_pair))
"""

AOI_DETAILS = """
WITH logs AS (SELECT DISTINCT ON (result_id) * FROM aoi_states)
SELECT l.result_id, d.study_id, l.aoi_id, l.respondent_id, l.stimulus_id,
       coalesce(len(l.aoi_in_outs) > 0, false) AS has_states,
       CASE WHEN l.result_id IN (SELECT result_id FROM aoi_metrics) THEN l.result_id END AS metrics_result_id
FROM logs l JOIN aoi_definitions d ON d.aoi_id = l.aoi_id
"""

CATALOG_BUILD = """
SELECT 'stimuli' AS table_name, count(*) AS rows
FROM (SELECT unnest(stimuli) AS s FROM studies) WHERE s IS NOT NULL
UNION ALL
SELECT 'segments', count(*) FROM (SELECT unnest(segments) AS g FROM studies) WHERE g IS NOT NULL
UNION ALL
SELECT 'respondents', count(*) FROM respondents
UNION ALL
SELECT 'exposures', count(*) FROM (
    SELECT DISTINCT study_id, respondent_id, sid FROM (
        SELECT study_id, respondent_id, unnest(stimuli_seen) AS sid FROM respondents) WHERE sid IS NOT NULL)
UNION ALL
SELECT 'segment_members', count(*) FROM (
    SELECT DISTINCT study_id, respondent_id, sid FROM (
        SELECT study_id, respondent_id, unnest(segment_ids) AS sid FROM respondents) WHERE sid IS NOT NULL)
UNION ALL
SELECT 'aois', count(*) FROM aoi_definitions
"""

STIMULUS_LOOKUP = f"""
WITH {STUDY_STIMULI_CTE}
SELECT {STIMULUS_SELECT} FROM stimuli_named WHERE relevant ORDER BY study_id, stimulus_id LIMIT 1
"""

SEGMENT_LOOKUP = f"""
WITH {SEGMENTS_CTE}
SELECT study_id, segment_id, segment_name AS name FROM study_segments ORDER BY study_id, segment_id LIMIT 1
"""

AOI_LOOKUP = f"""
WITH {AOI_ROWS_CTE}
SELECT * FROM aoi_rows ORDER BY study_id, aoi_id LIMIT 1
"""
