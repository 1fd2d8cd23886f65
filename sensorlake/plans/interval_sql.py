"""Reference SQL for the interval jobs (DuckDB over the study tables registered as views).

The common table expressions here are reused by the signal and AOI reference
SQL, which cut signals by these intervals.
"""

from sensorlake.plans.catalog_sql import STUDY_STIMULI_CTE

# Respondents' one slide-event sensor, paired media markers, scene and annotation intervals.
INTERVALS_CTE = f"""
{STUDY_STIMULI_CTE},
slide_sensors AS (
    SELECT s.sensor_id, s.study_id, s.respondent_id, s.recording_start
    FROM sensors s JOIN respondents r ON r.study_id = s.study_id AND r.respondent_id = s.respondent_id
    WHERE s.name = 'SlideEvents'
),
single_slide AS (
    SELECT * FROM slide_sensors
    WHERE (study_id, respondent_id) IN (
        SELECT (study_id, respondent_id) FROM slide_sensors GROUP BY study_id, respondent_id HAVING count(*) = 1)
),
marker_lines AS (SELECT DISTINCT ON (sensor_id, row_no) * FROM markers),
media_lines AS (
    SELECT m.*, sl.study_id, sl.respondent_id, sr.stimulus_id,
           row_number() OVER (PARTITION BY m.sensor_id, m.source_stimulus_name, m.slide_event ORDER BY m.row_no) AS n
    FROM marker_lines m
    JOIN single_slide sl ON sl.sensor_id = m.sensor_id
    JOIN seen_relevant sr ON sr.study_id = sl.study_id AND sr.respondent_id = sl.respondent_id
                         AND sr.name = m.source_stimulus_name
    WHERE m.slide_event IN ('StartMedia', 'EndMedia')
),
stimulus_intervals AS (
    SELECT st.study_id, st.respondent_id, 'Stimulus' AS type, st.stimulus_id AS interval_id,
           st.source_stimulus_name AS name, st.ts_ms AS start_ms, en.ts_ms AS end_ms, en.ts_ms - st.ts_ms AS duration_ms,
           CAST(NULL AS VARCHAR) AS parent_id, '' AS parent_name, '' AS text, st.row_no AS marker_row_no
    FROM media_lines st
    LEFT JOIN media_lines en ON en.sensor_id = st.sensor_id AND en.source_stimulus_name = st.source_stimulus_name
                            AND en.slide_event = 'EndMedia' AND en.n = st.n
    WHERE st.slide_event = 'StartMedia'
),
scene_intervals AS (
    SELECT x.study_id, x.respondent_id, 'Scene' AS type, x.scene_id AS interval_id, x.name,
           f.fragment_start AS start_ms, f.fragment_end AS end_ms, f.fragment_duration AS duration_ms,
           x.parent_id, x.parent_name, '' AS text, f.fragment_id
    FROM expected_scenes x JOIN scene_fragments f ON f.respondent_id = x.respondent_id AND f.scene_id = x.scene_id
    UNION ALL
    SELECT x.study_id, x.respondent_id, 'Scene', x.scene_id, x.name, 0.0, 0.0, 0.0, x.parent_id, x.parent_name, '',
           CAST(NULL AS BIGINT)
    FROM expected_scenes x
    WHERE x.respondent_id IN (SELECT respondent_id FROM scene_fragments)
      AND NOT EXISTS (SELECT 1 FROM scene_fragments f WHERE f.respondent_id = x.respondent_id AND f.scene_id = x.scene_id)
),
annotation_targets AS (
    SELECT DISTINCT study_id, respondent_id, stimulus_id, target_name FROM (
        SELECT study_id, respondent_id, stimulus_id,
               CASE WHEN coalesce(contains(type, '_SCENE'), false) THEN concat_ws('|', parent_name, name)
                    ELSE name END AS target_name
        FROM seen_relevant
        UNION ALL
        SELECT study_id, respondent_id, scene_id, concat_ws('|', parent_name, name) FROM expected_scenes)
),
annotation_fragments AS (
    SELECT annotation_id, study_id, name, unnest(fragments) AS f, generate_subscripts(fragments, 1) AS pos
    FROM annotations
),
annotation_kept AS (
    SELECT a.annotation_id, a.study_id, a.name, a.pos, a.f.stimulus_id AS stimulus_id,
           a.f.respondent_id AS respondent_id, a.f.text AS text, a.f.range_start AS start_ms,
           a.f.range_end AS end_ms, t.target_name
    FROM annotation_fragments a
    JOIN annotation_targets t ON t.study_id = a.study_id AND t.respondent_id = a.f.respondent_id
                             AND t.stimulus_id = a.f.stimulus_id
    WHERE a.f IS NOT NULL
),
annotation_groups AS (
    SELECT study_id, respondent_id, stimulus_id, name,
           CAST(row_number() OVER (PARTITION BY study_id, respondent_id
                                   ORDER BY min_n, min_id, min_pos) AS VARCHAR) AS interval_id
    FROM (
        SELECT study_id, respondent_id, stimulus_id, name,
               arg_min(TRY_CAST(annotation_id AS DOUBLE), (TRY_CAST(annotation_id AS DOUBLE), annotation_id, pos)) AS min_n,
               arg_min(annotation_id, (TRY_CAST(annotation_id AS DOUBLE), annotation_id, pos)) AS min_id,
               arg_min(pos, (TRY_CAST(annotation_id AS DOUBLE), annotation_id, pos)) AS min_pos
        FROM annotation_kept GROUP BY ALL)
),
annotation_intervals AS (
    SELECT k.study_id, k.respondent_id, 'Annotation' AS type, g.interval_id, k.name, k.start_ms, k.end_ms,
           k.end_ms - k.start_ms AS duration_ms, k.stimulus_id AS parent_id, k.target_name AS parent_name,
           coalesce(k.text, '') AS text
    FROM annotation_kept k JOIN annotation_groups g USING (study_id, respondent_id, stimulus_id, name)
)"""

INTERVAL_SELECT = "study_id, respondent_id, type, interval_id, name, start_ms, end_ms, duration_ms, parent_id, " \
    "parent_name, text"

STIMULUS_INTERVALS = f"""
WITH {INTERVALS_CTE}
SELECT * FROM stimulus_intervals
"""

SCENE_INTERVALS = f"""
WITH {INTERVALS_CTE}
SELECT * FROM scene_intervals
"""

ANNOTATION_INTERVALS = f"""
WITH {INTERVALS_CTE}
SELECT * FROM annotation_intervals
"""

INTERVAL_BUILD = f"""
WITH {INTERVALS_CTE},
all_intervals AS (
    SELECT {INTERVAL_SELECT} FROM stimulus_intervals
    UNION ALL SELECT {INTERVAL_SELECT} FROM scene_intervals
    UNION ALL SELECT {INTERVAL_SELECT} FROM annotation_intervals
)
SELECT *, row_number() OVER (PARTITION BY study_id, respondent_id
                             ORDER BY start_ms NULLS LAST, end_ms NULLS LAST, type, interval_id, name) AS seq
FROM all_intervals
"""

ANNOTATION_EVENTS_WRITE = f"""
WITH {INTERVALS_CTE}
SELECT study_id, respondent_id, start_ms AS ts_ms, name AS event_name, text AS description FROM annotation_intervals
"""

STIMULUS_EXPOSURE_COUNTS = f"""
WITH {INTERVALS_CTE},
exposed AS (SELECT study_id, stimulus_id, count(*) AS n FROM exposures GROUP BY ALL),
with_iv AS (
    SELECT study_id, interval_id AS stimulus_id, count(DISTINCT respondent_id) AS n_resp, count(*) AS n_iv
    FROM stimulus_intervals GROUP BY ALL
)
SELECT s.study_id, s.stimulus_id, coalesce(e.n, 0) AS n_exposed, coalesce(w.n_resp, 0) AS n_with_interval,
       coalesce(w.n_iv, 0) AS n_intervals
FROM study_stimuli s
LEFT JOIN exposed e ON e.study_id = s.study_id AND e.stimulus_id = s.stimulus_id
LEFT JOIN with_iv w ON w.study_id = s.study_id AND w.stimulus_id = s.stimulus_id
"""

MARKER_QUALITY = f"""
WITH {INTERVALS_CTE},
slide AS (SELECT sensor_id, study_id, respondent_id FROM sensors WHERE name = 'SlideEvents'),
raw_counts AS (SELECT sensor_id, count(*) AS n_raw FROM markers WHERE sensor_id IN (SELECT sensor_id FROM slide)
               GROUP BY ALL),
lines AS (SELECT * FROM marker_lines WHERE sensor_id IN (SELECT sensor_id FROM slide)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, source_stimulus_name, slide_event ORDER BY row_no) AS n
    FROM lines WHERE slide_event IN ('StartMedia', 'EndMedia')
),
unpaired AS (
    SELECT st.sensor_id, count(*) AS n_unpaired
    FROM numbered st
    WHERE st.slide_event = 'StartMedia' AND NOT EXISTS (
        SELECT 1 FROM numbered en WHERE en.sensor_id = st.sensor_id AND en.slide_event = 'EndMedia'
          AND en.source_stimulus_name = st.source_stimulus_name AND en.n = st.n)
    GROUP BY ALL
),
starts AS (
    SELECT l.sensor_id, l.source_stimulus_name, s.study_id, s.respondent_id
    FROM lines l JOIN slide s USING (sensor_id) WHERE l.slide_event = 'StartMedia'
),
unknown AS (
    SELECT st.sensor_id, count(*) AS n_unknown,
           count(*) FILTER (WHERE EXISTS (
               SELECT 1 FROM seen_relevant sr WHERE sr.study_id = st.study_id AND sr.respondent_id = st.respondent_id
                 AND lower(trim(sr.name)) = lower(trim(st.source_stimulus_name)))) AS n_near
    FROM starts st
    WHERE NOT EXISTS (
        SELECT 1 FROM seen_relevant sr WHERE sr.study_id = st.study_id AND sr.respondent_id = st.respondent_id
          AND sr.name = st.source_stimulus_name)
    GROUP BY ALL
),
counts AS (
    SELECT sensor_id, count(*) AS n_lines, count(*) FILTER (WHERE slide_event = 'StartMedia') AS n_starts,
           count(*) FILTER (WHERE slide_event = 'EndMedia') AS n_ends
    FROM lines GROUP BY ALL
)
SELECT s.sensor_id, s.respondent_id, c.n_lines, r.n_raw - c.n_lines AS n_repeated, c.n_starts, c.n_ends,
       coalesce(u.n_unpaired, 0) AS n_unpaired_starts, coalesce(k.n_unknown, 0) AS n_unknown,
       coalesce(k.n_near, 0) AS n_near
FROM slide s JOIN counts c USING (sensor_id) JOIN raw_counts r USING (sensor_id)
LEFT JOIN unpaired u USING (sensor_id) LEFT JOIN unknown k USING (sensor_id)
"""
