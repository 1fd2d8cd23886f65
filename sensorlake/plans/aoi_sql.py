"""Reference SQL for the AOI jobs (DuckDB over the study tables registered as views).

State logs are flattened with ``unnest`` and their runs found with ``lag`` and
``lead`` over each log ordered by row number, the textbook formulation the
Spark jobs are checked against.
"""

from sensorlake.plans.catalog_sql import SEGMENTS_CTE
from sensorlake.plans.signal_sql import SIGNAL_CTE, rebase_cte

METRICS = [
    "dwell_count", "dwell_time_ms", "fix_count", "ttff_ms", "revisit_count", "mouse_click_count",
    "mouse_hover_ms", "first_fix_duration_ms", "respondent_ratio", "area_px",
]
METRIC_LIST = ", ".join(METRICS)
# NaN is tested through its text form (see signal_sql): statistics-based folding would hide it.
CLEAN_METRICS = ", ".join(
    f"CASE WHEN CAST(d.{m} AS VARCHAR) IN ('nan', '-nan') OR d.{m} = -123456 THEN NULL ELSE d.{m} END AS {m}"
    for m in METRICS
)

AOI_CTE = """
logs AS (SELECT DISTINCT ON (result_id) * FROM aoi_states),
flat AS (
    SELECT result_id, respondent_id, aoi_id, stimulus_id, e.row_number AS row_no,
           e.timestamp + start_media_offset AS ts_ms, e.active_aoi AS active, e.gaze_in_aoi AS gaze_in,
           e.mouse_in_aoi AS mouse_in, e.mouse_down AS mouse_down
    FROM (SELECT *, unnest(aoi_in_outs) AS e FROM logs)
    WHERE e IS NOT NULL
),
first_active AS (SELECT result_id, min(row_no) AS first_row FROM flat WHERE active GROUP BY ALL),
trimmed AS (SELECT f.* FROM flat f JOIN first_active a USING (result_id) WHERE f.row_no >= a.first_row),
gaze_transitions AS (
    SELECT result_id, respondent_id, aoi_id, row_no, ts_ms, gaze_in FROM (
        SELECT *, lag(gaze_in) OVER w AS prev, row_number() OVER w AS k
        FROM trimmed WINDOW w AS (PARTITION BY result_id ORDER BY row_no))
    WHERE k = 1 OR gaze_in IS DISTINCT FROM prev
),
mouse_rows AS (
    SELECT result_id, respondent_id, aoi_id, row_no, 'transition' AS kind, ts_ms, mouse_in, mouse_down FROM (
        SELECT *, lag(mouse_in) OVER w AS prev, row_number() OVER w AS k
        FROM trimmed WINDOW w AS (PARTITION BY result_id ORDER BY row_no))
    WHERE k = 1 OR mouse_in IS DISTINCT FROM prev
    UNION ALL
    SELECT result_id, respondent_id, aoi_id, row_no, 'click', ts_ms, mouse_in, mouse_down FROM trimmed WHERE mouse_down
),
mouse_events AS (
    SELECT result_id, respondent_id, aoi_id, row_no, kind,
           row_number() OVER (PARTITION BY result_id
                              ORDER BY ts_ms, row_no, CASE kind WHEN 'transition' THEN 0 ELSE 1 END) AS seq,
           ts_ms, mouse_in, mouse_down
    FROM mouse_rows
),
run_starts AS (
    SELECT result_id, row_no, ts_ms, act FROM (
        SELECT *, coalesce(active, false) AS act,
               lag(coalesce(active, false)) OVER (PARTITION BY result_id ORDER BY row_no) AS prev
        FROM trimmed)
    WHERE prev IS NULL OR act <> prev
),
runs AS (
    SELECT result_id, row_no, start_ms, end_ms FROM (
        SELECT result_id, row_no, act, ts_ms AS start_ms,
               lead(ts_ms) OVER (PARTITION BY result_id ORDER BY row_no) AS end_ms
        FROM run_starts)
    WHERE act
),
activity_rows AS (
    SELECT l.result_id, l.respondent_id, l.aoi_id, l.stimulus_id, r.row_no, r.start_ms, r.end_ms
    FROM logs l JOIN runs r USING (result_id)
    UNION ALL
    SELECT result_id, respondent_id, aoi_id, stimulus_id, NULL, NULL, NULL FROM logs
    WHERE result_id NOT IN (SELECT result_id FROM runs)
),
stimulus_names AS (
    SELECT DISTINCT study_id, s.stimulus_id, s.name
    FROM (SELECT study_id, unnest(stimuli) AS s FROM studies) WHERE s IS NOT NULL
),
activity AS (
    SELECT x.result_id, coalesce(d.study_id, r.study_id) AS study_id, x.respondent_id, x.aoi_id,
           row_number() OVER (PARTITION BY x.result_id ORDER BY x.row_no NULLS LAST) AS seq, 'AOI' AS type,
           d.name, x.start_ms, x.end_ms,
           CASE WHEN x.end_ms IS NULL THEN 0.0 ELSE x.end_ms - x.start_ms END AS duration_ms,
           coalesce(d.stimulus_id, x.stimulus_id) AS parent_id, n.name AS parent_name,
           CAST(NULL AS VARCHAR) AS text
    FROM activity_rows x
    LEFT JOIN aoi_definitions d ON d.aoi_id = x.aoi_id
    LEFT JOIN respondents r ON r.respondent_id = x.respondent_id
    LEFT JOIN stimulus_names n ON n.study_id = coalesce(d.study_id, r.study_id)
                              AND n.stimulus_id = coalesce(d.stimulus_id, x.stimulus_id)
),
active_time AS (
    SELECT result_id, min(study_id) AS study_id, min(respondent_id) AS respondent_id, min(aoi_id) AS aoi_id,
           count(start_ms) AS n_runs, sum(duration_ms) AS active_ms, min(start_ms) AS first_active_ms
    FROM activity GROUP BY result_id
)"""

FLAT_SELECT = "result_id, respondent_id, aoi_id, row_no, ts_ms, active, gaze_in, mouse_in, mouse_down"

AOI_STATE_FLATTEN = f"""
WITH {AOI_CTE}
SELECT {FLAT_SELECT} FROM flat
"""

AOI_STATE_FILE_SCAN = f"""
WITH {AOI_CTE}
SELECT result_id, row_no, ts_ms, active, gaze_in, mouse_in, mouse_down FROM flat
"""

AOI_TRIM_INACTIVE = f"""
WITH {AOI_CTE}
SELECT {FLAT_SELECT} FROM trimmed
"""

AOI_GAZE_TRANSITIONS = f"""
WITH {AOI_CTE}
SELECT * FROM gaze_transitions
"""

AOI_MOUSE_EVENTS = f"""
WITH {AOI_CTE}
SELECT * FROM mouse_events
"""

AOI_ACTIVITY_BUILD = f"""
WITH {AOI_CTE}
SELECT * FROM activity
"""

AOI_ACTIVE_TIME = f"""
WITH {AOI_CTE}
SELECT * FROM active_time
"""

AOI_GAZE_ENTRIES = f"""
WITH {AOI_CTE},
g AS (
    SELECT result_id, count(*) AS n, min(ts_ms) AS first_ms FROM gaze_transitions WHERE gaze_in GROUP BY ALL
),
c AS (SELECT result_id, count(*) AS n FROM mouse_events WHERE kind = 'click' GROUP BY ALL)
SELECT l.result_id, l.respondent_id, l.aoi_id, coalesce(g.n, 0) AS gaze_entries, g.first_ms AS first_gaze_ms,
       coalesce(c.n, 0) AS clicks
FROM logs l LEFT JOIN g USING (result_id) LEFT JOIN c USING (result_id)
"""

SEGMENT_AOI_ACTIVITY = f"""
WITH {AOI_CTE}, {SEGMENTS_CTE},
per_member AS (
    SELECT respondent_id, aoi_id, sum(active_ms) AS active_ms, max(n_runs) AS max_runs
    FROM active_time GROUP BY ALL
)
SELECT m.study_id, m.segment_id, p.aoi_id, count(*) AS n_respondents,
       count(*) FILTER (WHERE p.max_runs > 0) AS n_active, avg(p.active_ms) AS mean_active_ms
FROM segment_members m JOIN per_member p ON p.respondent_id = m.respondent_id
GROUP BY ALL
"""

AOI_REBASE_SIGNALS = f"""
WITH {AOI_CTE}, {SIGNAL_CTE},
fragments AS (
    SELECT respondent_id, aoi_id, start_ms, end_ms, duration_ms FROM activity
    WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL
),
points AS (SELECT respondent_id, sensor_id, row_no, ts_ms FROM signal),
{rebase_cte("rebased", "points", "fragments", ["respondent_id"], ["aoi_id"])}
SELECT respondent_id, aoi_id, sensor_id, row_no, ts_ms, rebased_ms FROM rebased
"""

AOI_RESPONDENT_METRICS = f"""
WITH {AOI_CTE}
SELECT l.result_id, l.aoi_id, l.respondent_id, l.stimulus_id, {", ".join(f"m.{c}" for c in METRICS)}
FROM logs l JOIN aoi_metrics m USING (result_id)
"""

AOI_METRICS_PUBLISH = f"""
WITH d AS (SELECT DISTINCT * FROM aoi_metrics),
g AS (SELECT aoi_id, respondent_id, count(*) AS n FROM d GROUP BY ALL)
SELECT d.aoi_id, d.respondent_id, a.study_id, {CLEAN_METRICS}
FROM d JOIN g USING (aoi_id, respondent_id) JOIN aoi_definitions a ON a.aoi_id = d.aoi_id
WHERE g.n = 1
"""

EXPORT_AOI_METRICS = f"""
WITH d AS (SELECT DISTINCT * FROM aoi_metrics)
SELECT s.study_name, d.result_id, r.label AS respondent_label, a.name AS aoi_name, {CLEAN_METRICS}
FROM d JOIN respondents r ON r.respondent_id = d.respondent_id
LEFT JOIN studies s ON s.study_id = r.study_id
LEFT JOIN aoi_definitions a ON a.aoi_id = d.aoi_id
"""

AOI_DWELL_SUMMARY = """
WITH clean AS (
    SELECT aoi_id, respondent_id,
           CASE WHEN CAST(dwell_time_ms AS VARCHAR) IN ('nan', '-nan') OR dwell_time_ms = -123456 THEN NULL
                ELSE dwell_time_ms END AS dwell,
           CASE WHEN CAST(ttff_ms AS VARCHAR) IN ('nan', '-nan') OR ttff_ms = -123456 THEN NULL ELSE ttff_ms END AS ttff
    FROM aoi_metrics
),
per AS (SELECT aoi_id, respondent_id, avg(dwell) AS dwell, avg(ttff) AS ttff FROM clean GROUP BY ALL)
SELECT a.study_id, a.stimulus_id, p.aoi_id, a.name AS aoi_name, count(*) AS n_respondents,
       count(p.dwell) AS n_dwell, avg(p.dwell) AS mean_dwell_time_ms, count(p.ttff) AS n_ttff, avg(p.ttff) AS mean_ttff_ms
FROM per p JOIN aoi_definitions a ON a.aoi_id = p.aoi_id
GROUP BY a.study_id, a.stimulus_id, p.aoi_id, a.name
"""

SEGMENT_AOI_METRICS_PUBLISH = f"""
WITH {SEGMENTS_CTE},
published AS ({AOI_METRICS_PUBLISH})
SELECT p.study_id, m.segment_id, p.aoi_id, count(*) AS n_respondents, {", ".join(f"avg(p.{m}) AS {m}" for m in METRICS)},
       min(a.updated_date) AS updated_date
FROM published p JOIN segment_members m ON m.study_id = p.study_id AND m.respondent_id = p.respondent_id
JOIN aoi_definitions a ON a.aoi_id = p.aoi_id
GROUP BY ALL
"""
