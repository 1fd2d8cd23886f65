"""Reference SQL for responses to stimuli, the signal export and withdrawals (DuckDB over the study tables)."""

from sensorlake.plans.catalog_sql import RESPONDENTS_CTE, SEGMENTS_CTE, SKIN_SENSOR_CHOICE_CTE
from sensorlake.plans.interval_sql import INTERVALS_CTE
from sensorlake.plans.signal_sql import CHANNEL_LIST, CHANNELS, SIGNAL_CTE, STIMULUS_SKIN_CTE, skin_rows_cte

INTERVAL_CHANNEL_SUMMARY = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
fragments AS (
    SELECT study_id, respondent_id, type, interval_id, name, start_ms, end_ms FROM stimulus_intervals
    UNION ALL SELECT study_id, respondent_id, type, interval_id, name, start_ms, end_ms FROM scene_intervals
              WHERE fragment_id IS NOT NULL
    UNION ALL SELECT study_id, respondent_id, type, interval_id, name, start_ms, end_ms FROM annotation_intervals
),
inside AS (
    SELECT DISTINCT f.study_id, f.respondent_id, f.type, f.interval_id, f.name, s.sensor_id, s.row_no, {CHANNEL_LIST}
    FROM signal s JOIN fragments f ON f.study_id = s.study_id AND f.respondent_id = s.respondent_id
                                  AND s.ts_ms BETWEEN f.start_ms AND f.end_ms
),
long AS (UNPIVOT inside ON {CHANNEL_LIST} INTO NAME channel VALUE value)
SELECT study_id, respondent_id, type, interval_id, name, channel, count(value) AS n_values, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM long GROUP BY ALL
"""

LEVEL_LIST = ", ".join(c for c in CHANNELS if not c.startswith("gaze"))

STIMULUS_BASELINE_RESPONSE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
near AS (
    SELECT i.study_id, i.respondent_id, i.marker_row_no, i.interval_id AS stimulus_id, i.start_ms,
           s.ts_ms >= i.start_ms AS during, {LEVEL_LIST}
    FROM signal s JOIN stimulus_intervals i ON i.study_id = s.study_id AND i.respondent_id = s.respondent_id
                                           AND s.ts_ms BETWEEN i.start_ms - 500 AND i.end_ms
),
long AS (UNPIVOT near ON {LEVEL_LIST} INTO NAME channel VALUE value)
SELECT study_id, respondent_id, marker_row_no, channel, stimulus_id, start_ms,
       count(*) FILTER (NOT during) AS n_baseline, count(*) FILTER (during) AS n_response,
       avg(value) FILTER (NOT during) AS baseline_mean, avg(value) FILTER (during) AS response_mean,
       avg(value) FILTER (during) - avg(value) FILTER (NOT during) AS change
FROM long GROUP BY ALL HAVING count(*) FILTER (during) > 0
"""


def _stimulus_rows(run: int, gain: float) -> str:
    """Rows of one run per stimulus: the calibrated rows inside at least one showing, once per stimulus."""
    f = f"(s.temp_raw * {gain} + 90)"
    return f"""
    SELECT DISTINCT CAST({run} AS INTEGER) AS run, s.study_id, s.respondent_id, i.interval_id AS stimulus_id, s.sensor_id,
           s.row_no, s.ts_ms, {f} AS temp_f, ({f} - 30) / 2 AS temp_c
    FROM signal s JOIN stimulus_intervals i ON i.study_id = s.study_id AND i.respondent_id = s.respondent_id
                                           AND s.ts_ms BETWEEN i.start_ms AND i.end_ms
    WHERE s.sensor_id IN (SELECT sensor_id FROM skin_choice)"""


STIMULUS_SENSOR_STORE = f"""
WITH {SIGNAL_CTE}, {SKIN_SENSOR_CHOICE_CTE}, {skin_rows_cte()}, {INTERVALS_CTE},
second AS ({_stimulus_rows(2, 2.0)}),
third AS ({_stimulus_rows(3, 5.0)}),
first_stimulus AS (SELECT study_id, respondent_id, min(stimulus_id) AS stimulus_id FROM second GROUP BY ALL)
SELECT CAST(1 AS INTEGER) AS run, study_id, respondent_id, CAST(NULL AS VARCHAR) AS stimulus_id, sensor_id, row_no, ts_ms,
       temp_f, temp_c FROM skin_rows
UNION ALL SELECT * FROM second ANTI JOIN first_stimulus USING (study_id, respondent_id, stimulus_id)
UNION ALL SELECT * FROM third SEMI JOIN first_stimulus USING (study_id, respondent_id, stimulus_id)
"""

SEGMENT_SENSOR_BUILD = f"""
WITH {STIMULUS_SKIN_CTE}, {SEGMENTS_CTE},
per_member AS (
    SELECT study_id, respondent_id, interval_id AS stimulus_id, CAST(floor(rebased_ms / 1000) AS BIGINT) AS bin,
           avg(temp_c) AS temp_c
    FROM skin_rebased WHERE temp_c IS NOT NULL GROUP BY ALL
)
SELECT p.study_id, m.segment_id, p.stimulus_id, p.bin, p.bin * 1000.0 AS ts_ms, avg(p.temp_c) AS mean_temp_c,
       count(*) AS n_respondents
FROM per_member p JOIN segment_members m ON m.study_id = p.study_id AND m.respondent_id = p.respondent_id
GROUP BY ALL
"""

SIGNAL_EXPORT = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE}, {RESPONDENTS_CTE},
shown AS (
    SELECT s.sensor_id, s.row_no, i.interval_id AS stimulus_id, i.name AS stimulus_name, s.ts_ms - i.start_ms AS stimulus_ms
    FROM signal s JOIN stimulus_intervals i ON i.study_id = s.study_id AND i.respondent_id = s.respondent_id
                                           AND s.ts_ms BETWEEN i.start_ms AND i.end_ms
    QUALIFY row_number() OVER (PARTITION BY s.sensor_id, s.row_no ORDER BY i.start_ms DESC, i.marker_row_no DESC) = 1
)
SELECT st.study_name, s.respondent_id, r.name AS respondent_name, r."group" AS respondent_group, s.sensor_id, s.row_no,
       s.ts_ms, h.stimulus_id, h.stimulus_name, h.stimulus_ms, {CHANNEL_LIST}
FROM signal s LEFT JOIN shown h ON h.sensor_id = s.sensor_id AND h.row_no = s.row_no
LEFT JOIN studies st ON st.study_id = s.study_id
LEFT JOIN respondent_rows r ON r.study_id = s.study_id AND r.respondent_id = s.respondent_id
"""


def _removed(table: str, respondent: bool = False, sensor: bool = False) -> str:
    gone = " OR ".join(["coalesce(respondent_id IN (SELECT id FROM gone), false)"] * respondent
                       + ["coalesce(sensor_id IN (SELECT sensor_id FROM gone_sensors), false)"] * sensor)
    return f"SELECT '{table}' AS table_name, count(*) FILTER ({gone}) AS n_removed, count(*) FILTER (NOT ({gone})) AS n_left FROM {table}"


RESPONDENT_WITHDRAWAL = f"""
WITH {SIGNAL_CTE},
signals AS (SELECT * FROM signal),
gone AS (SELECT min(respondent_id) AS id FROM respondents GROUP BY study_id),
gone_sensors AS (SELECT sensor_id FROM sensors WHERE respondent_id IN (SELECT id FROM gone)),
fragments AS (SELECT unnest(fragments).respondent_id AS respondent_id FROM annotations)
{_removed("respondents", respondent=True)}
UNION ALL {_removed("sensors", respondent=True, sensor=True)}
UNION ALL {_removed("samples", respondent=True, sensor=True)}
UNION ALL {_removed("clock_corrections", sensor=True)}
UNION ALL {_removed("markers", sensor=True)}
UNION ALL {_removed("scene_fragments", respondent=True)}
UNION ALL {_removed("fragments", respondent=True).replace("'fragments'", "'annotations'")}
UNION ALL {_removed("aoi_states", respondent=True)}
UNION ALL {_removed("aoi_metrics", respondent=True)}
UNION ALL {_removed("signals", respondent=True, sensor=True)}
"""
