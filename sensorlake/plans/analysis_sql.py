"""Reference SQL for the analyses across sensors, AOIs and groups (DuckDB over the study tables)."""

from sensorlake.plans.catalog_sql import RESPONDENTS_CTE
from sensorlake.plans.interval_sql import INTERVALS_CTE
from sensorlake.plans.response_sql import STIMULUS_BASELINE_RESPONSE
from sensorlake.plans.signal_sql import CHANNEL_LIST, CHANNELS, SIGNAL_CTE

# All columns but p_value: DuckDB has no t distribution.
GROUP_RESPONSE_TEST = f"""
WITH {RESPONDENTS_CTE},
changes AS ({STIMULUS_BASELINE_RESPONSE}),
responses AS (
    SELECT study_id, respondent_id, stimulus_id, channel, avg(change) AS response
    FROM changes WHERE change IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT study_id, stimulus_id, channel, r."group" AS name, count(*) AS n, avg(response) AS mean, var_samp(response) AS v
    FROM responses JOIN respondent_rows r USING (study_id, respondent_id) WHERE r."group" IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT a.study_id, a.stimulus_id, a.channel, a.name AS group_a, b.name AS group_b, a.n AS n_a, b.n AS n_b,
       a.mean AS mean_a, b.mean AS mean_b, b.mean - a.mean AS difference,
       CASE WHEN a.v + b.v > 0 THEN (b.mean - a.mean) / sqrt(a.v / a.n + b.v / b.n) END AS t_value,
       CASE WHEN a.v + b.v > 0 THEN (a.v / a.n + b.v / b.n) ** 2
            / ((a.v / a.n) ** 2 / (a.n - 1) + (b.v / b.n) ** 2 / (b.n - 1)) END AS df
FROM g a JOIN g b ON a.study_id = b.study_id AND a.stimulus_id = b.stimulus_id AND a.channel = b.channel AND a.name < b.name
"""

AOI_GAZE_RESCORE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
gaze AS (
    SELECT s.study_id, s.respondent_id, s.sensor_id, s.row_no, s.gaze_x AS x, s.gaze_y AS y, i.interval_id AS stimulus_id,
           s.ts_ms - max(i.start_ms) AS at_ms
    FROM signal s JOIN stimulus_intervals i ON i.study_id = s.study_id AND i.respondent_id = s.respondent_id
                                           AND s.ts_ms BETWEEN i.start_ms AND i.end_ms
    WHERE s.gaze_x IS NOT NULL AND s.gaze_y IS NOT NULL
    GROUP BY s.study_id, s.respondent_id, s.sensor_id, s.row_no, s.gaze_x, s.gaze_y, i.interval_id, s.ts_ms
),
frames AS (
    SELECT study_id, stimulus_id, aoi_id, coalesce(aoi_type = 'Static', false) AS static, position, timeline[position].ts AS ts,
           timeline[position].points AS points
    FROM (SELECT *, unnest(range(1, len(timeline) + 1)) AS position FROM aoi_definitions)
),
chosen AS (
    SELECT g.*, f.aoi_id, f.position, f.points
    FROM gaze g JOIN frames f ON f.study_id = g.study_id AND f.stimulus_id = g.stimulus_id
                             AND CASE WHEN f.static THEN f.position = 1 ELSE f.ts <= g.at_ms END
    QUALIFY row_number() OVER (PARTITION BY g.sensor_id, g.row_no, g.stimulus_id, f.aoi_id ORDER BY f.ts DESC, f.position DESC) = 1
),
edges AS (
    SELECT aoi_id, position, points[i].x * 1920 AS x1, points[i].y * 1080 AS y1,
           points[i % len(points) + 1].x * 1920 AS x2, points[i % len(points) + 1].y * 1080 AS y2
    FROM (SELECT *, unnest(range(1, len(points) + 1)) AS i FROM frames WHERE len(points) >= 3)
),
outlined AS (
    SELECT aoi_id, position FROM edges GROUP BY ALL HAVING count(x1) = count(*) AND count(y1) = count(*)
),
scored AS (
    SELECT c.study_id, c.respondent_id, c.aoi_id, c.at_ms,
           bool_or((x2 - x1) * (y - y1) = (x - x1) * (y2 - y1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
           OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS hit
    FROM chosen c JOIN outlined o USING (aoi_id, position) JOIN edges e USING (aoi_id, position)
    GROUP BY c.study_id, c.respondent_id, c.aoi_id, c.at_ms, c.sensor_id, c.row_no
)
SELECT study_id, respondent_id, aoi_id, count(*) AS n_gaze, count(*) FILTER (hit) AS n_hits,
       count(*) FILTER (hit) / count(*) AS hit_share, min(at_ms) FILTER (hit) AS first_hit_ms
FROM scored GROUP BY ALL
"""

SIGNAL_ALIGN_BUILD = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
narrow AS (SELECT study_id, respondent_id, sensor_id, row_no, ts_ms, {CHANNEL_LIST} FROM signal),
long AS (UNPIVOT narrow ON {CHANNEL_LIST} INTO NAME channel VALUE value),
chosen AS (
    SELECT study_id, respondent_id, channel, sensor_id FROM long GROUP BY study_id, respondent_id, channel, sensor_id
    QUALIFY row_number() OVER (PARTITION BY study_id, respondent_id, channel ORDER BY count(*) DESC, sensor_id) = 1
),
reached AS (
    SELECT *, unnest(range(CAST(floor(ts_ms / 100) AS BIGINT), CAST(floor(ts_ms / 100) AS BIGINT) + 12)) AS step
    FROM long SEMI JOIN chosen USING (study_id, respondent_id, channel, sensor_id)
),
latest AS (
    SELECT * FROM reached WHERE ts_ms <= step * 100.0::DOUBLE AND ts_ms > step * 100.0::DOUBLE - 1000
    QUALIFY row_number() OVER (PARTITION BY study_id, respondent_id, channel, step ORDER BY ts_ms DESC, row_no DESC) = 1
),
wide AS (
    SELECT study_id, respondent_id, step, step * 100.0::DOUBLE AS t_ms,
           {", ".join(f"max(value) FILTER (channel = '{c}') AS {c}" for c in CHANNELS)}
    FROM latest GROUP BY ALL
),
shown AS (
    SELECT w.study_id, w.respondent_id, w.step, i.interval_id AS stimulus_id
    FROM wide w JOIN stimulus_intervals i ON i.study_id = w.study_id AND i.respondent_id = w.respondent_id
                                         AND w.t_ms BETWEEN i.start_ms AND i.end_ms
    QUALIFY row_number() OVER (PARTITION BY w.study_id, w.respondent_id, w.step ORDER BY i.start_ms DESC, i.marker_row_no DESC) = 1
)
SELECT study_id, respondent_id, step, t_ms, stimulus_id, {CHANNEL_LIST}
FROM wide LEFT JOIN shown USING (study_id, respondent_id, step)
"""
