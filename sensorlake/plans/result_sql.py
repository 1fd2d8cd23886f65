"""Reference SQL (DuckDB) of the result store: what each respondent's results hold."""

from __future__ import annotations

from sensorlake.plans import aoi_sql, interval_sql, signal_sql
from sensorlake.schemas import AOI_METRICS

DERIVED_RESULTS_STORE = f"""
WITH results AS (
    SELECT respondent_id, 'signals' AS kind, temp_c IS NOT NULL AS has_value FROM ({signal_sql.SKIN_TEMPERATURE_FLOW})
    UNION ALL SELECT respondent_id, 'events', true FROM ({interval_sql.ANNOTATION_EVENTS_WRITE})
    UNION ALL SELECT respondent_id, 'metrics', coalesce(mean_pupil_left, mean_pupil_right) IS NOT NULL
    FROM ({signal_sql.STIMULUS_PUPIL_METRICS_WRITE})
    UNION ALL SELECT respondent_id, 'aoi_metrics', coalesce({', '.join(AOI_METRICS)}) IS NOT NULL
    FROM ({aoi_sql.AOI_METRICS_PUBLISH})
),
counted AS (SELECT respondent_id, kind, count(*) AS n, bool_or(has_value) AS has_value FROM results GROUP BY ALL)
SELECT r.study_id, r.respondent_id, k.kind,
       CASE WHEN c.n IS NULL THEN 'no_rows' WHEN NOT c.has_value THEN 'no_channel' END AS reason,
       CASE WHEN c.has_value THEN c.n ELSE 0 END AS n_rows
FROM respondents r CROSS JOIN (VALUES ('signals'), ('events'), ('metrics'), ('aoi_metrics')) k (kind)
LEFT JOIN counted c ON c.respondent_id = r.respondent_id AND c.kind = k.kind
"""
