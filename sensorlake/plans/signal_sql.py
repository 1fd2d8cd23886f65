"""Reference SQL for the signal jobs (DuckDB over the study tables registered as views).

Clean signal rows, interval cuts and rebasing are written here the plain way:
de-duplicate, join on the respondent with a ``BETWEEN`` condition, and pick
the earliest containing fragment with a window.  The Spark jobs reach the same
rows without a per-sample de-duplication shuffle; the tests compare the two.

NaN is tested through its text form: DuckDB derives "no NaN here" from
Parquet column statistics, which leave NaN out, and would fold ``isnan`` to
false.
"""

from sensorlake.plans.catalog_sql import LARGEST_STUDY_CTE, SEGMENTS_CTE, SKIN_SENSOR_CHOICE_CTE
from sensorlake.plans.interval_sql import INTERVALS_CTE

CHANNELS = ["temp_raw", "temp_filtered", "pupil_left", "pupil_right", "gaze_x", "gaze_y", "gsr_raw", "heart_rate"]
CHANNEL_LIST = ", ".join(CHANNELS)
CLEAN_CHANNELS = ", ".join(f"CASE WHEN (CAST(s.{c} AS VARCHAR) IN ('nan', '-nan')) OR s.{c} = -123456 THEN NULL ELSE s.{c} END AS {c}" for c in CHANNELS)

# Clean signal rows: distinct rows, corrected clocks of equal length, numeric non-negative times.
SIGNAL_CTE = f"""
distinct_samples AS (SELECT DISTINCT ON (sensor_id, row_no) * FROM samples),
distinct_clocks AS (SELECT DISTINCT ON (sensor_id, row_no) * FROM clock_corrections),
sample_counts AS (SELECT sensor_id, count(*) AS n FROM distinct_samples GROUP BY ALL),
clock_counts AS (SELECT sensor_id, count(*) AS n FROM distinct_clocks GROUP BY ALL),
clock_rejected AS (
    SELECT c.sensor_id FROM clock_counts c LEFT JOIN sample_counts s USING (sensor_id) WHERE coalesce(s.n, 0) <> c.n
),
timed AS (
    SELECT s.sensor_id, s.row_no, s.study_id, s.respondent_id,
           CASE WHEN cc.sensor_id IS NOT NULL THEN c.ts_ms ELSE s.ts_ms END AS ts_ms, s.ts_ms AS source_ts_ms,
           {CLEAN_CHANNELS}, s.arrived_at
    FROM distinct_samples s
    LEFT JOIN clock_counts cc ON cc.sensor_id = s.sensor_id
    LEFT JOIN distinct_clocks c ON c.sensor_id = s.sensor_id AND c.row_no = s.row_no
    WHERE s.sensor_id NOT IN (SELECT sensor_id FROM clock_rejected)
),
signal AS (SELECT * FROM timed WHERE ts_ms IS NOT NULL AND NOT (CAST(ts_ms AS VARCHAR) IN ('nan', '-nan')) AND ts_ms >= 0)"""

SIGNAL_SELECT = f"sensor_id, row_no, study_id, respondent_id, ts_ms, source_ts_ms, {CHANNEL_LIST}, arrived_at"


def rebase_cte(name: str, points: str, intervals: str, keys: list[str], group: list[str]) -> str:
    """CTEs ``<name>_frags`` and ``<name>``: each point once per group whose fragments contain it.

    Fragments with a null bound are ignored; the rest are ordered by start
    then end, and ``rebased_ms = ts_ms - start of the earliest containing
    fragment + durations of the fragments before it``.
    """
    part = ", ".join([*keys, *group])
    on = " AND ".join(f"f.{k} = p.{k}" for k in keys)
    gsel = "".join(f", f.{g}" for g in group)
    return f"""
{name}_frags AS (
    SELECT {part}, start_ms, end_ms,
           coalesce(sum(duration_ms) OVER (PARTITION BY {part} ORDER BY start_ms, end_ms, duration_ms
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS frag_offset,
           row_number() OVER (PARTITION BY {part} ORDER BY start_ms, end_ms, duration_ms) AS frag_no
    FROM {intervals}
    WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL AND NOT (CAST(start_ms AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(end_ms AS VARCHAR) IN ('nan', '-nan'))
),
{name} AS (
    SELECT p.*{gsel}, p.ts_ms - f.start_ms + f.frag_offset AS rebased_ms
    FROM {points} p JOIN {name}_frags f ON {on} AND p.ts_ms BETWEEN f.start_ms AND f.end_ms
    QUALIFY row_number() OVER (PARTITION BY p.sensor_id, p.row_no{gsel} ORDER BY f.frag_no) = 1
)"""


SIGNAL_INGEST = f"""
WITH {SIGNAL_CTE}
SELECT {SIGNAL_SELECT} FROM signal
"""

SIGNAL_PROJECT = "SELECT sensor_id, row_no, ts_ms, pupil_left, gaze_x FROM samples"

# What reading back the per-sensor annotated CSV files must give: the distinct sample rows.
DISTINCT_SAMPLE_ROWS = f"""
SELECT DISTINCT ON (sensor_id, row_no) sensor_id, row_no, ts_ms, {CHANNEL_LIST} FROM samples
"""

TRUNCATE_SELECT = f"sensor_id, row_no, study_id, respondent_id, ts_ms, orig_row, {CHANNEL_LIST}"

TRUNCATE_CTE = f"""
{SIGNAL_CTE}, {INTERVALS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY row_no) AS orig_row FROM signal),
cut AS (
    SELECT * FROM stimulus_intervals
    WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL AND NOT (CAST(start_ms AS VARCHAR) IN ('nan', '-nan')) AND NOT (CAST(end_ms AS VARCHAR) IN ('nan', '-nan'))
),
inside AS (
    SELECT * FROM numbered n WHERE EXISTS (
        SELECT 1 FROM cut i WHERE i.study_id = n.study_id AND i.respondent_id = n.respondent_id
          AND n.ts_ms BETWEEN i.start_ms AND i.end_ms)
)"""

TRUNCATE_KEEP = f"""
WITH {TRUNCATE_CTE}
SELECT {TRUNCATE_SELECT} FROM inside
"""

TRUNCATE_DROP = f"""
WITH {TRUNCATE_CTE}
SELECT {TRUNCATE_SELECT} FROM numbered WHERE (sensor_id, row_no) NOT IN (SELECT (sensor_id, row_no) FROM inside)
"""

TRUNCATE_GAP_RUNS = f"""
WITH {TRUNCATE_CTE},
islands AS (
    SELECT sensor_id, orig_row, ts_ms,
           orig_row - row_number() OVER (PARTITION BY sensor_id ORDER BY orig_row) AS island
    FROM inside
),
runs AS (
    SELECT sensor_id, min(orig_row) AS first_orig_row, max(orig_row) AS last_orig_row, count(*) AS n_rows,
           arg_min(ts_ms, orig_row) AS start_ts_ms, arg_max(ts_ms, orig_row) AS end_ts_ms
    FROM islands GROUP BY sensor_id, island
)
SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY first_orig_row) AS run_no, first_orig_row,
       last_orig_row, n_rows, start_ts_ms, end_ts_ms
FROM runs
"""

REBASE_SIGNALS = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
all_intervals AS (
    SELECT study_id, respondent_id, type, interval_id, start_ms, end_ms, duration_ms FROM stimulus_intervals
    UNION ALL SELECT study_id, respondent_id, type, interval_id, start_ms, end_ms, duration_ms FROM scene_intervals
    UNION ALL SELECT study_id, respondent_id, type, interval_id, start_ms, end_ms, duration_ms FROM annotation_intervals
),
{rebase_cte("rebased", "signal", "all_intervals", ["study_id", "respondent_id"], ["type", "interval_id"])}
SELECT study_id, respondent_id, sensor_id, row_no, type, interval_id, ts_ms, rebased_ms FROM rebased
"""

REBASE_TIMESTAMPS = f"""
WITH {INTERVALS_CTE},
top_stimulus AS (
    SELECT interval_id FROM stimulus_intervals WHERE end_ms IS NOT NULL
    GROUP BY interval_id ORDER BY count(*) DESC, interval_id LIMIT 1
),
fragments AS (
    SELECT respondent_id, start_ms, end_ms, duration_ms FROM stimulus_intervals
    WHERE end_ms IS NOT NULL AND interval_id = (SELECT interval_id FROM top_stimulus)
),
times AS (
    SELECT m.sensor_id, m.row_no, m.ts_ms, s.respondent_id
    FROM marker_lines m JOIN single_slide s USING (sensor_id)
),
{rebase_cte("rebased", "times", "fragments", ["respondent_id"], [])}
SELECT respondent_id, sensor_id, row_no, ts_ms, rebased_ms FROM rebased
"""

SAMPLE_RATE = f"""
WITH {SIGNAL_CTE},
gaps AS (
    SELECT sensor_id, study_id, respondent_id,
           ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY row_no) AS gap
    FROM signal
)
SELECT sensor_id, min(study_id) AS study_id, min(respondent_id) AS respondent_id, count(*) AS n_rows,
       median(gap) AS median_gap_ms, CASE WHEN median(gap) = 0 THEN NULL ELSE 1000 / median(gap) END AS rate_hz
FROM gaps GROUP BY sensor_id
"""

SKIN_TEMPERATURE_CALIBRATE = """
SELECT sensor_id, row_no, temp_raw, temp_raw * 1.0 + 90 AS temp_f, (temp_raw * 1.0 + 90 - 30) / 2 AS temp_c_approx,
       (temp_raw * 1.0 + 90 - 32) * 5 / 9 AS temp_c_exact
FROM (SELECT DISTINCT ON (sensor_id, row_no) * FROM samples)
WHERE temp_raw IS NOT NULL AND NOT (CAST(temp_raw AS VARCHAR) IN ('nan', '-nan')) AND temp_raw <> -123456
"""


def skin_rows_cte(gain: float = 1.0) -> str:
    """``skin_rows``: calibrated rows of each respondent's chosen skin sensor (approximate Celsius)."""
    f = f"(s.temp_raw * {gain} + 90)"
    return f"""
skin_rows AS (
    SELECT s.study_id, s.respondent_id, s.sensor_id, s.row_no, s.ts_ms, {f} AS temp_f, ({f} - 30) / 2 AS temp_c
    FROM signal s WHERE s.sensor_id IN (SELECT sensor_id FROM skin_choice)
)"""


SKIN_CTE = f"{SIGNAL_CTE}, {SKIN_SENSOR_CHOICE_CTE}, {skin_rows_cte()}"

SKIN_TEMPERATURE_FLOW = f"""
WITH {SKIN_CTE}
SELECT * FROM skin_rows
"""

OUTPUT_VALIDATION = f"""
WITH {SKIN_CTE},
per AS (SELECT respondent_id, count(*) AS n, count(temp_c) AS n_values FROM skin_rows GROUP BY ALL),
checked AS (
    SELECT r.study_id, r.respondent_id,
           CASE WHEN p.n IS NULL THEN 'no_rows' WHEN p.n_values = 0 THEN 'no_channel' END AS reason
    FROM respondents r LEFT JOIN per p USING (respondent_id)
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""


def _gain_rows(gain: float) -> str:
    f = f"(s.temp_raw * {gain} + 90)"
    return (f"SELECT s.study_id, s.respondent_id, s.sensor_id, s.row_no, s.ts_ms, {f} AS temp_f, "
            f"({f} - 30) / 2 AS temp_c FROM signal s WHERE s.sensor_id IN (SELECT sensor_id FROM skin_choice)")


DERIVED_SIGNAL_OVERWRITE = f"""
WITH {SIGNAL_CTE}, {SKIN_SENSOR_CHOICE_CTE}, {LARGEST_STUDY_CTE},
gain1 AS ({_gain_rows(1.0)}),
gain2 AS ({_gain_rows(2.0)}),
gain5 AS ({_gain_rows(5.0)}),
run2 AS (SELECT * FROM gain2 WHERE study_id = (SELECT study_id FROM largest_study))
SELECT 'skin_temp' AS flow, CAST(1 AS INTEGER) AS run, * FROM gain1
WHERE respondent_id NOT IN (SELECT respondent_id FROM run2)
UNION ALL SELECT 'skin_temp', CAST(2 AS INTEGER), * FROM run2
UNION ALL SELECT 'skin_temp_f', CAST(3 AS INTEGER), * FROM gain5
UNION ALL SELECT 'skin_temp_f', CAST(3 AS INTEGER), * FROM gain5
"""

STIMULUS_SKIN_CTE = f"""
{SKIN_CTE}, {INTERVALS_CTE},
closed AS (SELECT * FROM stimulus_intervals WHERE end_ms IS NOT NULL),
{rebase_cte("skin_rebased", "skin_rows", "closed", ["study_id", "respondent_id"], ["interval_id"])},
stimulus_skin AS (
    SELECT study_id, respondent_id, interval_id AS stimulus_id, count(*) AS n_samples, avg(temp_c) AS mean_temp_c,
           max(rebased_ms) AS last_rebased_ms
    FROM skin_rebased GROUP BY ALL
)"""

STIMULUS_SKIN_TEMPERATURE = f"""
WITH {STIMULUS_SKIN_CTE}
SELECT * FROM stimulus_skin
"""

SEGMENT_STIMULUS_SKIN_TEMPERATURE = f"""
WITH {STIMULUS_SKIN_CTE}, {SEGMENTS_CTE}
SELECT m.study_id, m.segment_id, k.stimulus_id, count(*) AS n_respondents, sum(k.n_samples) AS n_samples,
       avg(k.mean_temp_c) AS mean_temp_c
FROM stimulus_skin k
JOIN segment_members m ON m.study_id = k.study_id AND m.respondent_id = k.respondent_id
GROUP BY ALL
"""

STIMULUS_PUPIL_METRICS_WRITE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
closed AS (SELECT * FROM stimulus_intervals WHERE end_ms IS NOT NULL),
per_interval AS (
    SELECT i.study_id, i.respondent_id, i.marker_row_no, i.interval_id AS stimulus_id, i.start_ms AS ts_ms,
           count(s.sensor_id) AS n_samples, avg(s.pupil_left) AS mean_pupil_left,
           avg(s.pupil_right) AS mean_pupil_right
    FROM closed i
    LEFT JOIN signal s ON s.study_id = i.study_id AND s.respondent_id = i.respondent_id
                      AND s.ts_ms BETWEEN i.start_ms AND i.end_ms
    GROUP BY ALL
)
SELECT study_id, respondent_id,
       row_number() OVER (PARTITION BY study_id, respondent_id ORDER BY ts_ms, stimulus_id) AS seq,
       stimulus_id, ts_ms, n_samples, mean_pupil_left, mean_pupil_right
FROM per_interval
"""

STIMULUS_SIGNAL_BINS = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
{rebase_cte("rebased", "signal", "stimulus_intervals", ["study_id", "respondent_id"], ["interval_id"])}
SELECT study_id, interval_id AS stimulus_id, CAST(floor(rebased_ms / 1000.0) AS BIGINT) AS bin,
       count(DISTINCT respondent_id) AS n_respondents, count(pupil_left) AS n_values,
       avg(pupil_left) AS mean_pupil_left
FROM rebased GROUP BY ALL
"""

SCENE_PUPIL_RESPONSE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
scenes AS (SELECT * FROM scene_intervals WHERE start_ms < end_ms),
n_frag AS (
    SELECT study_id, respondent_id, interval_id AS scene_id, count(*) AS n_fragments FROM scenes GROUP BY ALL
),
inside AS (
    SELECT DISTINCT c.study_id, c.respondent_id, c.interval_id AS scene_id, s.sensor_id, s.row_no, s.pupil_left,
           s.pupil_right
    FROM signal s JOIN scenes c ON c.study_id = s.study_id AND c.respondent_id = s.respondent_id
                               AND s.ts_ms BETWEEN c.start_ms AND c.end_ms
),
stats AS (
    SELECT study_id, respondent_id, scene_id, count(pupil_left) AS n_values, avg(pupil_left) AS mean_pupil_left,
           avg(pupil_right) AS mean_pupil_right
    FROM inside GROUP BY ALL
)
SELECT n.study_id, n.respondent_id, n.scene_id, n.n_fragments, coalesce(s.n_values, 0) AS n_values,
       s.mean_pupil_left, s.mean_pupil_right
FROM n_frag n LEFT JOIN stats s USING (study_id, respondent_id, scene_id)
"""

ANNOTATION_HEART_RATE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
n_iv AS (SELECT study_id, name, count(*) AS n_intervals FROM annotation_intervals GROUP BY ALL),
inside AS (
    SELECT DISTINCT a.study_id, a.name, s.sensor_id, s.row_no, s.heart_rate
    FROM signal s JOIN annotation_intervals a ON a.study_id = s.study_id AND a.respondent_id = s.respondent_id
                                             AND s.ts_ms BETWEEN a.start_ms AND a.end_ms
    WHERE s.heart_rate IS NOT NULL
),
stats AS (SELECT study_id, name, count(*) AS n_samples, avg(heart_rate) AS mean_heart_rate FROM inside GROUP BY ALL)
SELECT n.study_id, n.name, n.n_intervals, coalesce(s.n_samples, 0) AS n_samples, s.mean_heart_rate
FROM n_iv n LEFT JOIN stats s USING (study_id, name)
"""

ANNOTATION_STIMULUS_OVERLAP = f"""
WITH {INTERVALS_CTE},
a AS (SELECT * FROM annotation_kept WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL),
s AS (SELECT * FROM stimulus_intervals WHERE start_ms IS NOT NULL AND end_ms IS NOT NULL),
pairs AS (
    SELECT a.study_id, a.respondent_id, a.annotation_id, a.name AS annotation_name,
           a.start_ms AS a_start_ms, a.end_ms AS a_end_ms, s.interval_id AS stimulus_id, s.start_ms AS s_start_ms,
           s.end_ms AS s_end_ms, least(a.end_ms, s.end_ms) - greatest(a.start_ms, s.start_ms) AS overlap_ms
    FROM a JOIN s ON s.study_id = a.study_id AND s.respondent_id = a.respondent_id
)
SELECT * FROM pairs WHERE overlap_ms >= 0
"""

SENSOR_COVERAGE = f"""
WITH {SIGNAL_CTE},
raw AS (SELECT sensor_id, count(*) AS n_raw FROM samples GROUP BY ALL),
dist AS (
    SELECT sensor_id, count(*) AS n_distinct, count(*) FILTER (WHERE (CAST(ts_ms AS VARCHAR) IN ('nan', '-nan'))) AS n_nan_ts,
           count(*) FILTER (WHERE ts_ms < 0) AS n_negative_ts,
           min(ts_ms) FILTER (WHERE NOT (CAST(ts_ms AS VARCHAR) IN ('nan', '-nan'))) AS first_ts_ms,
           max(ts_ms) FILTER (WHERE NOT (CAST(ts_ms AS VARCHAR) IN ('nan', '-nan'))) AS last_ts_ms
    FROM distinct_samples GROUP BY ALL
),
clean AS (SELECT sensor_id, count(*) AS n_clean FROM signal GROUP BY ALL)
SELECT s.sensor_id, coalesce(r.n_raw, 0) AS n_raw, coalesce(d.n_distinct, 0) AS n_distinct,
       coalesce(d.n_nan_ts, 0) AS n_nan_ts, coalesce(d.n_negative_ts, 0) AS n_negative_ts, d.first_ts_ms,
       d.last_ts_ms, c.n IS NOT NULL AS has_clock,
       coalesce(c.n IS NOT NULL AND c.n <> coalesce(d.n_distinct, 0), false) AS clock_mismatch,
       coalesce(k.n_clean, 0) AS n_clean
FROM sensors s
LEFT JOIN raw r USING (sensor_id) LEFT JOIN dist d USING (sensor_id) LEFT JOIN clock_counts c USING (sensor_id)
LEFT JOIN clean k USING (sensor_id)
"""

LATE_SAMPLE_REPORT = """
WITH rows AS (SELECT DISTINCT ON (sensor_id, row_no) * FROM samples WHERE NOT (CAST(ts_ms AS VARCHAR) IN ('nan', '-nan'))),
delays AS (
    SELECT r.sensor_id, r.study_id, r.respondent_id,
           (epoch_us(r.arrived_at) - epoch_us(s.recording_start)) / 1e6 - r.ts_ms / 1000 AS delay_s
    FROM rows r LEFT JOIN sensors s USING (sensor_id)
),
per AS (
    SELECT sensor_id, min(study_id) AS study_id, min(respondent_id) AS respondent_id, count(*) AS n_rows,
           count(*) FILTER (WHERE delay_s > 3600) AS n_late, max(delay_s) AS max_delay_s
    FROM delays GROUP BY sensor_id
)
SELECT * FROM per WHERE n_late > 0
"""

SAMPLE_DUPLICATE_REPORT = """
WITH variants AS (SELECT *, count(*) AS copies FROM samples GROUP BY ALL),
keys AS (
    SELECT sensor_id, row_no, sum(copies) AS n_rows, count(*) AS n_variants FROM variants GROUP BY sensor_id, row_no
)
SELECT sensor_id, count(*) AS n_repeated_keys, sum(n_rows - 1) AS n_extra_rows,
       count(*) FILTER (WHERE n_variants > 1) AS n_conflicting_keys
FROM keys WHERE n_rows > 1 GROUP BY sensor_id
"""

RESPONDENT_SESSION_SUMMARY = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
iv AS (SELECT respondent_id, count(*) AS n, sum(duration_ms) AS ms FROM stimulus_intervals GROUP BY ALL),
ns AS (SELECT respondent_id, count(*) AS n FROM sensors WHERE respondent_id IS NOT NULL GROUP BY ALL),
sg AS (SELECT respondent_id, count(*) AS n, min(ts_ms) AS lo, max(ts_ms) AS hi FROM signal GROUP BY ALL)
SELECT r.study_id, r.respondent_id, coalesce(iv.n, 0) AS n_stimulus_intervals, coalesce(iv.ms, 0.0) AS stimulus_ms,
       coalesce(ns.n, 0) AS n_sensors, coalesce(sg.n, 0) AS n_signal_rows, sg.lo AS first_ts_ms, sg.hi AS last_ts_ms,
       sl.recording_start
FROM respondents r
LEFT JOIN iv USING (respondent_id) LEFT JOIN ns USING (respondent_id) LEFT JOIN sg USING (respondent_id)
LEFT JOIN single_slide sl ON sl.study_id = r.study_id AND sl.respondent_id = r.respondent_id
"""

# Exact distinct respondent counts: a valid answer for the approximate reach query.
STIMULUS_REACH = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE}
SELECT i.study_id, i.interval_id AS stimulus_id, CAST(count(DISTINCT i.respondent_id) AS DOUBLE) AS approx_respondents
FROM stimulus_intervals i
WHERE EXISTS (SELECT 1 FROM signal s WHERE s.study_id = i.study_id AND s.respondent_id = i.respondent_id
                AND s.ts_ms BETWEEN i.start_ms AND i.end_ms)
GROUP BY ALL
"""

RESPONDENT_STIMULUS_COVERAGE = f"""
WITH {SIGNAL_CTE}, {INTERVALS_CTE},
closed AS (
    SELECT study_id, respondent_id, interval_id AS stimulus_id, marker_row_no, start_ms, end_ms
    FROM stimulus_intervals
    WHERE end_ms IS NOT NULL AND NOT (CAST(start_ms AS VARCHAR) IN ('nan', '-nan'))
      AND NOT (CAST(end_ms AS VARCHAR) IN ('nan', '-nan')) AND start_ms <= end_ms
),
gaps AS (
    SELECT sensor_id, study_id, respondent_id, row_no, ts_ms,
           ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY row_no) AS gap
    FROM signal
),
rates AS (
    SELECT sensor_id, min(study_id) AS study_id, min(respondent_id) AS respondent_id, median(gap) AS med
    FROM gaps GROUP BY sensor_id
),
per AS (
    SELECT c.study_id, c.respondent_id, c.stimulus_id, c.marker_row_no, g.sensor_id, count(*) AS n,
           sum(CASE WHEN g.ts_ms - g.gap BETWEEN c.start_ms AND c.end_ms AND g.gap >= 0 AND g.gap <= 2 * r.med
                    THEN g.gap ELSE 0 END) AS covered
    FROM gaps g
    JOIN closed c ON c.study_id = g.study_id AND c.respondent_id = g.respondent_id
                 AND g.ts_ms BETWEEN c.start_ms AND c.end_ms
    JOIN rates r ON r.sensor_id = g.sensor_id
    GROUP BY ALL
)
SELECT c.study_id, c.respondent_id, c.stimulus_id, c.marker_row_no, r.sensor_id, c.start_ms, c.end_ms,
       coalesce(p.n, 0) AS n_samples, coalesce(p.covered, 0.0) AS covered_ms,
       CASE WHEN c.end_ms - c.start_ms > 0 THEN coalesce(p.covered, 0.0) / (c.end_ms - c.start_ms) END AS coverage
FROM closed c
JOIN rates r ON r.study_id = c.study_id AND r.respondent_id = c.respondent_id
LEFT JOIN per p ON p.study_id = c.study_id AND p.respondent_id = c.respondent_id AND p.stimulus_id = c.stimulus_id
               AND p.marker_row_no = c.marker_row_no AND p.sensor_id = r.sensor_id
"""

SEGMENT_SIGNAL_QUALITY = f"""
WITH {SIGNAL_CTE}, {SEGMENTS_CTE},
gaps AS (SELECT sensor_id, ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY row_no) AS gap FROM signal),
rates AS (
    SELECT sensor_id, count(*) AS n_clean,
           CASE WHEN median(gap) = 0 THEN NULL ELSE 1000 / median(gap) END AS rate_hz
    FROM gaps GROUP BY sensor_id
),
counts AS (
    SELECT d.sensor_id, count(*) AS n_rows,
           count(*) FILTER (WHERE NOT (CAST(d.ts_ms AS VARCHAR) IN ('nan', '-nan'))
                              AND (epoch_us(d.arrived_at) - epoch_us(s.recording_start)) / 1e6 - d.ts_ms / 1000 > 3600)
               AS n_late
    FROM distinct_samples d LEFT JOIN sensors s ON s.sensor_id = d.sensor_id
    GROUP BY d.sensor_id
),
kinds AS (
    SELECT sensor_id, respondent_id, coalesce(device, name) AS sensor_kind FROM sensors
    WHERE source_type = 'Sensor' AND device IS DISTINCT FROM 'R Analysis'
),
per_sensor AS (
    SELECT k.respondent_id, k.sensor_kind, c.n_rows, c.n_late, r.n_clean, r.rate_hz
    FROM kinds k JOIN counts c USING (sensor_id) LEFT JOIN rates r USING (sensor_id)
),
members AS (SELECT DISTINCT study_id, segment_id, respondent_id FROM segment_members WHERE respondent_id IS NOT NULL)
SELECT m.study_id, m.segment_id, p.sensor_kind, count(DISTINCT m.respondent_id) AS n_respondents,
       count(*) AS n_sensors, sum(p.n_rows) AS n_rows, sum(coalesce(p.n_clean, 0)) AS n_clean, sum(p.n_late) AS n_late,
       sum(coalesce(p.n_clean, 0)) / sum(p.n_rows) AS clean_share, sum(p.n_late) / sum(p.n_rows) AS late_share,
       median(p.rate_hz) AS median_rate_hz
FROM members m JOIN per_sensor p ON p.respondent_id = m.respondent_id
GROUP BY m.study_id, m.segment_id, p.sensor_kind
"""
