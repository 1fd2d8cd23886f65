"""Jobs whose result has no single SQL statement: approximations, widened columns, files and streams.

Each is checked against a brute-force answer built in Python from the same
tables, an exact round trip, or the batch job it must equal.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.operators import signals
from sensorlake.plans import aoi_jobs, catalog_jobs, signal_jobs
from sensorlake.schemas import SIGNAL_COLUMNS, TABLES
from sensorlake.sinks.tables import write_derived
from sensorlake.sources.tables import StudyTables
from sensorlake.streaming.jobs import signal_ingest_stream


def _rank_ok(sorted_values, value, exact_rank, slack):
    """True when ``value`` sits at a rank within ``slack`` of ``exact_rank`` (1-based) in ``sorted_values``."""
    lo = sum(1 for v in sorted_values if v < value) + 1
    hi = sum(1 for v in sorted_values if v <= value)
    return lo - slack <= exact_rank <= hi + slack


def test_sample_rate_approx_within_rank_tolerance(spark):
    base = data_dir("odd")
    approx = {r.sensor_id: r for r in signal_jobs.sample_rate_approx(spark, base).collect()}
    clean = signal_jobs.clean(StudyTables(spark, base)).select("sensor_id", "row_no", "ts_ms").collect()
    by_sensor = {}
    for r in clean:
        by_sensor.setdefault(r.sensor_id, []).append((r.row_no, r.ts_ms))
    assert set(approx) == set(by_sensor)
    for sid, rows in by_sensor.items():
        rows.sort()
        gaps = sorted(b[1] - a[1] for a, b in zip(rows, rows[1:]))
        got = approx[sid]
        assert got.n_rows == len(rows)
        if not gaps:
            assert got.median_gap_ms is None and got.rate_hz is None
            continue
        slack = max(1, math.ceil(0.01 * len(gaps)))
        assert _rank_ok(gaps, got.median_gap_ms, (len(gaps) + 1) / 2, slack)
        if got.median_gap_ms != 0:
            assert got.rate_hz == pytest.approx(1000.0 / got.median_gap_ms)


def test_temperature_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    got = {(r.study_id, r.stimulus_id): r for r in signal_jobs.stimulus_temperature_quantiles(spark, base).collect()}
    t = StudyTables(spark, base)
    temps = signal_jobs.skin_temperature_rows(t).filter(F.col("temp_c").isNotNull())
    iv = signal_jobs.closed_stimulus_intervals(t)
    pairs = temps.alias("s").join(
        iv.alias("i"),
        (F.col("s.study_id") == F.col("i.study_id")) & (F.col("s.respondent_id") == F.col("i.respondent_id"))
        & F.col("s.ts_ms").between(F.col("i.start_ms"), F.col("i.end_ms")),
    ).select("i.study_id", F.col("i.interval_id").alias("stimulus_id"), "s.sensor_id", "s.row_no", "s.temp_c").distinct()
    values = {}
    for r in pairs.collect():
        values.setdefault((r.study_id, r.stimulus_id), []).append(r.temp_c)
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].n_values == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(vs, getattr(got[key], col), max(1, math.ceil(q * n)), slack)


def test_respondent_variables_widen_every_key_but_group(spark):
    base = data_dir("odd")
    df = catalog_jobs.respondent_variables(spark, base)
    raw = pq.read_table(os.path.join(base, "respondents.parquet")).to_pylist()
    keys = sorted({k for r in raw for k, _ in (r["variables"] or []) if k is not None and k != "Group"})
    assert df.columns == ["study_id", "respondent_id", *keys]
    got = {r.respondent_id: r.asDict() for r in df.collect()}
    for r in raw:
        variables = dict(r["variables"] or [])
        for k in keys:
            assert got[r["respondent_id"]][k] == variables.get(k)


def test_sensor_metadata_types_and_one_row_per_sensor(spark):
    base = data_dir("odd")
    df = catalog_jobs.sensor_metadata(spark, base)
    sensors = pq.read_table(os.path.join(base, "sensors.parquet")).to_pylist()
    assert df.count() == len(sensors)
    assert "" not in df.columns
    parsed = {s["sensor_id"]: json.loads(s["settings"]) if s["settings"] else {} for s in sensors}
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    for row in df.collect():
        src = parsed[row.sensor_id] or {}
        for k, t in types.items():
            if k == "sensor_id" or k not in src or src[k] is None:
                continue
            v = getattr(row, k)
            if t in ("bigint", "double"):
                assert v == pytest.approx(float(src[k]))
            elif t == "boolean":
                assert v == src[k]
            elif t == "array<string>":
                assert [x if isinstance(x, str) else json.dumps(x) for x in src[k]] == list(v)


def test_metadata_groups_nest_metrics_in_order(spark):
    df = aoi_jobs.aoi_metadata_groups(spark, data_dir("sf0.001"))
    rows = df.collect()
    assert rows
    seen = []
    for r in rows:
        doc = json.loads(r.json)
        assert doc["Group"] == r.Group and doc["Group description"] == r["Group description"]
        names = [m["Name"] for m in doc["Metrics"]]
        assert names
        seen += names
    assert sorted(seen) == sorted(TABLES["aoi_metrics"].fieldNames()[3:])


def test_da_export_uses_semicolons_and_decimal_commas(spark):
    base = data_dir("odd")
    lines = aoi_jobs.export_csv_da(spark, base)
    rows = aoi_jobs.export_table(StudyTables(spark, base)).collect()
    text = [r.line for r in lines.collect()]
    data = [x for x in text if not x.startswith(("#", "﻿#", '"Study Name"'))]
    assert len(data) == len(rows)
    assert any(x.startswith('"Study Name";') for x in text)
    metrics = [c for x in data for c in x.split(";")[4:] if c != "NA"]
    assert metrics and all(c.replace(",", "", 1).lstrip("-").isdigit() for c in metrics)
    assert any("," in c for c in metrics)


def test_overwrite_replaces_only_written_targets_and_reruns_are_idempotent(spark, scratch):
    a = spark.createDataFrame([("st", "r1", 1), ("st", "r2", 2)], "study_id string, respondent_id string, v int")
    b = spark.createDataFrame([("st", "r1", 10)], "study_id string, respondent_id string, v int")
    write_derived(a, scratch, "f")
    write_derived(a, scratch, "g")
    write_derived(b, scratch, "f")
    write_derived(b, scratch, "f")
    stored = spark.read.parquet(scratch)
    got = sorted((r.flow, r.respondent_id, r.v) for r in stored.collect())
    assert got == [("f", "r1", 10), ("f", "r2", 2), ("g", "r1", 1), ("g", "r2", 2)]
    write_derived(b, scratch, "f", overwrite=False)
    assert spark.read.parquet(scratch).filter("flow = 'f' AND respondent_id = 'r1'").count() == 2


def _row_key(row):
    """Sort key for rows that may hold nulls."""
    return tuple((v is None, "" if v is None else v) for v in row)


def _write_slices(df, order, folder, parts):
    """Split ``df`` into ``parts`` slices by ``order`` and write each as its own Parquet folder."""
    tagged = df.withColumn("__slice", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        tagged.filter(F.col("__slice") == i).drop("__slice").write.parquet(f"{folder}/slice_{i:02d}")


def test_signal_stream_equals_batch_ingest_across_restarts(spark, scratch):
    base = data_dir("sf0.001")
    t = StudyTables(spark, base)
    src = f"{scratch}/source"
    _write_slices(t.samples.filter("row_no % 2 = 0"), F.col("arrived_at"), src + "/a", 2)
    q = signal_ingest_stream(spark, f"{src}/*/*", t.clock_corrections, f"{scratch}/out")
    q.awaitTermination()
    _write_slices(t.samples.filter("row_no % 2 = 1"), F.col("arrived_at"), src + "/b", 2)
    _write_slices(t.samples.limit(50), F.col("arrived_at"), src + "/c", 1)
    for _ in range(2):
        q = signal_ingest_stream(spark, f"{src}/*/*", t.clock_corrections, f"{scratch}/out")
        q.awaitTermination()
    got = signal_jobs.read_signal_table(spark, f"{scratch}/out/table")
    want, want_quarantine = signals.ingest(t.samples, t.clock_corrections)
    assert sorted(got.collect(), key=_row_key) == sorted(want.collect(), key=_row_key)
    got_quarantine = signal_jobs.read_quarantine(spark, f"{scratch}/out/table")

    def nan_named(rows):
        return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows),
                      key=_row_key)

    assert nan_named(got_quarantine.collect()) == nan_named(want_quarantine.collect())
