"""Delivered files: readers, imports, repeated appends and column descriptions, on small files that the tests write."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import _rows
from sensorlake.sinks.tables import write_derived


def put(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if isinstance(content, dict):
        pq.write_table(pa.table(content), path)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(content)


def test_a_repeated_append_changes_nothing(spark, scratch):
    rows = spark.createDataFrame([("s", "r1", 1.0), ("s", "r1", 1.0), ("s", "r2", None)], "study_id string, respondent_id string, x double")

    def stored():
        table = spark.read.schema("x double, run_id string, study_id string, flow string, respondent_id string").parquet(scratch)
        return _rows((r.respondent_id, r.x, r.run_id) for r in table.collect())

    once = [("r1", 1.0, "a"), ("r1", 1.0, "a"), ("r2", None, "a")]
    for _ in range(2):
        write_derived(rows, scratch, "flow", overwrite=False, run_id="a")
        assert stored() == _rows(once)
    write_derived(rows, scratch, "flow", overwrite=False, run_id="b/2")
    assert len(stored()) == 6
    # A run that was stopped after some of its files had been moved into the table: there is no record of it.
    write_derived(rows.filter("respondent_id = 'r2'").withColumn("run_id", F.lit("c")), scratch, "flow", overwrite=False)
    write_derived(rows, scratch, "flow", overwrite=False, run_id="c")
    assert len(stored()) == 9


def delivery(root, study, stimuli, sensors, signals, metrics):
    base = f"{root}/study_id={study}"
    put(f"{base}/part=manifest/m.json", json.dumps({"id": study, "name": "S", "stimuli": [{"id": s} for s in stimuli]}))
    put(f"{base}/part=sensors/respondent_id=r/list.json", json.dumps([{"name": s} for s in sensors]))
    for sensor, values in signals.items():
        put(f"{base}/part=signals/sensor_id={sensor}/x.parquet", {"Timestamp": values})
    for result, value in metrics.items():
        put(f"{base}/part=aoi_metrics/result_id={result}/aoi_id=a/respondent_id=r/m.csv", f"dwell_count\n{value}\n")
