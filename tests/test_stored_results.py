"""What jobs leave in storage: read back and compared with what they return."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from oracle import _rows, data_dir
from sensorlake.plans import aoi_jobs, catalog_jobs, sharing, withdrawal
from sensorlake.schemas import AOI_METRICS
from sensorlake.sources.tables import StudyTables


def test_metric_records_hold_the_published_values(spark, scratch):
    base = data_dir("odd")
    for job, holder in ((aoi_jobs.aoi_metrics_publish, "respondent_id"), (aoi_jobs.segment_aoi_metrics_publish, "segment_id")):
        out = f"{scratch}/{holder}"
        rows = job(spark, base, out).collect()
        records = [json.loads(r.value) for r in spark.read.text(f"{out}/records").collect()]
        got = [(r["aoiDefinition"]["id"], r["segment"]["id"], *[r["stats"][m] for m in AOI_METRICS]) for r in records]
        assert _rows(got) == _rows((r.aoi_id, r[holder], *[r[m] for m in AOI_METRICS]) for r in rows)
    rejected = spark.read.parquet(f"{scratch}/respondent_id/rejected").collect()
    assert {r.reason for r in rejected} <= {"too_many_rows", "unknown_aoi"}


def test_a_second_withdrawal_removes_nothing(spark, scratch):
    base = data_dir("odd")
    ids = [StudyTables(spark, base).respondents.agg(F.min("respondent_id")).first()[0]]
    first = {r.table_name: r for r in withdrawal.respondent_withdrawal(spark, base, ids, f"{scratch}/a").collect()}
    left = StudyTables(spark, f"{scratch}/a", signals=f"{scratch}/a/signals")
    again = withdrawal.respondent_withdrawal(spark, left, ids, f"{scratch}/b").collect()
    assert first["respondents"].n_removed == 1
    assert [(r.n_removed, r.n_left) for r in again] == [(0, first[r.table_name].n_left) for r in again]


def test_a_withdrawal_leaves_nothing_of_the_withdrawn(spark, scratch):
    base = data_dir("odd")
    tables = StudyTables(spark, base)
    gone = tables.respondents.agg(F.min("respondent_id")).first()[0]
    sensors = [r.sensor_id for r in tables.sensors.filter(F.col("respondent_id") == gone).collect()]
    withdrawal.respondent_withdrawal(spark, base, [gone], scratch).collect()
    folders = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.parquet").load(scratch).select("path").collect()
    assert folders and sensors
    for path in (r.path for r in folders):
        assert gone not in path
        text = spark.read.parquet(path).select(F.to_json(F.struct("*")).alias("row"))
        assert not text.filter(F.regexp_like("row", F.lit("|".join([gone, *sensors])))).take(1), path


def test_a_shared_copy_joins_like_the_original_and_tells_nobody(spark, scratch):
    tables = StudyTables(spark, data_dir("odd"))
    sharing.study_share_copy(spark, tables, scratch).collect()
    copy = {name: spark.read.parquet(f"{scratch}/{name}.parquet") for name in ("respondents", "sensors", "samples", "annotations")}

    def matches(sensors, samples):
        return _rows(map(tuple, sensors.join(samples, ["sensor_id", "respondent_id"]).groupBy("name").count().collect()))

    assert matches(copy["sensors"], copy["samples"]) == matches(tables.sensors, tables.samples)
    assert not {"label", "recording_start", "data_path", "settings", "arrived_at"} & {c for t in copy.values() for c in t.columns}
    assert {k for r in copy["respondents"].collect() for k in r.variables or {}} <= {"Group"}
    assert "text" not in copy["annotations"].schema["fragments"].dataType.elementType.names


def test_unknown_ids_fail_or_warn(spark):
    base = data_dir("sf0.001")
    study = catalog_jobs.study_list(spark, base).first().study_id
    with pytest.raises(LookupError):
        catalog_jobs.stimulus_lookup(spark, base, study, "no such stimulus")
    with pytest.raises(LookupError):
        catalog_jobs.segment_lookup(spark, base, study, "no such segment")
    with pytest.warns(UserWarning, match="no AOI"):
        assert catalog_jobs.aoi_lookup(spark, base, study, "no such AOI").count() == 0
