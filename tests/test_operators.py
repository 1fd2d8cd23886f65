"""Operator tests on small inputs built here: worked examples, laws and properties."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from oracle import data_dir
from sensorlake.functions.geometry import polygon_area
from sensorlake.functions.values import decode_gender, plain_number_string
from sensorlake.operators import aoi, catalog, intervals, ordered, ranges, signals
from sensorlake.plans import signal_jobs
from sensorlake.schemas import TABLES
from sensorlake.session import TASK_ROWS, shuffle_width
from sensorlake.sinks.tables import write_partitioned
from sensorlake.sources.tables import read_stored
from sensorlake.streaming.incremental import run_incremental


def _area(spark, pts, width=1.0, height=1.0):
    schema = "pts array<struct<x double, y double>>"
    df = spark.createDataFrame([(pts,)], schema)
    return df.select(polygon_area("pts", width, height).alias("a")).first().a


def test_polygon_area_square_flat_and_degenerate(spark):
    square = [(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (0.0, 5.0)]
    assert _area(spark, square) == pytest.approx(25.0)
    assert _area(spark, [(0.0, 0.0), (1.0, 1.0), (2.0, 2.0)]) == pytest.approx(0.0)
    assert _area(spark, [(0.0, 0.0), (1.0, 1.0)]) == 0.0
    assert _area(spark, None) is None
    assert _area(spark, [(0.0, 0.0), (0.5, 0.0), (0.5, 0.5)], 1920, 1080) == pytest.approx(0.125 * 1920 * 1080)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.floats(0, 1), st.floats(0, 1)), min_size=3, max_size=8), st.integers(0, 7))
def test_polygon_area_ignores_start_vertex_and_direction(spark, pts, shift):
    k = shift % len(pts)
    base = _area(spark, pts)
    assert _area(spark, pts[k:] + pts[:k]) == pytest.approx(base, abs=1e-9)
    assert _area(spark, list(reversed(pts))) == pytest.approx(base, abs=1e-9)


def test_decode_gender_maps_only_exact_codes(spark):
    df = spark.createDataFrame([("0",), ("1",), ("4",), ("2",), (" 1",), ("female",), (None,)], "g string")
    got = [r.d for r in df.select(decode_gender("g").alias("d")).collect()]
    assert got == ["MALE", "FEMALE", "OTHER", "2", " 1", "female", None]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(allow_nan=True, allow_infinity=True, width=64), min_size=1, max_size=40))
def test_plain_number_text_round_trips_without_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_number_string("x").alias("s")).collect():
        back = float(r.s)
        assert back == r.x or (math.isnan(back) and math.isnan(r.x))
        if math.isfinite(r.x):
            assert "E" not in r.s


def test_media_markers_pair_by_position(spark):
    rows = [
        ("s1", 0, "StartSlide", 0.0, "A"), ("s1", 1, "StartMedia", 1.2, "A"), ("s1", 2, "EndMedia", 4036.6, "A"),
        ("s1", 3, "StartMedia", 4038.1, "A"), ("s1", 4, "EndMedia", 8046.0, "A"), ("s1", 5, "StartMedia", 9000.0, "B"),
    ]
    df = spark.createDataFrame(rows, "sensor_id string, row_no long, slide_event string, ts_ms double, "
                                     "source_stimulus_name string")
    got = sorted((r.marker_row_no, r.start_ms, r.end_ms) for r in intervals.pair_media_markers(df).collect())
    assert got == [(1, 1.2, 4036.6), (3, 4038.1, 8046.0), (5, 9000.0, None)]
    assert [round(e - s, 1) for _, s, e in got[:2]] == [4035.4, 4007.9]


def _states(spark, offset, states, result_id=1):
    """An AOI state log made up for the test: ``states`` are (timestamp, active, gaze, mouse_in, mouse_down)."""
    elems = [Row(row_number=i, timestamp=float(t), mouse_down=md, mouse_in_aoi=mi, gaze_in_aoi=g, active_aoi=a)
             for i, (t, a, g, mi, md) in enumerate(states)]
    return spark.createDataFrame(
        [(result_id, "stim", "resp", "aoi", float(offset), float(offset) + 10000.0, elems)], TABLES["aoi_states"]
    )


def test_gaze_transitions_and_activation_runs_example(spark):
    states = [(0, True, False, False, False), (1452, True, True, True, True), (2000, False, False, False, False),
              (4026, True, False, False, False), (5280, True, True, False, True), (5742, True, False, False, False),
              (6026, False, False, False, False)]
    logs = _states(spark, 44639, states)
    trimmed = aoi.trim_inactive(aoi.flatten_states(logs))
    gaze = [(r.ts_ms, r.gaze_in) for r in aoi.gaze_transitions(trimmed).orderBy("row_no").collect()]
    assert gaze == [(44639.0, False), (46091.0, True), (46639.0, False), (49919.0, True), (50381.0, False)]
    runs = sorted((r.start_ms, r.end_ms) for r in aoi.activation_runs(trimmed).collect())
    assert runs == [(44639.0, 46639.0), (48665.0, 50665.0)]
    mouse = [(r.ts_ms, r.kind) for r in aoi.mouse_events(trimmed).orderBy("seq").collect()]
    assert mouse == [(44639.0, "transition"), (46091.0, "transition"), (46091.0, "click"),
                     (46639.0, "transition"), (49919.0, "click")]


def test_never_active_and_unclosed_logs(spark):
    defs = spark.createDataFrame([], TABLES["aoi_definitions"])
    studies = spark.createDataFrame([], TABLES["studies"])
    resp = spark.createDataFrame([], TABLES["respondents"])
    never = _states(spark, 100, [(0, False, False, False, False), (5, False, True, False, False)], result_id=1)
    empty = spark.createDataFrame([(2, "stim", "resp", "aoi", 0.0, 1.0, None)], TABLES["aoi_states"])
    open_run = _states(spark, 0, [(0, False, False, False, False), (7, True, False, False, False)], result_id=3)
    logs = never.unionByName(empty).unionByName(open_run)
    rows = {r.result_id: r for r in aoi.activity_intervals(logs, defs, studies, resp).collect()}
    assert (rows[1].start_ms, rows[1].end_ms, rows[1].duration_ms) == (None, None, 0.0)
    assert (rows[2].start_ms, rows[2].end_ms, rows[2].duration_ms) == (None, None, 0.0)
    assert (rows[3].start_ms, rows[3].end_ms, rows[3].duration_ms) == (7.0, None, 0.0)


def test_rebase_concatenates_fragments(spark):
    frags = spark.createDataFrame(
        [("r", "Stimulus", "s", 6075.691, 13478.691, 7403.0), ("r", "Stimulus", "s", 18440.691, 25209.691, 6769.0)],
        "respondent_id string, type string, interval_id string, start_ms double, end_ms double, duration_ms double",
    )
    points = spark.createDataFrame(
        [("r", "x", 1, 6075.691), ("r", "x", 2, 18440.691), ("r", "x", 3, 15000.0)],
        "respondent_id string, sensor_id string, row_no long, ts_ms double",
    )
    for broadcast_rows in (ranges.DEFAULT_BROADCAST_ROWS, 0):
        out = ranges.rebase(points, frags, ["respondent_id"], ["type", "interval_id"], broadcast_rows=broadcast_rows,
                            bin_ms=1000.0)
        got = sorted((r.row_no, round(r.rebased_ms, 6)) for r in out.collect())
        assert got == [(1, 0.0), (2, 7403.0)]
    kept = ranges.rebase(points, frags.filter("start_ms < 10000"), ["respondent_id"], [], outside="keep")
    assert sorted((r.row_no, round(r.rebased_ms, 3)) for r in kept.collect()) == [(1, 0.0), (2, 18440.691),
                                                                                   (3, 15000.0)]
    nulled = ranges.rebase(points, frags.filter("start_ms < 10000"), ["respondent_id"], [], outside="null")
    assert sorted((r.row_no, r.rebased_ms) for r in nulled.collect()) == [(1, 0.0), (2, None), (3, None)]


def test_overlapping_fragments_shift_once_by_the_earliest(spark):
    frags = spark.createDataFrame(
        [("r", 0.0, 10.0, 10.0), ("r", 5.0, 20.0, 15.0), ("r", 30.0, 40.0, 10.0)],
        "respondent_id string, start_ms double, end_ms double, duration_ms double",
    )
    points = spark.createDataFrame([("r", "x", i, float(t)) for i, t in enumerate([7, 12, 35, 25])],
                                   "respondent_id string, sensor_id string, row_no long, ts_ms double")
    got = sorted((r.row_no, r.rebased_ms) for r in ranges.rebase(points, frags, ["respondent_id"], []).collect())
    assert got == [(0, 7.0), (1, 17.0), (2, 30.0)]


def test_aoi_rebase_example(spark):
    logs = _states(spark, 36869, [(0, False, False, False, False), (528, True, False, False, False),
                                  (72132, False, False, False, False)])
    runs = aoi.activation_runs(aoi.trim_inactive(aoi.flatten_states(logs))).collect()
    assert [(r.start_ms, r.end_ms) for r in runs] == [(37397.0, 109001.0)]
    frags = spark.createDataFrame([("resp", "aoi", 37397.0, 109001.0, 71604.0)],
                                  "respondent_id string, aoi_id string, start_ms double, end_ms double, "
                                  "duration_ms double")
    points = spark.createDataFrame([("resp", "x", 0, 40000.0)], "respondent_id string, sensor_id string, "
                                                                 "row_no long, ts_ms double")
    assert ranges.rebase(points, frags, ["respondent_id"], ["aoi_id"]).first().rebased_ms == 2603.0


def test_range_join_strategies_agree(spark):
    pts = spark.range(0, 3000).select(
        (F.col("id") % 3).cast("string").alias("k"), F.col("id").alias("row_no"), (F.col("id") * 7.3).alias("ts_ms")
    )
    rng = spark.createDataFrame([("0", 100.0, 900.0), ("1", 50.0, 60.0), ("1", 55.0, 20000.0), ("2", None, 5.0),
                                 ("2", 10.0, 10.0)], "k string, start_ms double, end_ms double")
    for how in ("left_semi", "left_anti"):
        a = ranges.range_join(pts, rng, ["k"], how=how).select("row_no").collect()
        b = ranges.range_join(pts, rng, ["k"], how=how, broadcast_rows=0, bin_ms=250.0).select("row_no").collect()
        assert sorted(a) == sorted(b)


def test_bucketed_positions_match_a_plain_window(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 4).cast("string").alias("k"), (F.col("id") * 3).alias("pos"), (F.col("id") * 1.5).alias("v")
    ).filter("pos % 7 != 0")
    got = ordered.ordinal(df, ["k"], "pos", "n", bucket_rows=10)
    got = ordered.previous_value(got, ["k"], "pos", "v", "prev", bucket_rows=10)
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("pos")
    want = df.select("k", "pos", F.row_number().over(w).alias("n"), F.lag("v").over(w).alias("prev"))
    assert sorted(got.select("k", "pos", "n", "prev").collect()) == sorted(want.collect())


def test_truncate_keep_and_drop_partition_the_signal(spark):
    base = data_dir("odd")
    keep = signal_jobs.truncate_keep(spark, base)
    drop = signal_jobs.truncate_drop(spark, base)
    clean = signal_jobs.signal_ingest(spark, base)
    k = {(r.sensor_id, r.row_no) for r in keep.select("sensor_id", "row_no").collect()}
    d = {(r.sensor_id, r.row_no) for r in drop.select("sensor_id", "row_no").collect()}
    c = {(r.sensor_id, r.row_no) for r in clean.select("sensor_id", "row_no").collect()}
    assert not (k & d)
    assert k | d == c
    assert keep.count() == len(k) and drop.count() == len(d)


def test_lookup_requires_exactly_one_match(spark):
    df = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], "study_id string, respondent_id string")
    assert catalog.lookup_one(df, study_id="b", respondent_id="2").count() == 1
    with pytest.raises(LookupError):
        catalog.lookup_one(df, study_id="a", respondent_id="1")
    with pytest.raises(LookupError):
        catalog.lookup_one(df, study_id="b", respondent_id="20")


def test_filters_match_ids_exactly(spark):
    resp = spark.createDataFrame(
        [("r1", "s", "x", None, None, None, ["g"], ["100"]), ("r2", "s", "y", None, None, None, ["g"], ["1001"])],
        TABLES["respondents"],
    )
    states = spark.createDataFrame([], TABLES["aoi_states"])
    got = catalog.respondents_filtered(resp, states, "s", stimulus_id="100").collect()
    assert [r.respondent_id for r in got] == ["r1"]
    with pytest.raises(ValueError):
        catalog.respondents_filtered(resp, states, "s", stimulus_id="100", aoi_id="a")


def test_clock_companion_of_other_length_rejects_the_sensor(spark):
    samples = spark.createDataFrame(
        [Row(sensor_id=s, row_no=i, study_id="st", respondent_id="r", ts_ms=float(t), temp_raw=None,
             temp_filtered=None, pupil_left=v, pupil_right=None, gaze_x=None, gaze_y=None, gsr_raw=None,
             heart_rate=None, arrived_at=None)
         for s, i, t, v in [("a", 0, 1, 1.0), ("a", 1, float("nan"), -123456.0), ("a", 1, float("nan"), -123456.0),
                            ("b", 0, 5, float("nan")), ("b", 1, 6, 2.0), ("c", 0, -1, 3.0)]],
        TABLES["samples"],
    )
    clocks = spark.createDataFrame([("a", 0, 10.0), ("a", 1, 11.0), ("b", 0, 50.0)], TABLES["clock_corrections"])
    clean, quarantine = signals.ingest(samples, clocks)
    got = sorted((r.sensor_id, r.row_no, r.ts_ms, r.source_ts_ms, r.pupil_left) for r in clean.collect())
    assert got[0] == ("a", 0, 10.0, 1.0, 1.0)
    assert got[1][:3] == ("a", 1, 11.0) and got[1][4] is None
    assert len(got) == 2
    reasons = sorted((r.sensor_id, r.reason) for r in quarantine.collect())
    assert reasons == [("b", "clock_length_mismatch"), ("c", "negative_ts")]


@pytest.mark.parametrize("accuracy", [1, 50, 10_000])
def test_exact_median_matches_a_sort(spark, accuracy):
    import random

    import numpy as np

    from sensorlake.operators.quantiles import exact_median

    rnd = random.Random(accuracy)
    rows = []
    for key, n in (("a", 1), ("b", 2), ("c", 1001), ("d", 4000)):
        for _ in range(n):
            rows.append((key, float(rnd.choice([rnd.gauss(10, 3), 16.5, 16.5, -2.0]))))
    rows += [("e", None), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v", accuracy=accuracy).collect()}
    for key in "abcd":
        vals = [v for k, v in rows if k == key and v is not None]
        assert got[key][0] == len(vals)
        assert got[key][1] == pytest.approx(float(np.median(vals)))
    assert got["e"] == (0, None)


@pytest.mark.parametrize("sub_buckets", [1, 2, 7, 4096])
def test_exact_median_slices_match_a_sort(spark, sub_buckets):
    import random

    import numpy as np

    from sensorlake.operators.quantiles import exact_median

    rnd = random.Random(sub_buckets)
    rows = [("split", float(x)) for x in range(10)]  # the two middle values, 4 and 5, fall in different halves
    rows += [("ties", 3.0)] * 9 + [("ties", 8.0)] * 2
    rows += [("spread", rnd.uniform(-1e6, 1e6)) for _ in range(999)]
    rows += [("one", 42.0), ("none", None), ("split", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: (r.n, r.median) for r in exact_median(df, "k", "v", accuracy=1, sub_buckets=sub_buckets).collect()}
    for key in ("split", "ties", "spread", "one"):
        vals = [v for k, v in rows if k == key and v is not None]
        assert got[key] == (len(vals), pytest.approx(float(np.median(vals))))
    assert got["none"] == (0, None)


def test_shuffle_partitions_follow_the_input_size():
    from sensorlake.session import MIN_SHUFFLE_PARTITIONS, PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions_for(1000 * PARTITION_BYTES + 1) == 1001
    assert shuffle_partitions_for(100 * 10**12) == -(-100 * 10**12 // PARTITION_BYTES)


def test_rejected_sensor_rows_carry_their_respondent(spark):
    samples = spark.createDataFrame(
        [Row(sensor_id=s, row_no=i, study_id="st", respondent_id=r, ts_ms=float(t), temp_raw=None,
             temp_filtered=None, pupil_left=None, pupil_right=None, gaze_x=None, gaze_y=None, gsr_raw=None,
             heart_rate=None, arrived_at=None)
         for s, r, i, t in [("a", "r1", 0, 1), ("a", "r1", 1, 2), ("b", "r2", 0, 5), ("b", "r2", 1, 6),
                            ("b", "r2", 1, 6)]],
        TABLES["samples"],
    )
    # "b" has a companion one row short; "d" has a companion but no samples at all.
    clocks = spark.createDataFrame([("a", 0, 10.0), ("a", 1, 11.0), ("b", 0, 50.0), ("d", 0, 1.0)],
                                   TABLES["clock_corrections"])
    rows = signals.ingest_rows(samples, clocks, broadcast_rows=0)
    flagged = sorted((r.sensor_id, r.study_id, r.respondent_id, r.row_no, r.reason)
                     for r in rows.filter("reason IS NOT NULL").collect())
    assert flagged == [("b", "st", "r2", None, "clock_length_mismatch")]
    assert sorted((r.sensor_id, r.row_no, r.ts_ms) for r in signals.clean_rows(rows).collect()) == [
        ("a", 0, 10.0), ("a", 1, 11.0)
    ]


def test_samples_are_deduplicated_in_small_tasks(spark):
    samples = spark.range(1000).selectExpr("string(id % 2) as sensor_id", "id % 500 as row_no", "0.5D as ts_ms")
    rows = signals.distinct_samples(samples)
    assert rows.count() == 500
    # Merged by their compressed bytes, all of these rows would be one task's.
    assert rows.rdd.getNumPartitions() == shuffle_width(spark) > 1


def test_partitions_follow_the_rows_of_a_shuffle(spark):
    assert shuffle_width(spark, 1000) == shuffle_width(spark)
    assert shuffle_width(spark, 1000 * TASK_ROWS + 1) == 1001


def test_positions_are_found_in_small_tasks(spark):
    rows = spark.range(1000).selectExpr("id % 100 as sensor", "id as row_no", "id as v")
    for out in (ordered.ordinal(rows, ["sensor"], "row_no", "k"), ordered.previous_value(rows, ["sensor"], "row_no", "v", "k")):
        assert out.rdd.getNumPartitions() == shuffle_width(spark) > 1


def test_small_targets_are_written_by_many_tasks(spark, scratch):
    write_partitioned(spark.range(40).withColumn("target", F.col("id").cast("string")), scratch, ["target"])
    files = [r.f for r in spark.read.parquet(scratch).select(F.col("_metadata.file_name").alias("f")).collect()]
    assert len(files) == 40 and len({f.split("-")[1] for f in files}) > 10


def test_a_stream_lands_each_batch_in_one_folder(spark, scratch):
    for start in (0, 20):
        spark.range(start, start + 40, 1, 1).selectExpr("id % 30 as target", "id").write.mode("append").parquet(f"{scratch}/in")
    source = spark.readStream.schema("target long, id long").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
    run_incremental(source, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", ["target"], ["target"],
                    "target long, id long, batch_id long", lambda landed: landed.distinct()).awaitTermination()
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/out").select("id").collect()) == list(range(60))
    paths = spark.read.parquet(f"{scratch}/landing").select("_metadata.file_path").distinct().collect()
    assert {r.file_path.split("/landing/")[1].split("/")[0] for r in paths} == {"batch_id=0", "batch_id=1"}


def test_a_stream_lands_a_batch_as_it_came(spark, scratch):
    spark.range(0, 40, 1, 1).selectExpr("id % 30 as target", "id").write.parquet(f"{scratch}/in")
    source = spark.readStream.schema("target long, id long").parquet(f"{scratch}/in")
    run_incremental(source, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint", ["target"], ["target"],
                    "target long, id long, batch_id long", lambda landed: landed).awaitTermination()
    landed = spark.read.parquet(f"{scratch}/landing")
    assert landed.count() == 40 and len(landed.inputFiles()) == 1


def test_tables_with_many_folders_are_listed_by_few_tasks(spark, scratch):
    most = shuffle_width(spark)
    spark.range(0, most + 20, 1, 4).selectExpr("id", "cast(id as string) as target").write.partitionBy("target").parquet(scratch)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        assert len(read_stored(spark, scratch, "id long, target string").inputFiles()) == most + 20
        tracker = spark.sparkContext.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= most
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
