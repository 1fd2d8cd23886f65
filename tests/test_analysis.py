"""Group tests, outlines and the common clock on small rows with known answers."""

from __future__ import annotations

import math
import random

from sensorlake.functions.geometry import inside_outline, outline_edges
from sensorlake.functions.statistics import student_p
from sensorlake.plans import analysis_jobs
from sensorlake.schemas import CHANNELS


def test_p_values_have_their_closed_forms(spark):
    values = [0.0, -0.3, 1.0, 2.5, -12.0, 900.0]
    rows = spark.createDataFrame([(t, df) for t in values for df in (1.0, 2.0)] + [(None, 1.0), (2.0, None)], "t double, df double")
    for r in rows.withColumn("p", student_p("t", "df")).collect():
        if r.t is None or r.df is None:
            assert r.p is None
        elif r.df == 1:
            assert math.isclose(r.p, 2 / math.pi * math.atan2(1, abs(r.t)), rel_tol=1e-12)
        else:
            # 1 - t / sqrt(2 + t^2), written so that small values keep their digits
            root = math.sqrt(2 + r.t ** 2)
            assert math.isclose(r.p, 2 / (root * (root + abs(r.t))), rel_tol=1e-12)
    # Table values of the 5 % level, and a normal distribution in the limit.
    known = spark.createDataFrame([(2.570582, 5.0), (2.042272, 30.0), (1.959964, 1e9)], "t double, df double")
    assert all(abs(r.p - 0.05) < 1e-6 for r in known.select(student_p("t", "df").alias("p")).collect())


def test_points_inside_an_outline(spark):
    # A square with a notch cut in from above.
    ring = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (2.0, 1.0), (0.0, 4.0)]
    spots = {(1.0, 1.0): True, (2.0, 3.0): False, (2.0, 1.0): True, (4.0, 2.0): True, (0.0, 0.0): True, (5.0, 0.0): False,
             (-1.0, 4.0): False, (3.0, 0.0): True, (2.0, 0.5): True}
    df = spark.createDataFrame([(ring, x, y) for x, y in spots], "points array<struct<x double, y double>>, px double, py double")
    got = df.withColumn("edges", outline_edges("points", 1, 1)).withColumn("hit", inside_outline("px", "py", "edges")).collect()
    assert {(r.px, r.py): r.hit for r in got} == spots
    odd = spark.createDataFrame([([(0.0, 0.0), (1.0, 1.0)],), ([(0.0, 0.0), None, (1.0, 1.0)],), (None,), ([],)],
                                "points array<struct<x double, y double>>")
    assert [r.edges for r in odd.select(outline_edges("points").alias("edges")).collect()] == [None] * 4


def test_keyframes_hold_until_the_next(spark):
    ring = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0)]
    schema = ("study_id string, stimulus_id string, aoi_id string, aoi_type string, "
              "timeline array<struct<ts double, points array<struct<x double, y double>>>>")
    aois = spark.createDataFrame([
        ("s", "a", "static", "Static", [(500.0, ring), (900.0, ring)]),
        ("s", "a", "moving", "Dynamic", [(900.0, ring), (100.0, ring), (100.0, ring), (300.0, None)]),
        ("s", "a", "empty", None, None),
    ], schema)
    got = {(r.aoi_id, r.shown_from, r.shown_until) for r in analysis_jobs.aoi_outlines(aois).collect() if r.shown_from < r.shown_until}
    assert got == {("static", -math.inf, math.inf), ("moving", 100.0, 300.0), ("moving", 900.0, math.inf)}


def test_alignment_matches_brute_force_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(analysis_jobs, "CHUNK_STEPS", 4)
    rng = random.Random(1)
    rows = []
    for sensor, count in (("a", 60), ("b", 60), ("c", 20)):
        for row_no in range(count):
            ts = rng.choice([rng.randrange(0, 60) * 50.0, rng.uniform(0, 9000)])
            rows.append(("s", "r", sensor, row_no, ts, *[rng.choice([None, rng.random()]) for _ in CHANNELS]))
    schema = "study_id string, respondent_id string, sensor_id string, row_no long, ts_ms double, " + ", ".join(f"{c} double" for c in CHANNELS)
    want = {}
    for i, channel in enumerate(CHANNELS, 5):
        counts = {s: sum(r[2] == s and r[i] is not None for r in rows) for s in "abc"}
        best = min("abc", key=lambda s: (-counts[s], s))
        for step in range(120):
            near = [(r[4], r[3], r[i]) for r in rows if r[2] == best and r[i] is not None and step * 100 - 350 < r[4] <= step * 100]
            if near:
                want.setdefault(step, {})[channel] = max(near)[2]
    got = analysis_jobs.aligned(spark.createDataFrame(rows, schema), 100, 350).collect()
    assert len(got) == len(want)
    assert {r.step: {c: r[c] for c in CHANNELS if r[c] is not None} for r in got} == want
    assert analysis_jobs.aligned(spark.createDataFrame([], schema)).count() == 0
