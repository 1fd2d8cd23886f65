"""Store every derived result of every respondent in one run, and report what was left out and why."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.descriptions import describe
from sensorlake.operators import joins
from sensorlake.plans import interval_jobs, signal_jobs
from sensorlake.schemas import AOI_METRICS
from sensorlake.session import fresh_dir
from sensorlake.sinks.annotated_csv import write_annotated_csv
from sensorlake.sinks.aoi_metrics import validate_aoi_metrics
from sensorlake.sinks.tables import row_chunk, write_partitioned
from sensorlake.sources.tables import StudyTables, study_tables

PEOPLE = ["study_id", "respondent_id"]


@dataclass(frozen=True)
class ResultKind:
    """What a kind of result looks like and how it is stored.

    ``columns`` maps its data columns to their types.  At least one of
    ``measured`` must have a value for a respondent, if there are any.  ``order``
    numbers a respondent's rows; kinds without ``csv`` columns get no CSV files.
    """

    rows: Callable[[StudyTables], DataFrame]
    columns: Mapping[str, str]
    measured: tuple[str, ...]
    order: str
    csv: tuple[str, ...] = ()
    units: Mapping[str, str] = field(default_factory=dict)


def _events(t: StudyTables) -> DataFrame:
    order = Window.partitionBy(*PEOPLE).orderBy(*interval_jobs.EVENT_COLUMNS)
    return interval_jobs.annotation_events(t).withColumn("seq", F.row_number().over(order).cast("long"))


def _aoi_metrics(t: StudyTables) -> DataFrame:
    return validate_aoi_metrics(t.aoi_metrics, t.aoi_definitions)[0].drop("updated_date")


PUPILS = ("mean_pupil_left", "mean_pupil_right")
KINDS = {
    "signals": ResultKind(
        signal_jobs.skin_temperature_rows,
        {"sensor_id": "string", "row_no": "bigint", "ts_ms": "double", "temp_f": "double", "temp_c": "double"},
        ("temp_c",), "row_no", ("ts_ms", "temp_f", "temp_c"), {"ts_ms": "ms", "temp_f": "F", "temp_c": "C"}),
    "events": ResultKind(
        _events, {"ts_ms": "double", "event_name": "string", "description": "string", "seq": "bigint"},
        (), "seq", ("ts_ms", "event_name", "description"), {"ts_ms": "ms"}),
    "metrics": ResultKind(
        signal_jobs.stimulus_pupil_metrics,
        {"seq": "bigint", "stimulus_id": "string", "ts_ms": "double", "n_samples": "bigint", **dict.fromkeys(PUPILS, "double")},
        PUPILS, "seq", ("stimulus_id", "ts_ms", "n_samples", *PUPILS), {"ts_ms": "ms", **dict.fromkeys(PUPILS, "mm")}),
    "aoi_metrics": ResultKind(
        _aoi_metrics, {"aoi_id": "string", **dict.fromkeys(AOI_METRICS, "double")}, tuple(AOI_METRICS), "aoi_id",
        units={m: m.rpartition("_")[2] for m in AOI_METRICS if m.endswith(("_ms", "_px"))}),
}


def check_columns(rows: DataFrame, columns: Mapping[str, str]) -> None:
    """Fail unless ``rows`` has its study and respondent and exactly ``columns``, with their types."""
    wanted = dict.fromkeys(PEOPLE, "string") | dict(columns)
    if dict(rows.dtypes) != wanted:
        raise ValueError(f"a result needs the columns {wanted}, not {dict(rows.dtypes)}")


def result_status(rows: DataFrame, respondents: DataFrame, measured: tuple[str, ...]) -> DataFrame:
    """``(study_id, respondent_id, reason, n_rows)`` for each respondent.

    ``reason`` is ``no_rows``, ``no_channel`` where all ``measured`` columns are
    null in every row, or null for a result that can be stored, whose rows
    ``n_rows`` counts.
    """
    values = F.count(F.coalesce(*measured)) if measured else F.count(F.lit(1))
    per = rows.groupBy("respondent_id").agg(F.count(F.lit(1)).alias("n"), values.alias("n_values"))
    reason = F.when(F.col("n").isNull(), "no_rows").when(F.col("n_values") == 0, "no_channel")
    return respondents.select(*PEOPLE).join(per, "respondent_id", "left").select(
        *PEOPLE, reason.alias("reason"), F.when(reason.isNull(), F.col("n")).otherwise(0).alias("n_rows"))


def derived_results_store(spark: SparkSession, base: str, out: str | None = None, version: str = "1.0") -> DataFrame:
    """Compute, check and store the signals, events, metrics and AOI metrics of all respondents.

    Each kind becomes one table, ``<out>/<kind>/table``, and all but AOI metrics an
    annotated CSV per respondent.  A result is checked before it is written; one
    that is rejected keeps no other from being stored.  A run replaces all that
    earlier runs left in ``out``, so a respondent without a result now has none.
    Returns ``(study_id, respondent_id, kind, reason, n_rows)`` for each
    respondent and kind.
    """
    t = study_tables(spark, base)
    out = out or fresh_dir(spark, "results")
    report = []
    for name, kind in KINDS.items():
        made = kind.rows(t)
        check_columns(made, kind.columns)
        rows = joins.materialize(made)
        status = joins.materialize(result_status(rows, t.respondents, kind.measured))
        accepted = joins.join_small(rows, status.filter("reason is null").select("respondent_id"), ["respondent_id"], "left_semi")
        accepted = describe(accepted, {"Units": kind.units})
        spread = ["sensor_id", row_chunk()] if "row_no" in kind.columns else []
        write_partitioned(accepted, f"{out}/{name}/table", PEOPLE, cluster_cols=[kind.order], spread=spread, replace_all=True)
        if kind.csv:
            write_annotated_csv(
                accepted, f"{out}/{name}/csv", PEOPLE, kind.csv, [kind.order], kind=name, version=version, flow_name=name,
                sample_name=name.capitalize(), script="derived_results_store", unique_order=True)
        report.append(status.select(*PEOPLE, F.lit(name).alias("kind"), "reason", "n_rows"))
    return reduce(DataFrame.unionByName, report)
