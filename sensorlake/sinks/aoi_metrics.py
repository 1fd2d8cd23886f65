"""Stored AOI metrics: validation, JSON records and nested metric descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.values import clean_missing
from sensorlake.schemas import AOI_METRICS


def validate_aoi_metrics(
    aoi_metrics: DataFrame, aoi_definitions: DataFrame, metrics: Sequence[str] = AOI_METRICS
) -> tuple[DataFrame, DataFrame]:
    """Split stored metrics into publishable rows and rejected groups.

    Rows are grouped by ``(aoi_id, respondent_id)`` after removing verbatim
    repeats.  A group of exactly one row on a known AOI is published with
    NaN and the missing sentinel turned to null; other groups are rejected
    with ``too_many_rows`` or ``unknown_aoi``.
    """
    rows = aoi_metrics.dropDuplicates()
    per = Window.partitionBy("aoi_id", "respondent_id")
    defs = aoi_definitions.select("aoi_id", "study_id", "updated_date").dropDuplicates(["aoi_id"])
    counted = rows.withColumn("__n", F.count(F.lit(1)).over(per)).join(defs, "aoi_id", "left")
    reason = F.when(F.col("__n") > 1, F.lit("too_many_rows")).when(F.col("study_id").isNull(), F.lit("unknown_aoi"))
    tagged = counted.withColumn("reason", reason)
    published = tagged.filter(F.col("reason").isNull()).select(
        "aoi_id", "respondent_id", "study_id", "updated_date", *[clean_missing(m).alias(m) for m in metrics]
    )
    rejected = tagged.filter(F.col("reason").isNotNull()).groupBy("aoi_id", "respondent_id", "reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return published, rejected


def metric_records(published: DataFrame, metrics: Sequence[str] = AOI_METRICS, holder: str = "respondent_id") -> DataFrame:
    """One JSON record per row: ``{aoiDefinition, segment, stats, updatedDate}``, missing stats as null.

    ``segment`` is whom the metrics describe: the id in the column ``holder``.
    """
    body = F.struct(
        F.struct(F.col("aoi_id").alias("id")).alias("aoiDefinition"),
        F.struct(F.col(holder).alias("id")).alias("segment"),
        F.struct(*[F.col(m) for m in metrics]).alias("stats"),
        F.col("updated_date").alias("updatedDate"),
    )
    return published.select("study_id", "aoi_id", holder,
                            F.to_json(body, {"ignoreNullFields": "false"}).alias("record"))


def nest_descriptions(descriptions: DataFrame, order_col: str, group_cols: Sequence[str] = ("Group", "Group description")
                      ) -> DataFrame:
    """Nest metric descriptions under their group columns, in input order, as one JSON document per group.

    Both group columns are required.  Every other column becomes a field of
    the nested ``Metrics`` entries.
    """
    group_cols = list(group_cols)
    missing = [c for c in group_cols if c not in descriptions.columns]
    if missing:
        raise ValueError(f"metric descriptions need the columns {missing}")
    fields = [c for c in descriptions.columns if c not in group_cols and c != order_col]
    entry = F.struct(F.col(order_col).alias("__pos"), *[F.col(f"`{c}`") for c in fields])
    nested = descriptions.groupBy(*group_cols).agg(F.array_sort(F.collect_list(entry)).alias("__m"))
    first = F.col("__m")[0]["__pos"]
    metrics = F.transform("__m", lambda e: e.dropFields("__pos"))
    doc = F.struct(*[F.col(f"`{c}`") for c in group_cols], metrics.alias("Metrics"))
    return nested.select(*[F.col(f"`{c}`") for c in group_cols], first.alias("position"),
                         F.to_json(doc).alias("json"))
