"""A copy of all study data that can be given to others: new ids for people and sensors, no names, free text or clock times."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import TABLES
from sensorlake.session import fresh_dir
from sensorlake.sources.tables import StudyTables, study_tables

ID_COLUMNS = ["respondent_id", "sensor_id"]
# What tells who somebody is, where a file lay or when it was recorded.
PRIVATE_COLUMNS = ["label", "recording_start", "arrived_at", "data_path", "settings"]
# Respondent variables are free text, except the group that analyses need.
SHARED_VARIABLES = ["Group"]


def new_id(old: Column, secret: str) -> Column:
    """Another id for each different id, the same wherever it occurs; null stays null.

    Without the secret, an id can't be found again even by trying all old ones.
    """
    return F.sha2(F.concat(F.lit(secret), old), 256)


def shareable(df: DataFrame, secret: str) -> DataFrame:
    """A study table without private columns and with new ids, also within annotation fragments."""
    out = df.drop(*PRIVATE_COLUMNS)
    for column in set(ID_COLUMNS) & set(out.columns):
        out = out.withColumn(column, new_id(F.col(column), secret))
    if "variables" in out.columns:
        out = out.withColumn("variables", F.map_filter("variables", lambda name, _: name.isin(SHARED_VARIABLES)))
    if "fragments" in out.columns:
        out = out.withColumn("fragments", F.transform("fragments", lambda f: F.when(f.isNotNull(), f.dropFields("text").withField(
            "respondent_id", new_id(f["respondent_id"], secret)))))
    return out


def ids_of(df: DataFrame, column: str) -> DataFrame:
    """The different values of an id column, wherever the table holds it; no rows if it has none."""
    if column in df.columns:
        found = df.select(F.col(column).alias("id"))
    elif column == "respondent_id" and "fragments" in df.columns:
        found = df.select(F.explode("fragments").alias("f")).select(F.col("f.respondent_id").alias("id"))
    else:
        found = df.select(F.lit(None).cast("string").alias("id")).limit(0)
    return found.filter("id is not null").distinct()


def study_share_copy(spark: SparkSession, base: str | StudyTables, out: str | None = None) -> DataFrame:
    """Write the copy to ``out``, a folder of study tables, and count what each holds.

    Each run draws a new secret and keeps it nowhere, so two copies can't be
    matched by their ids.  Fails if a written table holds an old id.  Returns
    ``(table_name, n_rows, n_respondents, n_sensors)``.
    """
    t = study_tables(spark, base)
    out, secret = out or fresh_dir(spark, "shared_copy"), secrets.token_hex(32)
    report = []
    for name in TABLES:
        original = getattr(t, name)
        shareable(original, secret).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        written = spark.read.parquet(f"{out}/{name}.parquet")
        if any(ids_of(written, c).join(ids_of(original, c), "id", "left_semi").take(1) for c in ID_COLUMNS):
            raise RuntimeError(f"the copy of {name} still holds an old id")
        counted = {"n_rows": written, "n_respondents": ids_of(written, "respondent_id"), "n_sensors": ids_of(written, "sensor_id")}
        report += [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), F.lit(what).alias("what"), "n")
                   for what, df in counted.items()]
    totals = [F.sum(F.when(F.col("what") == what, F.col("n"))).alias(what) for what in counted]
    return reduce(DataFrame.unionByName, report).groupBy("table_name").agg(*totals)
