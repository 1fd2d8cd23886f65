"""Readers for the study tables stored as Parquet under one folder.

Each table is read with its explicit schema, so column pruning and filter
pushdown reach the Parquet scan and ragged files cannot change a type.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schemas import TABLES
from sensorlake.session import wide_folders


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that a job stored with a folder for each respondent, sensor or other target."""
    with wide_folders(spark):
        return spark.read.schema(schema).parquet(path)


class StudyTables:
    """Lazy handles on every study table under ``base``.

    Attributes are DataFrames; nothing is read until an action runs.
    ``signals`` may name a stored signal table; jobs then read their clean
    signal rows from it instead of cleaning the raw samples.
    """

    def __init__(self, spark: SparkSession, base: str, signals: str | None = None):
        self.spark = spark
        self.base = base
        self.signals = signals

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def studies(self) -> DataFrame:
        return self._read("studies")

    @cached_property
    def respondents(self) -> DataFrame:
        return self._read("respondents")

    @cached_property
    def sensors(self) -> DataFrame:
        return self._read("sensors")

    @cached_property
    def samples(self) -> DataFrame:
        return self._read("samples")

    @cached_property
    def clock_corrections(self) -> DataFrame:
        return self._read("clock_corrections")

    @cached_property
    def markers(self) -> DataFrame:
        return self._read("markers")

    @cached_property
    def scene_fragments(self) -> DataFrame:
        return self._read("scene_fragments")

    @cached_property
    def annotations(self) -> DataFrame:
        return self._read("annotations")

    @cached_property
    def aoi_definitions(self) -> DataFrame:
        return self._read("aoi_definitions")

    @cached_property
    def aoi_states(self) -> DataFrame:
        return self._read("aoi_states")

    @cached_property
    def aoi_metrics(self) -> DataFrame:
        return self._read("aoi_metrics")


def study_tables(spark: SparkSession, source: str | StudyTables) -> StudyTables:
    """The tables in a folder; tables that are already at hand are returned as they are."""
    return source if isinstance(source, StudyTables) else StudyTables(spark, source)
