"""Reference SQL (DuckDB) of the shared copy: its counts are those of the original tables."""

from __future__ import annotations

from sensorlake.schemas import TABLES


def _counts(name: str, columns: list[str]) -> str:
    ids = [f"count(DISTINCT {c})" if c in columns else "0" for c in ("respondent_id", "sensor_id")]
    if name == "annotations":
        ids[0] = "(SELECT count(DISTINCT f.respondent_id) FROM (SELECT unnest(fragments) AS f FROM annotations))"
    return f"SELECT '{name}' AS table_name, count(*) AS n_rows, {ids[0]} AS n_respondents, {ids[1]} AS n_sensors FROM {name}"


STUDY_SHARE_COPY = " UNION ALL ".join(_counts(name, schema.names) for name, schema in TABLES.items())
