"""Read stored event and metrics files back with the column types that each file states.

An annotated CSV names its columns and their types (``Double``, ``Character`` or
``Logical``) above the data.  Those types decide, never the values: a stimulus
called ``100`` stays text.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sensorlake.sources.annotated_csv import BLOCK_BYTES, header_names, open_file

# Tasks run this module's parsing code; ship it by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's type for each stated type, and the kind of result for each kind tag on a file's fifth line.
STATED_TYPES = {"Double": "double", "Character": "string", "Logical": "boolean"}
KINDS = {"SignalsData": "signals", "EventsData": "events", "MetricsData": "metrics"}


class Head(NamedTuple):
    """What stands above a file's data: its kind, separator, column names in order and their stated types."""

    kind: str | None
    sep: str
    names: list[str]
    types: dict[str, str]


def read_head(f: io.BufferedIOBase) -> Head:
    """The head of an annotated CSV; leaves the stream at the first data row."""
    sep, fields, types, lines = ",", [], [], []
    while raw := f.readline():
        line = raw.decode("utf-8-sig").rstrip("\r\n")
        if line.startswith("#DATA"):
            break
        lines.append(line)
        if line.startswith(("FieldName", "DataType")):
            sep = line[len(line.split(";")[0].split(",")[0])]
            # A quoted name may hold a line break.
            while line.count('"') % 2 and (more := f.readline()):
                line += "\n" + more.decode("utf-8").rstrip("\r\n")
            cells = next(csv.reader(io.StringIO(line, newline=""), delimiter=sep))[1:]
            fields, types = (cells, types) if line.startswith("FieldName") else (fields, cells)
    tag = lines[4].rstrip(sep) if len(lines) > 4 else ""
    return Head(KINDS.get(tag), sep, header_names(f, sep), dict(zip(fields, types)))


def stated_columns(files: DataFrame) -> dict[str, str]:
    """Name and Spark type of every column that any file in ``files`` (column ``path``) states.

    Fails where files state different types for one name.
    """
    def heads(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = []
            for path in batch.column(0).to_pylist():
                with open_file(path) as f:
                    found += read_head(f).types.items()
            yield pa.RecordBatch.from_pydict({"name": [n for n, _ in found], "stated": [t for _, t in found]},
                                             pa.schema([("name", pa.string()), ("stated", pa.string())]))

    columns: dict[str, str] = {}
    for row in files.select("path").mapInArrow(heads, "name string, stated string").distinct().orderBy("name", "stated").collect():
        if columns.setdefault(row["name"], STATED_TYPES[row["stated"]]) != STATED_TYPES[row["stated"]]:
            raise ValueError(f"files state different types for the column {row['name']}")
    return columns


def parse_results(path: str, columns: Mapping[str, str]) -> Iterator:
    """``(kind, Arrow table)`` of each block of a file's data rows, with ``columns``; those it lacks are null."""
    import pyarrow as pa
    import pyarrow.csv as pacsv

    arrow = {"double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}
    with open_file(path) as f:
        head = read_head(f)
        present = [c for c in columns if c in head.types]
        wrong = [c for c in present if STATED_TYPES[head.types[c]] != columns[c]]
        if wrong:
            raise ValueError(f"{path} states another type for {wrong}")
        # Missing numbers and flags are NaN or empty; text is taken as it stands.
        reader = pacsv.open_csv(
            f,
            read_options=pacsv.ReadOptions(column_names=head.names, block_size=BLOCK_BYTES),
            parse_options=pacsv.ParseOptions(delimiter=head.sep, newlines_in_values=True),
            convert_options=pacsv.ConvertOptions(
                include_columns=present, column_types={c: arrow[columns[c]] for c in present}, null_values=["", "NaN", "NA"],
                strings_can_be_null=False, true_values=["TRUE"], false_values=["FALSE"],
                decimal_point="," if head.sep == ";" else "."),
        )
        for batch in reader:
            yield head.kind, pa.table({c: batch.column(c) if c in present else pa.nulls(batch.num_rows, arrow[kind])
                                       for c, kind in columns.items()})


def read_results(files: DataFrame, columns: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of every file in ``files``, which has ``path`` and text columns that tell the target, such as its respondent.

    Returns those text columns, ``kind`` and ``columns`` (name to Spark type; by
    default all that the files state), one row per data line.
    """
    columns = dict(columns or stated_columns(files))
    keys = [c for c in files.columns if c != "path"]
    schema = ", ".join([*[f"`{k}` string" for k in [*keys, "kind"]], *[f"`{c}` {kind}" for c, kind in columns.items()]])

    def parse(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for file in batch.to_pylist():
                for kind, table in parse_results(file["path"], columns):
                    target = {k: file[k] for k in keys} | {"kind": kind}
                    same = [pa.array([v] * table.num_rows, pa.string()) for v in target.values()]
                    yield from pa.table([*same, *table.columns], [*target, *columns]).to_batches()

    spread = files.sparkSession.sparkContext.defaultParallelism
    return files.select(*keys, "path").repartition(max(1, spread), "path").mapInArrow(parse, schema)
