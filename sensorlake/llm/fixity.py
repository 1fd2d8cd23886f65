"""Fixity audit of web archive replicas with Merkle trees.

Each record of an archive file is hashed; ranges of consecutive offsets are
hashed over their records, and wider ranges over the narrower ones, up to one
root per file.  Replicas are compared from the roots down, and only below nodes
that differ, so an intact file costs one comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import joins

# Bytes of an archive file under one lowest node, and nodes under each wider one.
RANGE_BYTES = 1 << 18
FANOUT = 16


def warc_record(url: Column, html: Column) -> Column:
    """A WARC resource record as text: its headers, the page and the empty lines that end it.

    Null addresses and pages count as empty.
    """
    html = F.coalesce(html, F.lit(""))
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n"))


def record_hashes(records: DataFrame) -> DataFrame:
    """One row ``(archive, offset, digest)`` for each place in an archive file that holds a record.

    ``records`` has ``archive``, ``offset`` and ``record``.  Repeated rows count
    once; different records at one place are hashed together.  Rows without an
    archive or offset have no place and are left out; a null record counts as empty.
    """
    digest = F.sha2(F.coalesce(F.col("record"), F.lit("")), 256)
    placed = records.filter("archive is not null and offset is not null").select("archive", "offset", digest.alias("digest"))
    per_place = placed.groupBy("archive", "offset").agg(F.sort_array(F.collect_set("digest")).alias("all"))
    return per_place.select("archive", "offset", F.when(F.size("all") == 1, F.col("all")[0]).otherwise(
        F.sha2(F.concat_ws(",", "all"), 256)).alias("digest"))


def parents(nodes: DataFrame, position: str, width: int) -> DataFrame:
    """``(archive, node, digest)``: every ``width`` positions hashed in order, each with its position."""
    children = F.sort_array(F.collect_list(F.struct(position, "digest")))
    told = F.transform(children, lambda c: F.concat_ws(":", c[position].cast("string"), c["digest"]))
    return nodes.groupBy("archive", F.floor(F.col(position) / width).alias("above")).agg(
        F.sha2(F.concat_ws(",", told), 256).alias("digest")).withColumnRenamed("above", "node")


def differing(ours: DataFrame, theirs: DataFrame, position: str) -> DataFrame:
    """Positions whose digests differ or that only one side has."""
    both = ours.withColumnRenamed("digest", "ours").join(
        theirs.withColumnRenamed("digest", "theirs"), ["archive", position], "full_outer")
    return both.filter(~F.col("ours").eqNullSafe(F.col("theirs")))


def audit(replica: DataFrame, other: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT) -> DataFrame:
    """Every place where two replicas differ: ``(archive, offset, fault, digest, other_digest)``.

    ``fault`` is ``changed``, ``missing`` (only ``other`` has the record) or
    ``extra``.  Equal or empty replicas give no rows.
    """
    leaves = [joins.materialize(record_hashes(r)) for r in (replica, other)]
    last = max(side.agg(F.max("offset")).first()[0] or 0 for side in leaves)
    trees = [[parents(side, "offset", range_bytes)] for side in leaves]
    while last >= range_bytes:
        for tree in trees:
            tree.append(parents(tree[-1], "node", fanout))
        last //= fanout
    suspects = differing(trees[0].pop(), trees[1].pop(), "node")
    while trees[0]:
        suspects = differing(*[below(tree.pop(), "node", fanout, suspects) for tree in trees], "node")
    faults = differing(*[below(side, "offset", range_bytes, suspects) for side in leaves], "offset")
    fault = F.when(F.col("ours").isNull(), "missing").when(F.col("theirs").isNull(), "extra").otherwise("changed")
    return faults.select("archive", "offset", fault.alias("fault"), F.col("ours").alias("digest"),
                         F.col("theirs").alias("other_digest"))


def below(nodes: DataFrame, position: str, width: int, suspects: DataFrame) -> DataFrame:
    """The nodes under ``suspects``, one level down."""
    s = suspects.select(F.col("archive").alias("of_archive"), F.col("node").alias("above"))
    return nodes.join(s, (F.col("archive") == F.col("of_archive")) & (F.floor(F.col(position) / width) == F.col("above")),
                      "left_semi")
