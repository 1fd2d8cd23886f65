"""Near-duplicate documents by SimHash, found through an index of fingerprint bytes by position.

Two 64-bit fingerprints that differ in at most four bits agree in at least four
of their eight bytes.  The index lists every fingerprint under twenty triples of
byte positions, chosen so that any four positions contain one of the triples:
whatever four bytes a pair shares, it meets in some list.  In a list, pairs are
kept by the number of positional bytes they share and then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected

SHINGLE_WORDS = 4
MAX_BITS = 4
BYTES = 8


def triples(positions: int = BYTES) -> list[tuple[int, int, int]]:
    """Triples of positions such that any four positions contain one: the fewest there are.

    Positions fall into three even groups.  A triple lies in one group, or has
    two positions in a group and one in the next.
    """
    group = [p % 3 for p in range(positions)]

    def wanted(t: tuple[int, ...]) -> bool:
        g = sorted(group[p] for p in t)
        return g[0] == g[2] or any(g.count(k) == 2 and (k + 1) % 3 in g for k in range(3))

    return [t for t in combinations(range(positions), 3) if wanted(t)]


def text_fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included, as a signed integer; 0 without words.

    Only A-Z are lower-cased and only ASCII white space separates words.  Each
    bit is set when it is set in more than half of the shingles' XXH64 hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - width + 1)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[min(width, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], dtype=">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """SimHash of each whole text; null counts as empty."""

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One text at a time becomes a Python string; a batch may hold very long ones.
        for batch in batches:
            yield pa.array((text_fingerprint(t.as_py(), width) for t in batch), pa.int64())

    return F.arrow_udf(each, "long")(F.col(text) if isinstance(text, str) else text)


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints of one list which lie within ``max_bits`` of each other, directly or by steps.

    At most one link per fingerprint comes out, however dense the list: each
    fingerprint found is compared with those not yet found, never with all.
    """
    left, right, rest = [], [], prints
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            differ = at ^ rest
            # Count filter: the guaranteed number of equal positional bytes; then the exact check.
            equal_bytes = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            near = (equal_bytes >= BYTES - max_bits) & (np.bitwise_count(differ) <= max_bits)
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), at, np.uint64))
                right.append(found)
                frontier.extend(found)
    return left, right


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that join all those within ``max_bits`` bits.

    Only links needed to connect them come out, so a dense group of near
    copies yields about as many links as it has fingerprints.
    """
    if max_bits > 4:
        raise ValueError("the byte index guarantees a meeting for at most 4 differing bits")
    f = F.col("fingerprint")

    def key(number: int, positions: tuple[int, ...]) -> Column:
        mask = sum(0xFF << 8 * (BYTES - 1 - p) for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        return F.xxhash64(F.lit(number), f.bitwiseAND(F.lit(signed).cast("long")))

    index = prints.select("fingerprint", F.explode(F.array(*[key(i, t) for i, t in enumerate(triples())])).alias("list"))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by list; the last list of a batch may go on in the next one.
        rest = pd.DataFrame({"fingerprint": np.array([], "int64"), "list": np.array([], "int64")})
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            lists = rows["list"].to_numpy()
            cut = int(np.searchsorted(lists, lists[-1])) if len(lists) else 0
            yield from found(rows.iloc[:cut])
            rest = rows.iloc[cut:]
        yield from found(rest)

    def found(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        lists, values = rows["list"].to_numpy(), rows["fingerprint"].to_numpy().astype("int64").view("uint64")
        starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]]) if len(lists) else np.array([], int)
        sizes = np.diff(np.r_[starts, len(lists)])
        left, right = [], []
        for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
            a, b = spanning_links(values[start:start + size], max_bits)
            left += a
            right += b
        if left:
            yield pd.DataFrame({"a": np.concatenate(left).view("int64"), "b": np.concatenate(right).view("int64")})

    return index.repartition("list").sortWithinPartitions("list").mapInPandas(meet, "a long, b long").distinct()


def near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``component_id`` to ``(doc_id, fingerprint)`` rows: the smallest ``doc_id`` reachable over links.

    Documents with equal fingerprints are linked too.  ``prints`` is read
    several times, so write it first.
    """
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = links(firsts, max_bits)
    ids = pairs
    for end in ("a", "b"):
        ids = ids.join(firsts.select(F.col("fingerprint").alias(end), F.col("first_id").alias(f"{end}_id")), end)
    components = connected(ids.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    linked = firsts.join(components.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return prints.join(linked, "fingerprint")


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of near duplicates for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    prints = docs.select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    return near_duplicates(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; rows are otherwise unchanged."""
    prints = docs.select("doc_id", fingerprint("text").alias("fingerprint")).checkpoint()
    repeats = near_duplicates(prints).filter("doc_id <> component_id").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)
