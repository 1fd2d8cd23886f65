"""Best-fit packing of tokenized documents into fixed-length training sequences.

Documents are sorted by length and matched to the gaps of open sequences in
synchronous steps.  In one step all pieces of one length look for the smallest
gap that holds them; where several want the same gaps, their rank decides who
gets which; the gaps shrink and the next length follows.  Pieces of equal
length are interchangeable, so a step needs only how many there are: the steps
run over at most ``capacity`` counts, and Spark ranks the pieces and gives each
its place.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.operators import joins

CAPACITY = 2048
END_ID = 0
# Pieces ranked in one window; one length may hold any share of all pieces.
RANKED_TOGETHER = 100_000

# The split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = "length long, first_rank long, last_rank long, first_sequence long, each long, first_offset long"


class ByteEncoder:
    """Ids of a byte-level BPE tokenizer file, by a faster encoder with the same vocabulary.

    Texts that hold one of the file's special tokens go to the tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        # Byte-level vocabularies write each byte as a printable character: the printable Latin-1 ones stand for
        # themselves, the others for the characters from 256 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        others = [b for b in range(256) if b not in set(plain)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in self.specials}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if any(s in text for s in self.specials):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text)


@functools.lru_cache(maxsize=1)
def byte_encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def cut(n_ids: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``(start, length)`` of each piece: full ones, but for the first, which takes what is left over."""
    first = n_ids % capacity or min(n_ids, capacity)
    return [(0, first), *((s, capacity) for s in range(first, n_ids, capacity))]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every whole document: its ids and ``end_id``, cut only where longer than ``capacity``.

    Null text counts as empty and gives the one piece ``[end_id]``.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text), np.uint32(end_id)).astype("<u4")
                rows += [(doc_id, i, start, length, zlib.crc32(ids[start:start + length].tobytes()))
                         for i, (start, length) in enumerate(cut(len(ids), capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(each, PIECES)


def match(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first, each in the smallest gap that holds it.

    A place says: the pieces of this length ranked ``first_rank`` to
    ``last_rank`` go to consecutive sequences from ``first_sequence`` on,
    ``each`` to a sequence, from ``first_offset`` on.  Open sequences are kept as
    runs of equal gaps.  A step at least halves each gap it uses and opens or
    splits at most three runs, so there are at most some ten thousands of places,
    whatever the number of pieces.
    """
    runs: dict[int, list[tuple[int, int]]] = {}
    gaps: list[int] = []
    places, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in runs:
                runs[gap] = []
                bisect.insort(gaps, gap)
            runs[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, n = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            rest = min(left - full * each, each) if full < n else 0
            taken = full * each + rest
            places.append((length, rank, rank + taken - 1, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            if rest:
                leave(gap - rest * length, first + full, 1)
            leave(gap, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + taken, left - taken
    return places


def ranked(rows: DataFrame, together: int = RANKED_TOGETHER) -> DataFrame:
    """Add ``rank`` from 0 within each ``length``, without ever gathering a length in one task."""
    buckets = rows.count() // together + 1
    spread = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = spread.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ranked_before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = spread.withColumn("own_rank", F.row_number().over(own) - 1)
    return numbered.join(starts, ["length", "bucket"]).withColumn("rank", F.col("own_rank") + F.col("ranked_before")).drop(
        "bucket", "own_rank", "ranked_before")


def pack(rows: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` ids.

    ``rows`` is read several times, so write it first.  An empty table stays empty.
    """
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    places = F.broadcast(rows.sparkSession.createDataFrame(match(counts, capacity), PLACES)).alias("p")
    r = ranked(rows).alias("r")
    placed = r.join(places, (F.col("r.length") == F.col("p.length")) & F.col("rank").between(
        F.col("first_rank"), F.col("last_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *[F.col(f"r.{c}") for c in rows.columns],
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + F.pmod(nth, F.col("each")) * F.col("r.length")).alias("offset"))


def pack_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every piece of the documents with its place in a training sequence."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(joins.materialize(pieces(docs, tokenizer)))


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Packing of the whole ``documents`` table."""
    return pack_documents(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
