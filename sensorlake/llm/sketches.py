"""Threshold-scaled document sketches for containment between texts of very different length.

A sketch keeps every shingle hash below a fixed fraction of the hash range, so
it grows with its text, two sketches compare on equal terms whatever their
sizes, and the sketch of joined texts is the union of theirs.  Short texts, of
which too little would fall below the fraction, keep their smallest hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 8
LEAST_HASHES = 32
WHITE_SPACE = " \t\n\v\f\r"
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

# Documents that are put in order together, and the most buckets they are dealt into.
ORDERED_TOGETHER = 4000
MAX_BUCKETS = 10_000


def threshold(fraction: float = FRACTION) -> Column:
    return F.lit(LOWEST + int(fraction * (1 << 64))).cast("long")


def with_sketch(df: DataFrame, text: str, into: str, fraction: float = FRACTION, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``into``: the sorted sketch of the whole ``text``, as an array of hashes.

    Shingles are ``width`` words, or all words of a shorter text.  Null counts as
    empty; a text without words has an empty sketch.
    """
    words = F.filter(F.split(F.col(text), f"[{WHITE_SPACE}]+"), lambda w: w != "")
    hashed = df.withColumn("word_hashes", F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<long>")))
    h = F.col("word_hashes")
    last = F.size(h) - width
    shingles = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]))
    shingled = hashed.withColumn("shingles", F.when(last >= 0, shingles).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(h))
    # Each step is used more than once by the next, so Spark keeps them apart and computes each once.
    below = shingled.withColumn("below", F.array_distinct(F.filter("shingles", lambda x: x < threshold(fraction))))
    smallest = F.slice(F.sort_array(F.array_distinct("shingles")), 1, LEAST_HASHES)
    sketch = F.when(F.size("below") >= LEAST_HASHES, F.sort_array("below")).otherwise(smallest)
    return below.withColumn(into, sketch).drop("word_hashes", "shingles", "below")


def reach(sketch: Column, fraction: float = FRACTION) -> Column:
    """The hash up to which a sketch holds every shingle of its text."""
    return F.when(F.size(sketch) < LEAST_HASHES, F.lit(HIGHEST)).otherwise(
        F.greatest(F.element_at(sketch, -1), threshold(fraction) - 1))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The sketch of two texts' shingles together."""
    both = F.sort_array(F.array_union(a, b))
    below = F.filter(both, lambda x: x < threshold(fraction))
    return F.when(F.size(below) >= LEAST_HASHES, below).otherwise(F.slice(both, 1, LEAST_HASHES))


def containment(df: DataFrame, a: str, b: str, into: str, fraction: float = FRACTION) -> DataFrame:
    """Add ``into``: the estimated share of the smaller text's shingles that the other text has too, 0 to 1.

    Two texts without words contain each other; one without words shares nothing with one that has some.
    """
    common = df.withColumn("common", F.least(reach(F.col(a), fraction), reach(F.col(b), fraction)))
    own, other = (F.filter(c, lambda x: x <= F.col("common")) for c in (a, b))
    cut = common.withColumn("own", own).withColumn("other", other)
    smaller = F.least(F.size("own"), F.size("other"))
    share = F.size(F.array_intersect("own", "other")) / smaller
    both_empty = (F.size(a) == 0) & (F.size(b) == 0)
    return cut.withColumn(into, F.when(both_empty, 1.0).when(smaller == 0, 0.0).otherwise(share)).drop(
        "common", "own", "other")


def as_text(sketch: str) -> Column:
    """A sketch as text: 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def with_next(docs: DataFrame, columns: list[str], together: int = ORDERED_TOGETHER) -> tuple[DataFrame, Window]:
    """Documents dealt into buckets of consecutive ids, and the window whose following row is the next document.

    Each bucket also holds a copy of the first document of the next one (of the
    first bucket, for the last one); copies carry ``copy`` true and serve only as
    successors.  Bucket bounds are quantiles of the ids, so buckets are even
    whatever the ids look like.
    """
    n, first = docs.agg(F.count(F.lit(1)), F.min("doc_id")).first()
    buckets = min(MAX_BUCKETS, n // together + 1)
    cuts = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(buckets)], 10 * buckets)).first()[0]
    bounds = sorted({first, *(cuts or [])} - {None}) or [0]
    at = F.array(*map(F.lit, bounds)).cast("array<long>")
    bucket = F.greatest(F.size(F.filter(at, lambda x: x <= F.col("doc_id"))), F.lit(1))
    before = F.when(bucket == 1, F.lit(len(bounds))).otherwise(bucket - 1)
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("copy"))
    places = F.when(F.array_contains(at, F.col("doc_id")), F.array(own, F.struct(before.alias("bucket"), F.lit(True).alias("copy")))).otherwise(F.array(own))
    dealt = docs.select(*columns, F.explode(places).alias("place")).select(*columns, "place.*").repartition("bucket")
    return dealt, Window.partitionBy("bucket").orderBy("copy", "doc_id")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, whose last half is the next document's start."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt, in_order = with_next(docs, ["doc_id", "text"])
    own = with_sketch(dealt, "text", "sketch")
    pairs = own.select("doc_id", "text", "copy", "sketch", F.lead("text").over(in_order).alias("next_text"),
                       F.lead("sketch").over(in_order).alias("next_sketch")).filter(~F.col("copy"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    both = with_sketch(pairs.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited")),
                       "edited", "edited_sketch")
    near = containment(containment(both, "sketch", "edited_sketch", "near_edited"), "sketch", "next_sketch", "near_next")
    return near.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("sketch").alias("fingerprint"),
                       as_text("edited_sketch").alias("edited_fingerprint"), "near_edited", "near_next")
