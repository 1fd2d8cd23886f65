"""Position-dependent operations within a key, without putting a whole key in one task.

A plain ``Window.partitionBy(sensor).orderBy(row_no)`` sends every row of a
sensor to one task; one sensor can hold a large share of all samples.  These
helpers split each key into buckets of ``bucket_rows`` consecutive positions,
run the window inside each bucket, and stitch the buckets together through a
small per-bucket summary table (one row per key and bucket).

They require the order column to be a whole number unique within the key
(``row_no`` after de-duplication), so that a bucket holds at most
``bucket_rows`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.session import shuffle_width

DEFAULT_BUCKET_ROWS = 1 << 20
_BUCKET = "__bucket"


def _with_bucket(df: DataFrame, order_col: str, bucket_rows: int) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(int(bucket_rows))))


def _spread(b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each bucket in one task, and the buckets in many: partitions merged by their compressed bytes sort too many rows each."""
    return b.repartition(shuffle_width(b.sparkSession), *keys, _BUCKET)


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    out_col: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within ``keys`` ordered by ``order_col``."""
    keys = list(keys)
    b = _with_bucket(df, order_col, bucket_rows)
    counts = b.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, _BUCKET, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
    return (
        _spread(b, keys).join(offsets, [*keys, _BUCKET], "inner")
        .withColumn(out_col, F.row_number().over(inside) + F.col("__offset"))
        .drop(_BUCKET, "__offset")
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row within ``keys`` by ``order_col`` (null on the first)."""
    keys = list(keys)
    b = _with_bucket(df, order_col, bucket_rows)
    last = b.groupBy(*keys, _BUCKET).agg(F.max_by(value_col, order_col).alias("__last"))
    by_bucket = Window.partitionBy(*keys).orderBy(_BUCKET)
    carry = last.select(*keys, _BUCKET, F.lag("__last").over(by_bucket).alias("__carry"))
    inside = Window.partitionBy(*keys, _BUCKET).orderBy(order_col)
    first_in_bucket = F.row_number().over(inside) == 1
    return (
        _spread(b, keys).join(carry, [*keys, _BUCKET], "inner")
        .withColumn(out_col, F.when(first_in_bucket, F.col("__carry")).otherwise(F.lag(value_col).over(inside)))
        .drop(_BUCKET, "__carry")
    )
