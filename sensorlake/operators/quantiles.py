"""Exact medians per key without gathering a key's values into one task.

``percentile`` keeps every distinct value of a group in one aggregation
buffer, and a window sorts a whole key in one task; one sensor may hold a
third of all samples.  ``exact_median`` instead narrows each key's median to a
thin band of candidates and sorts only those:

1. a mergeable quantile sketch (``percentile_approx``, partially aggregated)
   gives per key two values whose ranks bracket the middle rank for certain,
   since the sketch's rank error is at most ``n / accuracy``;
2. one partially aggregated pass counts, per key, the values below the band
   and the occurrences of each distinct value inside it, tagged with one of
   ``sub_buckets`` equal-width slices of the band;
3. a window over the slice totals (at most ``sub_buckets + 1`` rows per key)
   finds the slice holding each middle rank, and a window over the distinct
   values of that slice alone finds the value at the rank.  The band holds
   about ``4 n / accuracy`` values, which still grows with the key, so no
   window ever spans the whole band of a large key.

Keys whose band misses the middle rank (which the sketch's error bound rules
out) are answered by the direct ``percentile`` aggregate, so the result is
exact either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.joins import materialize

DEFAULT_ACCURACY = 10_000
# Keys with at most this many rows take the per-key table by broadcast.
DEFAULT_BROADCAST_KEYS = 1_000_000
# Equal-width slices of each key's band; only the slices holding the middle ranks are sorted.
DEFAULT_SUB_BUCKETS = 4096


def exact_median(
    values: DataFrame,
    key: str,
    value: str,
    out: str = "median",
    accuracy: int = DEFAULT_ACCURACY,
    broadcast_keys: int = DEFAULT_BROADCAST_KEYS,
    extra: Sequence[Column] = (),
    sub_buckets: int = DEFAULT_SUB_BUCKETS,
) -> DataFrame:
    """Per ``key``: ``n`` (non-null values) and the exact median of ``value`` as ``out``.

    The median of an even count is the mean of the two middle values; a key
    whose values are all null has a null median.  Keys with no rows at all
    are absent.  ``extra`` are further named aggregates over ``values`` per
    key, computed in the same pass as the sketch and returned as columns.
    """
    extra = list(extra)
    delta = 2.0 / accuracy
    bounds = values.groupBy(key).agg(
        F.count(value).alias("__n"),
        F.percentile_approx(value, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("__q"),
        *extra,
    )
    extra_cols = [c for c in bounds.columns if c not in (key, "__n", "__q")]
    bounds = bounds.select(key, "__n", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"), *extra_cols)
    v = values.select(key, value)
    bounds = materialize(bounds)
    few = bounds.count() <= broadcast_keys
    small = F.broadcast(bounds.select(key, "__lo", "__hi")) if few else bounds.select(key, "__lo", "__hi")
    banded = v.filter(F.col(value).isNotNull()).join(small, key).filter(F.col(value) <= F.col("__hi"))
    x, lo, hi = F.col(value), F.col("__lo"), F.col("__hi")
    n_sub = F.lit(int(sub_buckets))
    # Slice -1 holds the values below the band; slices follow value order, so slice totals add up in rank order.
    slice_no = (
        F.when(x < lo, F.lit(-1))
        .when(hi > lo, F.least(F.floor((x - lo) / (hi - lo) * n_sub), n_sub - 1))
        .otherwise(F.lit(0))
        .cast("long")
    )
    band_value = F.when(x >= lo, x)
    counts = materialize(
        banded.groupBy(key, slice_no.alias("__s"), band_value.alias("__v")).agg(F.count(F.lit(1)).alias("__c"))
    )
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.ceil((F.col("__n") + 1) / 2)

    def holds(k):
        return (F.col("__before") < k) & (k <= F.col("__cum"))

    slices = counts.groupBy(key, "__s").agg(F.sum("__c").alias("__c"))
    w = Window.partitionBy(key).orderBy("__s")
    cum = F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0))
    totals = slices.join(bounds.select(key, "__n"), key).select(
        key, "__s", "__n", cum.alias("__cum"), (cum - F.col("__c")).alias("__before")
    )
    # At most two slices per key: the ones holding the two middle ranks.
    chosen = totals.filter((F.col("__s") >= 0) & (holds(k1) | holds(k2))).select(
        key, "__s", "__n", F.col("__before").alias("__offset")
    )
    chosen = F.broadcast(chosen) if few else chosen
    inside = Window.partitionBy(key, "__s").orderBy("__v")
    cum_in = F.col("__offset") + F.sum("__c").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.join(chosen, [key, "__s"]).select(
        key, "__v", "__n", cum_in.alias("__cum"), (cum_in - F.col("__c")).alias("__before")
    )

    def at(k):
        return F.max(F.when(F.col("__v").isNotNull() & holds(k), F.col("__v")))

    picked = materialize(ranked.groupBy(key, "__n").agg(at(k1).alias("__v1"), at(k2).alias("__v2")))
    found = picked.filter(F.col("__v1").isNotNull() & F.col("__v2").isNotNull()).select(
        key, F.col("__n").alias("n"), ((F.col("__v1") + F.col("__v2")) / 2).alias(out)
    )
    missed = bounds.select(key, "__n").join(found.select(key), key, "left_anti")
    if missed.filter(F.col("__n") > 0).isEmpty():
        empty = missed.select(key, F.col("__n").alias("n"), F.lit(None).cast("double").alias(out))
        result = found.unionByName(empty)
    else:
        direct = v.join(missed.select(key), key, "left_semi").groupBy(key).agg(
            F.count(value).alias("n"), F.percentile(value, 0.5).cast("double").alias(out)
        )
        result = found.unionByName(direct)
    if not extra_cols:
        return result
    side = bounds.select(key, *extra_cols)
    return result.join(F.broadcast(side) if few else side, key)
