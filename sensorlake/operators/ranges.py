"""Range joins of time points (signal samples, marker times) against intervals.

Catalyst has no range-join optimisation: a join on ``K`` with a ``between``
condition tests every interval of a respondent against every sample.  Two
physical strategies are offered behind one function:

* **broadcast** -- when the interval side has at most ``broadcast_rows`` rows
  (counted, not estimated), it is broadcast and the samples are never shuffled.
  The interval side is materialised once into the session's checkpoint folder
  before it is counted, so the count and the join share one computation and
  the join does not depend on recomputing the interval lineage;
* **binned** -- otherwise each interval is exploded over the fixed time bins
  it covers and ``floor(ts / bin_ms)`` joins the keys.  A sample lies in one
  bin, so nothing is duplicated, and one respondent's samples spread over many
  bins (and therefore tasks) instead of sitting in one.

Rebasing uses non-overlapping *effective* fragments: a fragment matches only
times above the largest end of the fragments ordered before it, so each time
meets at most the earliest fragment that contains it, with no de-duplication
shuffle of the samples.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.joins import materialize

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BIN_MS = 60_000.0
_BIN = "__bin"


def _valid_ranges(ranges: DataFrame, start: str, end: str) -> DataFrame:
    s, e = F.col(start), F.col(end)
    return ranges.filter(s.isNotNull() & e.isNotNull() & ~F.isnan(s) & ~F.isnan(e) & (s <= e))


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    ts: str = "ts_ms",
    start: str = "start_ms",
    end: str = "end_ms",
    how: str = "inner",
    extra: Column | None = None,
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bin_ms: float = DEFAULT_BIN_MS,
) -> DataFrame:
    """Join points to the ranges of the same ``keys`` that contain them, bounds inclusive.

    ``how`` is any join type with the points on the left (``inner``,
    ``left``, ``left_semi``, ``left_anti``).  Range rows with a null or NaN
    bound, or with ``start > end``, match nothing.  Columns of ``ranges`` other
    than ``keys`` must not clash with columns of ``points``; the range keys
    are dropped from the output.  ``extra`` is an additional join condition.
    """
    keys = list(keys)
    ranges = materialize(_valid_ranges(ranges, start, end))
    cond = [F.col(k) == F.col(f"__rk_{i}") for i, k in enumerate(keys)]
    cond += [F.col(ts) >= F.col(start), F.col(ts) <= F.col(end)]
    if extra is not None:
        cond.append(extra)
    renamed = ranges.select(
        *[F.col(k).alias(f"__rk_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in ranges.columns if c not in keys],
    )
    n = ranges.count()
    if n <= broadcast_rows:
        out = points.join(F.broadcast(renamed), _and(cond), how)
    else:
        width = F.lit(float(bin_ms))
        binned = renamed.withColumn(
            _BIN, F.explode(F.sequence(F.floor(F.col(start) / width), F.floor(F.col(end) / width)))
        ).withColumnRenamed(_BIN, "__rbin")
        p = points.withColumn(_BIN, F.floor(F.col(ts) / width))
        out = p.join(binned, _and([*cond, F.col(_BIN) == F.col("__rbin")]), how).drop(_BIN, "__rbin")
    return out.drop(*[f"__rk_{i}" for i in range(len(keys))])


def _and(conds: Sequence[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def effective_fragments(
    intervals: DataFrame,
    group: Sequence[str],
    start: str = "start_ms",
    end: str = "end_ms",
    duration: str = "duration_ms",
) -> DataFrame:
    """Order each group's fragments by (start, end) and add ``__offset`` and ``__prev_end``.

    ``__offset`` is the sum of the durations of earlier fragments, the new
    clock's value at the fragment's start.  ``__prev_end`` is the largest end
    among earlier fragments: a time at or below it already lies in an earlier
    fragment.  Fragments with a null bound are left out.
    """
    group = list(group)
    frags = _valid_ranges(intervals, start, end)
    w = Window.partitionBy(*group).orderBy(F.col(start), F.col(end), F.col(duration))
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return frags.select(
        *group,
        F.col(start),
        F.col(end),
        F.coalesce(F.sum(duration).over(earlier), F.lit(0.0)).alias("__offset"),
        F.max(end).over(earlier).alias("__prev_end"),
    )


def rebase(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    ts: str = "ts_ms",
    out: str = "rebased_ms",
    outside: str = "drop",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    bin_ms: float = DEFAULT_BIN_MS,
) -> DataFrame:
    """Put points on the clock of each interval group's concatenated fragments.

    ``rebased = ts - start of the earliest fragment containing ts + durations
    of the fragments before it``.  ``keys`` match points to intervals (the
    respondent); ``group`` names an interval (e.g. type and interval id) and
    is added to the output.  ``outside``: ``drop`` keeps only points inside a
    fragment (one row per point and group); ``keep`` and ``null`` keep every
    point, with its own time or null when outside, and expect one group per key.
    """
    keys, group = list(keys), list(group)
    frags = effective_fragments(intervals, [*keys, *group]).withColumnRenamed("start_ms", "__fs").withColumnRenamed(
        "end_ms", "__fe"
    )
    extra = F.col("__prev_end").isNull() | (F.col(ts) > F.col("__prev_end"))
    how = "inner" if outside == "drop" else "left"
    if outside not in ("drop", "keep", "null"):
        raise ValueError("outside must be drop, keep or null")
    joined = range_join(points, frags, keys, ts, "__fs", "__fe", how, extra, broadcast_rows, bin_ms)
    shifted = F.col(ts) - F.col("__fs") + F.col("__offset")
    if outside == "keep":
        shifted = F.when(F.col("__fs").isNotNull(), shifted).otherwise(F.col(ts))
    return joined.withColumn(out, shifted).drop("__fs", "__fe", "__offset", "__prev_end")
