"""Signal cleaning, cutting, rebasing and rate estimation over all sensors at once.

The sample table is the largest input and one sensor may hold a large share
of it, so nothing here partitions samples by sensor or respondent alone:
de-duplication and the clock join run on ``(sensor_id, row_no)``, per-sensor
positions use the bucketed helpers of ``operators.ordered``, and interval
cuts use ``operators.ranges``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.calibration import celsius, fahrenheit
from sensorlake.functions.values import clean_missing, is_valid_measurement
from sensorlake.operators import joins, ordered, quantiles, ranges
from sensorlake.operators.joins import materialize
from sensorlake.schemas import CHANNELS, SIGNAL_COLUMNS
from sensorlake.session import shuffle_width

ROW_KEY = ["sensor_id", "row_no"]


def distinct_samples(samples: DataFrame, partitions: int | None = None) -> DataFrame:
    """Samples with verbatim repeats removed (rows equal in ``sensor_id, row_no`` are copies).

    Hash-partitioned on ``(sensor_id, row_no)``: spread evenly however large one
    sensor is, and already as the clock join on the same key needs it.  Only the
    key and the text columns are compared, so a job reads and shuffles no
    channel that it doesn't use, and the rest fits a hash aggregate with no sort.
    The partition count follows the rows, which are counted unless ``partitions`` is
    given: repeating ids and steady clocks compress so well that partitions merged
    by their bytes would hold millions of rows each.
    """
    texts = [c for c, kind in samples.dtypes if kind == "string" and c not in ROW_KEY]
    n = partitions or shuffle_width(samples.sparkSession, samples.count())
    return samples.repartition(n, *ROW_KEY).dropDuplicates([*ROW_KEY, *texts])


def clock_status(samples_distinct: DataFrame, clocks_distinct: DataFrame) -> DataFrame:
    """Per sensor with a companion clock: its study and respondent, row counts of both and whether they differ.

    Both counts come from one partially aggregated union rather than a join.
    Give it the keys of clocked sensors only: no others can differ.
    """
    one, zero, none = F.lit(1).cast("long"), F.lit(0).cast("long"), F.lit(None).cast("string")
    tagged = samples_distinct.select(
        "sensor_id", "study_id", "respondent_id", one.alias("__s"), zero.alias("__c")
    ).unionByName(
        clocks_distinct.select("sensor_id", none.alias("study_id"), none.alias("respondent_id"), zero.alias("__s"),
                               one.alias("__c"))
    )
    per = tagged.groupBy("sensor_id").agg(
        F.min("study_id").alias("study_id"), F.min("respondent_id").alias("respondent_id"),
        F.sum("__s").alias("n_rows"), F.sum("__c").alias("n_clock_rows"),
    )
    return per.filter(F.col("n_clock_rows") > 0).select(
        "sensor_id", "study_id", "respondent_id", "n_rows", "n_clock_rows",
        (F.col("n_rows") != F.col("n_clock_rows")).alias("mismatch"),
    )


def ingest_rows(
    samples: DataFrame, clock_corrections: DataFrame, broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Every distinct signal row with its final time and ``reason``, plus one row per rejected sensor.

    One row per distinct ``(sensor_id, row_no)``: the time is the companion
    clock's at the same ``row_no`` when the sensor has a companion of equal
    length (a row the companion lacks has no usable time), else the sample's
    own; ``source_ts_ms`` keeps the sample's own time; NaN and the missing
    sentinel in channels become null.  ``reason`` is null for a clean row
    (final time a number >= 0), else ``nan_ts`` or ``negative_ts``.  A sensor
    with samples whose companion has another length gives no rows of its own
    and one ``clock_length_mismatch`` row (``row_no`` null, its study and
    respondent filled in).

    Clean and quarantined rows come out of one computation, so a job can
    store both with a single pass over the samples, and every respondent with
    samples has at least one row.
    """
    # Rows without a key belong to no sensor.
    keyed = F.col("sensor_id").isNotNull() & F.col("row_no").isNotNull()
    partitions = shuffle_width(samples.sparkSession, samples.count())
    s = distinct_samples(samples.filter(keyed), partitions)
    c = clock_corrections.filter(keyed).repartition(partitions, *ROW_KEY).distinct()
    # Only sensors with a companion clock are counted, so the keys of all others are shuffled once, above.
    clocked = joins.small_side(clock_corrections.filter(keyed).select("sensor_id").distinct(), broadcast_rows)
    keys = samples.filter(keyed).select(*ROW_KEY, "study_id", "respondent_id").join(clocked, "sensor_id", "left_semi")
    # The result has a row per clocked sensor.  Joining it by shuffle would move every sample by sensor, and one
    # sensor may hold a third of them, so it is broadcast where the count allows.
    status = joins.materialize(clock_status(distinct_samples(keys, partitions), c))
    flags = status.select("sensor_id", "mismatch")
    if status.count() <= broadcast_rows:
        flags = F.broadcast(flags)
    kept = s.join(flags, "sensor_id", "left").filter(F.col("mismatch").isNull() | ~F.col("mismatch"))
    withclock = kept.join(c.withColumnRenamed("ts_ms", "__clock_ts"), ROW_KEY, "left").select(
        "sensor_id", "row_no", "study_id", "respondent_id",
        F.when(F.col("mismatch").isNotNull(), F.col("__clock_ts")).otherwise(F.col("ts_ms")).alias("ts_ms"),
        F.col("ts_ms").alias("source_ts_ms"),
        *[clean_missing(ch).alias(ch) for ch in CHANNELS],
        "arrived_at",
    )
    t = F.col("ts_ms")
    reason = F.when(t.isNull() | F.isnan(t), F.lit("nan_ts")).when(t < 0, F.lit("negative_ts"))
    tagged = withclock.select(*SIGNAL_COLUMNS, reason.alias("reason"))
    rejected = status.filter(F.col("mismatch") & (F.col("n_rows") > 0)).select(
        "sensor_id", "study_id", "respondent_id", F.lit("clock_length_mismatch").alias("reason")
    )
    return tagged.unionByName(rejected, allowMissingColumns=True)


def clean_rows(rows: DataFrame) -> DataFrame:
    """The clean signal rows of ``ingest_rows`` output (or of a table written from it)."""
    return rows.filter(F.col("reason").isNull()).select(*SIGNAL_COLUMNS)


def quarantined_rows(rows: DataFrame) -> DataFrame:
    """``(sensor_id, row_no, reason, ts_ms, source_ts_ms)`` of the rows ``ingest_rows`` set aside."""
    return rows.filter(F.col("reason").isNotNull()).select("sensor_id", "row_no", "reason", "ts_ms", "source_ts_ms")


def ingest(
    samples: DataFrame, clock_corrections: DataFrame, broadcast_rows: int = joins.DEFAULT_BROADCAST_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Clean signal rows and the quarantined rest: ``(clean, quarantine)``, both from ``ingest_rows``."""
    rows = ingest_rows(samples, clock_corrections, broadcast_rows)
    return clean_rows(rows), quarantined_rows(rows)


def clean_signals(samples: DataFrame, clock_corrections: DataFrame) -> DataFrame:
    return ingest(samples, clock_corrections)[0]


def project_channels(samples: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Timestamp first, then each requested channel that exists, in request order; unknown names ignored."""
    present = set(samples.columns)
    wanted = [c for c in channels if c in present and c not in ("sensor_id", "row_no", "ts_ms")]
    return samples.select("sensor_id", "row_no", "ts_ms", *[F.col(f"`{c}`") for c in wanted])


def truncate(
    signal: DataFrame,
    intervals: DataFrame,
    keep: bool = True,
    keys: Sequence[str] = ("study_id", "respondent_id"),
    bucket_rows: int = ordered.DEFAULT_BUCKET_ROWS,
    broadcast_rows: int = ranges.DEFAULT_BROADCAST_ROWS,
    bin_ms: float = ranges.DEFAULT_BIN_MS,
) -> DataFrame:
    """Keep (or drop) the signal rows inside any interval of their respondent, bounds inclusive.

    ``orig_row`` is each row's 1-based position within its sensor before the
    cut.  A row inside several intervals appears once.
    """
    numbered = ordered.ordinal(signal, ["sensor_id"], "row_no", "orig_row", bucket_rows)
    spans = intervals.select(*keys, "start_ms", "end_ms").dropDuplicates([*keys, "start_ms", "end_ms"])
    how = "left_semi" if keep else "left_anti"
    return ranges.range_join(numbered, spans, keys, how=how, broadcast_rows=broadcast_rows, bin_ms=bin_ms)


def rebase_signals(
    signal: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str] = ("study_id", "respondent_id"),
    group: Sequence[str] = ("type", "interval_id"),
    broadcast_rows: int = ranges.DEFAULT_BROADCAST_ROWS,
    bin_ms: float = ranges.DEFAULT_BIN_MS,
) -> DataFrame:
    """One row per signal row and interval group containing it, with ``rebased_ms``."""
    ivs = intervals.select(*keys, *group, "start_ms", "end_ms", "duration_ms")
    return ranges.rebase(signal, ivs, keys, group, broadcast_rows=broadcast_rows, bin_ms=bin_ms)


def with_gaps(signal: DataFrame, bucket_rows: int = ordered.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``gap_ms``: ``ts_ms`` minus the previous row's, per sensor by ``row_no``."""
    prev = ordered.previous_value(signal, ["sensor_id"], "row_no", "ts_ms", "__prev_ts", bucket_rows)
    return prev.withColumn("gap_ms", F.col("ts_ms") - F.col("__prev_ts")).drop("__prev_ts")


def gap_rows(signal: DataFrame, bucket_rows: int = ordered.DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``(sensor_id, study_id, respondent_id, ts_ms, gap_ms)`` per signal row, written once to the shared folder.

    Jobs that read the gaps more than once (the exact median, coverage) share
    this table instead of repeating the cleaning and the bucketed lag.
    """
    g = with_gaps(signal.select("sensor_id", "study_id", "respondent_id", "row_no", "ts_ms"), bucket_rows)
    return materialize(g.select("sensor_id", "study_id", "respondent_id", "ts_ms", "gap_ms"))


def sample_rate(
    signal: DataFrame, approx: bool = False, bucket_rows: int = ordered.DEFAULT_BUCKET_ROWS,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Per sensor: ``n_rows``, the median gap between successive rows and ``rate_hz = 1000 / median``.

    The exact median averages the two middle gaps of an even count and is
    found by ``quantiles.exact_median``, which never holds a whole sensor in
    one task; ``approx=True`` uses only the mergeable quantile sketch (rank
    error at most 1/10000 of the gap count).  ``gaps`` is the ``gap_rows``
    table of ``signal`` when the caller already has it.
    """
    per_sensor = [
        F.min("study_id").alias("study_id"),
        F.min("respondent_id").alias("respondent_id"),
        F.count(F.lit(1)).alias("n_rows"),
    ]
    if approx:
        g = gaps if gaps is not None else with_gaps(
            signal.select("sensor_id", "study_id", "respondent_id", "row_no", "ts_ms"), bucket_rows
        )
        per = g.groupBy("sensor_id").agg(
            *per_sensor, F.percentile_approx("gap_ms", 0.5, 10000).cast("double").alias("median_gap_ms")
        )
    else:
        # The exact median reads the gaps twice (sketch, then band), so it reads the written gap table.
        g = gaps if gaps is not None else gap_rows(signal, bucket_rows)
        per = quantiles.exact_median(
            g.select("sensor_id", "study_id", "respondent_id", "gap_ms"), "sensor_id", "gap_ms", "median_gap_ms",
            extra=per_sensor,
        ).drop("n")
    m = F.col("median_gap_ms")
    return per.withColumn("rate_hz", F.when(m != 0, F.lit(1000.0) / m))


def calibrate_temperature(samples: DataFrame, gain: float = 1.0) -> DataFrame:
    """Fahrenheit and both Celsius forms for every distinct sample with a valid raw temperature."""
    s = distinct_samples(samples.select("sensor_id", "row_no", "temp_raw")).filter(is_valid_measurement("temp_raw"))
    f = fahrenheit("temp_raw", gain)
    return s.select(
        "sensor_id", "row_no", "temp_raw", f.alias("temp_f"), celsius(f).alias("temp_c_approx"),
        celsius(f, exact=True).alias("temp_c_exact"),
    )


def sensor_ids(sensors: DataFrame) -> DataFrame:
    """The distinct ``sensor_id`` of ``sensors``, computed once and broadcast when the list is small enough."""
    return joins.small_side(sensors.select("sensor_id").distinct())


def of_sensors(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``sensor_id`` is in ``ids`` (from ``sensor_ids``, shared by every input it filters)."""
    return df.join(ids, "sensor_id", "left_semi")


def skin_temperature(signal: DataFrame, choice: DataFrame, gain: float = 1.0, exact: bool = False) -> DataFrame:
    """Calibrated temperature of each respondent's chosen skin sensor, one row per clean signal row.

    Pass ``signal`` already restricted to the chosen sensors (``of_sensors``
    before ``clean_signals``) so that only their samples are de-duplicated.
    """
    rows = signal.join(choice.select("sensor_id"), "sensor_id", "left_semi")
    f = fahrenheit("temp_raw", gain)
    return rows.select(
        "study_id", "respondent_id", "sensor_id", "row_no", "ts_ms", f.alias("temp_f"),
        celsius(f, exact=exact).alias("temp_c"),
    )
