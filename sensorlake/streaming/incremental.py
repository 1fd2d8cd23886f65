"""Structured Streaming jobs that keep a batch result exact while input arrives in any order.

Both jobs follow one pattern inside ``foreachBatch``:

1. **Land** the micro-batch in its own folder of a landing table, with dynamic
   partition overwrite and as it came, without a shuffle.  A batch replayed
   after a restart overwrites exactly its own folder, so landing is idempotent
   and nothing is lost or doubled.
2. **Recompute** the batch job for the targets the micro-batch touched, from
   all landed rows of those targets, and overwrite their
   output partitions.  Repeats across batches, late rows and results that
   change when more rows arrive (a slide start that finds its end, a clock
   companion whose length now differs) all come out as in the batch job.

Recomputing a target costs its landed rows, so a target that keeps receiving
rows in many batches is re-read each time; the output itself never holds
duplicates.  The checkpoint folder and tables live under the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import joins
from sensorlake.sinks.tables import write_partitioned


def touched_rows(landed: DataFrame, touched: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``landed`` whose ``keys`` equal (null-safely) those of a row of ``touched``.

    The targets are broadcast if a count allows it, so that the landed rows
    aren't shuffled to be filtered.
    """
    t = joins.small_side(touched.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct())
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__t_{k}"))
        cond = term if cond is None else cond & term
    return landed.join(t, cond, "left_semi")


def run_incremental(
    source: DataFrame,
    landing: str,
    output: str,
    checkpoint: str,
    land_keys: Sequence[str],
    out_keys: Sequence[str],
    landing_schema,
    recompute: Callable[[DataFrame], DataFrame],
    cluster_cols: Sequence[str] = (),
    available_now: bool = True,
    spread: Sequence = (),
) -> StreamingQuery:
    """Start the stream: land each micro-batch, then recompute and overwrite the touched output partitions.

    ``recompute`` maps the landed rows of the touched targets to output rows
    carrying ``out_keys``.  ``spread`` keys split a large target over several
    write tasks (see ``sinks.tables.write_partitioned``).
    """
    land_keys, out_keys = list(land_keys), list(out_keys)

    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("batch_id", F.lit(int(batch_id)))
        tagged.write.partitionBy("batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(landing)
        everything = spark.read.schema(landing_schema).parquet(landing)
        touched = everything.filter(F.col("batch_id") == F.lit(int(batch_id))).select(*land_keys)
        if touched.isEmpty():
            return
        landed = touched_rows(everything, touched, land_keys).drop("batch_id")
        result = recompute(landed)
        write_partitioned(result, output, out_keys, overwrite=True, cluster_cols=cluster_cols, spread=spread)

    writer = source.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def landed_schema(spark: SparkSession, base_schema) -> str:
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base_schema.fields)
    return f"{fields}, batch_id bigint"
