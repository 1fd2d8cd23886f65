"""Document quality rules whose cutoffs adapt to each language and source.

Two fixed rules catch what is junk anywhere: too few words, and text that is
mostly repeated phrases.  Every other measure is judged against its peers:
quantile sketches per language and source give each group an upper fence, and
a document beyond a fence of its group is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import joins

MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Per measure: the smallest spread counted as normal.  It keeps groups whose documents are all alike from
# rejecting a document for a trifle.
SPREADS: Mapping[str, float] = {"symbol_share": 0.02, "word_length": 1.0, "dup_line_share": 0.02}
FENCE = 6.0
MIN_GROUP = 200
SKETCH_K = 200


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a ``width``-word window that occurs at least twice."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    window = codes[:n]
    for k in range(1, width):
        window = np.unique(window * len(ids) + codes[k:n + k], return_inverse=True)[1]
    twice = np.bincount(window)[window] > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:n + k] |= twice
    return int(covered.sum())


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)`` of one whole text; null counts as empty.

    Words are runs of anything but the six ASCII white-space characters.  A
    duplicate line holds a word and equals an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def measure(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the struct column ``into`` with the measures of each whole text."""

    names = [m.split()[0] for m in MEASURES.split(", ")]

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One text at a time becomes a Python string; a batch may hold very long ones.
        for batch in batches:
            measured = [measure_text(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([m[i] for m in measured], pa.int64()) for i in range(len(names))],
                                             names)

    return docs.withColumn(into, F.arrow_udf(each, MEASURES)(F.col(text)))


def base_failed(m: str = "measures", min_words: int = MIN_WORDS, max_repeat: float = MAX_REPEAT_SHARE) -> Column:
    """Whether a document fails a fixed rule: too short, or more than ``max_repeat`` of its words in repeated phrases."""
    return (F.col(f"{m}.n_words") < min_words) | (F.col(f"{m}.n_repeat_words") > max_repeat * F.col(f"{m}.n_words"))


def shares(m: str = "measures") -> dict[str, Column]:
    """The measures that are judged against a document's peers."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    return {
        "symbol_share": F.col(f"{m}.n_symbols") / words,
        "word_length": F.col(f"{m}.word_chars") / words,
        "dup_line_share": F.col(f"{m}.n_dup_lines") / words,
    }


def fences(measured: DataFrame, m: str = "measures", fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per ``(lang, source)`` with the upper fence of every share, from mergeable quantile sketches.

    A fence lies ``fence`` spreads above the median.  The spread is the
    distance from the lower quartile to the median, which junk at the upper
    end does not stretch, or the measure's smallest normal spread if larger.
    Documents that fail a fixed rule do not shape the fences.  The sketches of
    a language's sources merge into one of the language, and those into one of
    everything; a group with fewer than ``min_group`` documents takes the
    fences of the next wider one.
    """
    names = list(SPREADS)
    sound = ~base_failed(m)
    sketched = measured.select("lang", "source", *[F.when(sound, c).alias(n) for n, c in shares(m).items()])
    per_source = sketched.groupBy("lang", "source").agg(
        F.count(names[0]).alias("n"), *[F.kll_sketch_agg_double(n, F.lit(SKETCH_K)).alias(n) for n in names])

    def merged(*keys: str) -> DataFrame:
        return per_source.filter("n > 0").groupBy(*keys).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in names])

    def limits(sketches: DataFrame, name: str, least: int) -> DataFrame:
        def limit(n: str) -> Column:
            lower, median = (F.kll_sketch_get_quantile_double(n, F.lit(q)) for q in (0.25, 0.5))
            return median + fence * F.greatest(median - lower, F.lit(SPREADS[n]))

        keys = [c for c in ("lang", "source") if c in sketches.columns]
        return sketches.select(*keys, F.when(F.col("n") >= least, F.struct(*[limit(n).alias(n) for n in names])).alias(name))

    own, wider, widest = (limits(per_source, "own", min_group), limits(merged("lang"), "wider", min_group),
                          limits(merged(), "widest", 1))
    same_lang = F.col("o.lang").eqNullSafe(F.col("w.lang"))
    return own.alias("o").join(wider.alias("w"), same_lang, "left").join(F.broadcast(widest), F.lit(True), "left").select(
        "o.lang", "o.source", F.coalesce("own", "wider", "widest").alias("fences"))


def judge(measured: DataFrame, m: str = "measures", fence: float = FENCE, min_group: int = MIN_GROUP) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that carry the measures ``m``.

    A document is kept when it passes the fixed rules and no share lies beyond
    its group's fence.  Null languages and sources are groups of their own; an
    empty table gives an empty result.  ``measured`` is read twice, so write it
    first when measuring again costs more than storing it.
    """
    limits = joins.small_side(fences(measured, m, fence, min_group)).alias("f")
    d = measured.alias("d")
    same = F.col("d.lang").eqNullSafe(F.col("f.lang")) & F.col("d.source").eqNullSafe(F.col("f.source"))
    within = [c <= F.col(f"f.fences.{n}") for n, c in shares(f"d.{m}").items()]
    failed = base_failed(f"d.{m}")
    kept = ~failed & F.coalesce(within[0] & within[1] & within[2], F.lit(True))
    return d.join(limits, same, "left").select("d.*", failed.alias("base_failed"), kept.alias("kept"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict for every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    measured = joins.materialize(measure(docs).select("doc_id", "lang", "source", "measures"))
    return judge(measured).select("doc_id", "measures.*", "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the quality rules, unchanged."""
    # Whole rows travel as one column, so their own columns may have any names.
    rows = docs.select("lang", "source", "text", F.struct("*").alias("row"))
    return judge(measure(rows)).filter("kept").select("row.*")
