"""Removing lines that repeat across documents, exactly or with a few characters changed.

Near-equal lines are found by a segment-partition join: a line is cut into one
segment more than the edits allowed, so two lines within that distance share a
segment unchanged.  Longer lines are allowed more edits.  Segments are indexed by
line length and position; a line looks up its own substrings at the few positions
where a shared segment can stand.  Lines that meet are told apart by how often
common characters occur in them, and what is left by a banded edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm import simhash
from sensorlake.operators import joins

# Edits allowed between two lines, by the length from which the shorter one is allowed them.
Edits = Sequence[tuple[int, int]]
MAX_EDITS: Edits = ((0, 2), (40, 3), (256, 4), (1024, 6))
# The narrowest class of lengths that lines are indexed under; no line is allowed more edits than that.
LENGTH_STEP = 8
# Characters that are counted to tell lines apart before their edit distance is worked out.
COUNTED = "etaoinsrhldcumfpgwybvk 012345679"
# Shorter lines are compared exactly only: a few edits can make another statement of them.
MIN_CHARS = 30
# Lines shorter than that count from three words on, or six characters of a script that doesn't separate words by spaces.
# Single words and marks, such as headings and brackets, repeat by nature and are left alone.
WORDY = r"\S\s+\S+\s+\S|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{6}"
# A document that owes more than this share of its text to one earlier document is a copy of it.
COPY_SHARE = 0.5


def lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``(doc_id, line_no, line, n, line_id, doc_chars)`` of every line that may go.

    Those are the lines with at least ``min_chars`` characters or three words.

    Lines end at a line feed; white space around them doesn't count.  Two
    64-bit hashes make up ``line_id``.  Rows without an id or text have no lines.
    """
    each = docs.filter("doc_id is not null").select(
        "doc_id", F.length("text").alias("doc_chars"), F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    trimmed = each.select("doc_id", "doc_chars", "line_no", F.btrim("raw").alias("line")).withColumn("n", F.length("line"))
    return trimmed.filter((F.col("n") >= min_chars) | F.col("line").rlike(WORDY)).withColumn(
        "line_id", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")))


def length_class(n: Column) -> Column:
    """The least length of the class under which lines of ``n`` characters are indexed.

    Classes are ``LENGTH_STEP`` wide and, from eight times that, a quarter to an
    eighth of the length, so few lines have to look into a second class.
    """
    return n - n % F.greatest(F.lit(LENGTH_STEP), F.call_function("shiftleft", F.lit(1), F.length(F.bin(n)) - 3))


def segments(edits: int, moved: bool | None = None) -> Column:
    """Where to look for the ``edits + 1`` segments of a line: their numbers, places and shifts.

    One half of the segments is counted from the start of the line and the other
    from its end, so they don't depend on its exact length.  Edits can have
    moved a segment: among too few edits to touch every segment, one stays whole
    with no more edits between it and its end of the line than there are
    segments.  ``moved`` picks the moved places only, or the unmoved ones.
    """
    from_start, found = edits // 2 + 1, []
    for number in range(edits + 1):
        before, from_end = (number, False) if number < from_start else (number - from_start, True)
        found += [F.struct(F.lit(number).alias("number"), F.lit(before).alias("before"), F.lit(from_end).alias("from_end"),
                           F.lit(shift).alias("shift"))
                  for shift in range(-before, before + 1) if moved is None or moved == (shift != 0)]
    return F.array(*found).cast("array<struct<number: int, before: int, from_end: boolean, shift: int>>")


def by_length(edits: Edits, low: Column, value: Callable[[int], Column]) -> Column:
    """``value`` of the edits that lines indexed under the length ``low`` are allowed."""
    first, *longer = sorted(edits)
    return reduce(lambda rest, e: F.when(low >= e[0], value(e[1])).otherwise(rest), longer, value(first[1]))


def letter_counts(line: str) -> list[Column]:
    """``letters`` and ``more_letters``: how often common characters occur, in a code that shows how far two lines differ.

    Each count takes four bits of a ring of eight codes in which neighbours
    differ by one bit.  A replaced character changes two counts by one, an added
    one a single count, so lines within ``e`` edits whose lengths differ by ``d``
    differ in at most ``2 * e - d`` bits.
    """
    ring = F.array(*[F.lit(code).cast("long") for code in (0b0000, 0b0001, 0b0011, 0b0111, 0b1111, 0b1110, 0b1100, 0b1000)])

    def packed(characters: str) -> Column:
        counts = [F.length(line) - F.length(F.replace(F.col(line), F.lit(c), F.lit(""))) for c in characters]
        return reduce(lambda bits, count: F.shiftleft(bits, 4).bitwiseOR(F.get(ring, count % 8)), counts, F.lit(0).cast("long"))

    return [packed(COUNTED[:16]).alias("letters"), packed(COUNTED[16:]).alias("more_letters")]


def near_lines(found: DataFrame, edits: Edits | int = MAX_EDITS) -> DataFrame:
    """Pairs ``(line_id, near_id)`` of different lines at most ``edits`` apart, each pair once in either order.

    A single number of ``edits`` holds for lines of every length.
    """
    levels = ((0, edits),) if isinstance(edits, int) else edits
    if max(e for _, e in levels) > LENGTH_STEP or any(start % max(LENGTH_STEP, 1 << max(0, start.bit_length() - 3)) for start, _ in levels):
        raise ValueError(f"at most {LENGTH_STEP} edits, from lengths at which a class of lengths starts")
    n, low, lower = F.col("n"), F.col("low"), F.col("lower")

    def keys(at: Column, moved: bool | None = None) -> Column:
        size = F.floor(at / (by_length(levels, at, F.lit) + 1)).cast("int")

        def key(segment: Column) -> Column:
            start = F.when(segment["from_end"], n - size * (segment["before"] + 1)).otherwise(size * segment["before"])
            return F.xxhash64(at, segment["number"], F.substring("chars", (start + segment["shift"]) * 4 + 1, size * 4))

        return F.transform(by_length(levels, at, lambda e: segments(e, moved)), key)

    # Four bytes a character, so that a segment is cut out without walking through the line.
    each = found.select(F.col("line_id.a").alias("id"), "n", F.encode("line", "UTF-32").alias("chars"), length_class(n).alias("low"))
    each = each.withColumn("lower", length_class(F.greatest(low - 1, F.lit(0))))
    # A line also looks among those of the next lower class if they can be close enough.
    reaches = (low > 0) & (n - by_length(levels, lower, F.lit) < low)
    each = each.select("id", "n", keys(low, False).alias("own"), F.when(reaches, F.concat(keys(low, True), keys(lower))).otherwise(
        keys(low, True)).alias("moved"))
    distinct = each.groupBy("id").agg(F.first("n").alias("n"), F.first("own").alias("own"), F.first("moved").alias("moved"))
    places = distinct.select("id", "n", F.posexplode(F.concat("own", "moved")).alias("at", "key"), F.size("own").alias("n_own")).select(
        "key", "id", "n", (F.col("at") < F.col("n_own")).alias("own"))
    # Most segments stand in one line only and go no further.
    same_key = Window.partitionBy("key")
    shared = joins.materialize(places.withColumn("first", F.min("id").over(same_key)).withColumn("last", F.max("id").over(same_key)).withColumn(
        "indexed", F.max("own").over(same_key)).filter("first <> last and indexed").select("key", "id", "n", "own"))
    wanted = joins.small_side(shared.select("id").distinct())
    texts = joins.materialize(found.withColumn("id", F.col("line_id.a")).join(wanted, "id", "left_semi").groupBy("id", "line_id").agg(
        F.first("line").alias("line")))
    marked = joins.materialize(shared.join(texts.select("id", *letter_counts("line")), "id").withColumn(
        "allowed", by_length(levels, length_class(n), F.lit)))
    others = marked.select("key", *[F.col(c).alias(f"near_{c}") for c in ("id", "n", "letters", "more_letters")])
    # Lines also have to agree on a length in reach, which deals the many variants of one line to different keys.
    index = marked.filter("own").withColumn("near_n", F.explode(F.sequence("n", F.col("n") + F.col("allowed"))))
    in_order = (F.col("near_n") > n) | (F.col("near_id") > F.col("id"))
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"near_{c}"))) for c in ("letters", "more_letters"))
    met = index.join(others, ["key", "near_n"]).filter(in_order & (differing <= 2 * F.col("allowed") + n - F.col("near_n"))).select(
        "id", F.col("near_id").alias("near"), "allowed").distinct()
    both = met.join(texts, "id").join(texts.select(
        F.col("id").alias("near"), F.col("line_id").alias("near_id"), F.col("line").alias("near_line")), "near")
    return both.filter(F.call_function("levenshtein", "line", "near_line", F.col("allowed")) >= 0).select("line_id", "near_id")


def repeats(docs: DataFrame, edits: Edits | int = MAX_EDITS, min_chars: int = MIN_CHARS, copy_share: float = COPY_SHARE) -> DataFrame:
    """``(doc_id, dropped, original)`` for documents with lines that repeat an earlier one; ``dropped`` has their numbers.

    Earlier means a smaller ``doc_id``, or a smaller line number in the same
    document.  ``original`` is the earlier document that wrote more than
    ``copy_share`` of this one's text, if there is one: its ``doc_id`` and, as
    ``numbers``, the first place here of each of its lines.
    """
    found = lines(docs, min_chars)
    firsts = joins.materialize(found.groupBy("line_id").agg(
        F.min(F.struct("doc_id", "line_no")).alias("home"), F.count(F.lit(1)).alias("times")))
    near = near_lines(found.filter(F.col("n") >= min_chars), edits)
    either = near.union(near.select("near_id", "line_id"))
    homes = firsts.select(F.col("line_id").alias("near_id"), F.col("home").alias("near_home"))
    nearest = either.join(homes, "near_id").groupBy("line_id").agg(F.min("near_home").alias("near_home"))
    earliest = firsts.join(nearest, "line_id", "left").filter("times > 1 or near_home < home").select(
        "line_id", F.least("home", "near_home").alias("home"))
    repeated = found.join(joins.small_side(earliest), "line_id").filter(F.struct("doc_id", "line_no") > F.col("home"))
    per_line = repeated.groupBy("doc_id", "home").agg(
        F.sum("n").alias("shared"), F.max("doc_chars").alias("doc_chars"), F.collect_set("line_no").alias("numbers"))
    per_home = per_line.groupBy("doc_id", F.col("home.doc_id").alias("home_id")).agg(
        F.sum("shared").alias("shared"), F.max("doc_chars").alias("doc_chars"), F.flatten(F.collect_list("numbers")).alias("numbers"),
        F.collect_list(F.array_min("numbers")).alias("first_numbers"))
    copied = (F.col("home_id") != F.col("doc_id")) & (F.col("shared") > copy_share * F.col("doc_chars"))
    original = F.when(copied, F.struct(F.col("home_id").alias("doc_id"), F.col("first_numbers").alias("numbers")))
    return per_home.groupBy("doc_id").agg(
        F.flatten(F.collect_list("numbers")).alias("dropped"), F.max_by(original, F.when(copied, F.col("shared"))).alias("original"))


def kept_text(text: str, dropped: str) -> Column:
    """``text`` without the lines whose numbers are in ``dropped``; null drops none."""
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(dropped, i))
    return F.when(F.col(dropped).isNull(), F.col(text)).otherwise(F.array_join(kept, "\n"))


def sparing_copies(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``repeats`` in which near duplicates keep the lines they share with their original.

    Near-duplicate removal takes such a document out as a whole, but could not
    tell it from what its own lines leave over.  So it is spared only when the
    SimHash of what it keeps is near that of what its original keeps.
    """
    found = joins.materialize(found)
    copies = found.filter("original is not null").select(
        "doc_id", F.col("original.doc_id").alias("original_id"), F.array_except("dropped", "original.numbers").alias("spared"))
    # An original that may be spared itself has no settled text to compare with.
    copies = joins.small_side(copies.join(copies.select(F.col("doc_id").alias("original_id")), "original_id", "left_anti"))
    originals = joins.small_side(copies.select(F.col("original_id").alias("doc_id")).distinct().join(found, "doc_id", "left").select(
        "doc_id", "dropped"))
    texts = docs.select("doc_id", "text")
    copy = texts.join(copies, "doc_id").select(
        "doc_id", "original_id", "spared", simhash.fingerprint(kept_text("text", "spared")).alias("copy"))
    original = texts.join(originals, "doc_id").select(
        F.col("doc_id").alias("original_id"), simhash.fingerprint(kept_text("text", "dropped")).alias("original"))
    linked = copy.join(original, "original_id").filter(
        F.bit_count(F.col("copy").bitwiseXOR(F.col("original"))) <= simhash.MAX_BITS).select("doc_id", "spared")
    return found.join(linked, "doc_id", "left").select("doc_id", F.coalesce("spared", "dropped").alias("dropped"))


def without_repeats(
    docs: DataFrame, edits: Edits | int = MAX_EDITS, min_chars: int = MIN_CHARS, spare_copies: bool = False,
) -> DataFrame:
    """The documents without their repeated lines, and ``n_dropped``, how many those were.  Every document stays.

    With ``spare_copies``, documents that near-duplicate removal will take out
    afterwards keep what it knows them by.
    """
    found = repeats(docs, edits, min_chars)
    dropped = joins.small_side(sparing_copies(docs, found) if spare_copies else found.select("doc_id", "dropped"))
    return docs.join(dropped, "doc_id", "left").withColumn("text", kept_text("text", "dropped")).withColumn(
        "n_dropped", F.coalesce(F.size("dropped"), F.lit(0))).select(*docs.columns, "n_dropped")


def document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeats(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with repeated lines removed and their length brought up to date, ready for near-duplicate removal."""
    # Whole rows travel as one column, so their own columns may have any names.
    result = without_repeats(docs.select("doc_id", "text", F.struct("*").alias("row")), spare_copies=True)
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast("long")
    now = {"text": F.col("text"), "n_chars": length}
    return result.select(*[now.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
