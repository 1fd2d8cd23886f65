"""How far the sources of a corpus differ in the words they use, language by language.

Documents become exact sparse term-count vectors (``CountVectorizer``), summed
per source.  A source's term shares, smoothed and scaled to whole numbers, are
then compared with those of every other source and of the whole language.  All
arithmetic is on integers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.operators import joins
from sensorlake.session import fresh_dir

# Tasks run this module's code; ship it by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What stands between terms: ASCII characters that aren't letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCS = 3
VOCABULARY_SIZE = 2**31 - 1
TOP_TERMS = 200
# Stands between a term and its language in a vocabulary key; no term holds it.
MARK = "\0"


def keyed_terms(text: Column, lang: Column) -> Column:
    """The terms of a text in order, with only A-Z lower-cased, each followed by the mark and the language."""

    def key(term: Column) -> Column:
        # lower() also changes other letters, so terms that have any take the slower way.
        plain = F.octet_length(term) == F.length(term)
        low = F.when(plain, F.lower(term)).otherwise(F.translate(term, string.ascii_uppercase, string.ascii_lowercase))
        return F.concat(low, F.lit(MARK), lang)

    return F.transform(F.array_remove(F.split(text, BETWEEN_TERMS), ""), key)


def term_counts(docs: DataFrame, min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """``(lang, source, id, n)``: how often each group uses each kept term; and ``(id, term, lang)``, the vocabulary.

    A language keeps the terms found in at least ``min_docs`` of its documents,
    with no limit on their number.  One fit serves all languages: a vocabulary
    key is a term with its language, so a term's documents are counted within
    each language alone, however many languages there are.  ``docs`` has
    ``lang``, ``source`` and ``text`` without nulls.
    """
    spark = docs.sparkSession
    words = docs.select("lang", "source", keyed_terms(F.col("text"), F.col("lang")).alias("words"))
    # A fit fails when no term is kept, so a key without a term is always there.
    filler = spark.range(min_docs).select(F.array(F.lit(MARK)).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=float(min_docs), vocabSize=VOCABULARY_SIZE).fit(
        words.select("words").unionByName(filler))
    # The vocabulary is read from the saved model, so it doesn't pass through Python.
    saved = fresh_dir(spark, "vocabulary")
    model.save(saved)
    key = F.split("key", MARK, 2)
    vocabulary = spark.read.parquet(f"{saved}/data").select(F.posexplode("vocabulary").alias("id", "key")).filter(
        F.col("key") != MARK).select("id", key[0].alias("term"), key[1].alias("lang"))
    vector = F.unwrap_udt("vector")
    entries = model.transform(words).select("lang", "source", F.explode(F.arrays_zip(
        vector["indices"].alias("id"), vector["values"].alias("n"))).alias("entry"))
    counts = entries.groupBy("lang", "source", F.col("entry.id").alias("id")).agg(F.sum("entry.n").cast("long").alias("n"))
    return counts, vocabulary


def share(n: Column, total: Column) -> Column:
    """``n`` of ``total`` in billionths, rounded down, plus one; ``n`` is at most ``total``.

    Three digits at a time, so that no product outgrows a long.
    """
    parts, rest = F.call_function("div", n, total), n % total
    for _ in range(3):
        rest = rest * 1000
        parts, rest = parts * 1000 + F.call_function("div", rest, total), rest % total
    return parts + 1


def distance(p: str, q: str) -> Column:
    """The whole part of ``(p - q)^2 / q``."""
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(q))


def shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two groups share add to the groups' distance beyond what each adds alone.

    Takes ``id, g, p, p0`` (group ``g`` gives term ``id`` the share ``p``, and
    ``p0`` to terms it doesn't use) in order of ``id``; gives sums for pairs of
    groups ``g, h``, which are yet to be summed over all batches.
    """
    held = None

    def sums(ids: np.ndarray, g: np.ndarray, p: np.ndarray, p0: np.ndarray) -> pa.RecordBatch:
        groups, place = np.unique(g, return_inverse=True)
        codes, values = [], []
        one, step = np.arange(len(ids)), 1
        while len(one):
            one = one[one + step < len(ids)]
            one = one[ids[one] == ids[one + step]]
            for a, b in ((one, one + step), (one + step, one)):
                codes.append(place[a] * len(groups) + place[b])
                values.append((p[a] - p[b]) ** 2 // p[b] - (p[a] - p0[b]) ** 2 // p0[b] - (p0[a] - p[b]) ** 2 // p[b]
                              + (p0[a] - p0[b]) ** 2 // p0[b])
            step += 1
        pairs, where = np.unique(np.concatenate(codes or [one]), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, where, np.concatenate(values or [one]))
        return pa.RecordBatch.from_arrays(
            [pa.array(groups[pairs // max(1, len(groups))]), pa.array(groups[pairs % max(1, len(groups))]), pa.array(total)],
            ["g", "h", "value"])

    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        # The last term may go on in the next batch.
        cut = np.searchsorted(columns[0], columns[0][-1:], "left")[0] if len(columns[0]) else 0
        held = [c[cut:] for c in columns]
        yield sums(*[c[:cut] for c in columns])
    if held is not None:
        yield sums(*held)


def group_pairs(groups: DataFrame, used: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distance of each group from every other of its language, over all kept terms.

    ``groups`` has a number ``g``, the ``size`` of the vocabulary and ``p0``, the
    share of a term that the group doesn't use; ``used`` has the share ``p`` of
    each term it does.  Terms that neither group uses all add the same, and one
    that a single group uses adds what depends on its share alone, so those are
    counted by share.  Only terms that both use are looked at one by one.
    """
    one = groups.select("lang", "source", "g", "size", "p0")
    other = groups.select("lang", F.col("source").alias("item"), F.col("g").alias("h"), F.col("p0").alias("q0"))
    pairs = joins.materialize(one.join(other, "lang").filter("g != h").withColumn("neither", distance("p0", "q0")))
    base = pairs.select("g", "h", (F.col("size") * F.col("neither")).alias("value"))
    shares = joins.materialize(used.groupBy("g", "p").agg(F.count(F.lit(1)).alias("n_terms")))
    first = shares.join(pairs, "g").select(
        "g", "h", (F.col("n_terms") * (distance("p", "q0") - F.col("neither"))).alias("value"))
    second = shares.withColumnsRenamed({"g": "h", "p": "q"}).join(pairs, "h").select(
        "g", "h", (F.col("n_terms") * (distance("p0", "q") - F.col("neither"))).alias("value"))
    both = used.select("id", "g", "p", "p0").repartition("id").sortWithinPartitions("id").mapInArrow(
        shared_terms, "g bigint, h bigint, value bigint")
    total = base.unionByName(first).unionByName(second).unionByName(both).groupBy("g", "h").agg(F.sum("value").alias("value"))
    return total.join(pairs, ["g", "h"]).select("lang", "source", "item", "value")


def divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by distance; part
    ``term`` ranks up to ``top_terms`` terms that the source uses more than its
    language does.  A share counts each kept term once more than it occurs.
    Null ``text``, ``lang`` and ``source`` count as empty text, repeated
    documents count each time, and sources without a kept term are compared like
    any other.  No documents give no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts, vocabulary = map(joins.materialize, term_counts(docs, min_docs))
    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(
        sizes, "lang", "left").fillna(0, ["total", "size"])
    # Without kept terms there is nothing to share out, and the share counts for nothing.
    whole = F.greatest(F.col("total") + F.col("size"), F.lit(1))
    groups = joins.small_side(groups.select(
        "*", F.monotonically_increasing_id().alias("g"), share(F.lit(1).cast("long"), whole).alias("p0"),
        F.sum("total").over(Window.partitionBy("lang")).alias("lang_total")))

    term = Window.partitionBy("id")
    used = counts.join(groups, ["lang", "source"]).withColumn("lang_n", F.sum("n").over(term))
    used = joins.materialize(used.select(
        "lang", "source", "id", "g", "p0", share(F.col("n") + 1, F.col("total") + F.col("size")).alias("p"),
        share(F.col("lang_n") + 1, F.col("lang_total") + F.col("size")).alias("q")))
    telling = used.filter("p > q").join(vocabulary.select("id", "term"), "id").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    pairs = group_pairs(groups, used).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return telling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms).unionByName(
        pairs.withColumn("rank", F.row_number().over(order)))


def document_source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """The audit over all of the ``documents`` table."""
    return divergence(spark.read.parquet(f"{tables}/documents.parquet"))
