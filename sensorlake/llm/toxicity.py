"""Toxicity by compression distance: a word that a dictionary of toxic text compresses better than one of ordinary text.

Two zstandard dictionaries are built from labelled documents.  Every window
(one word, lower-cased) is compressed with both; the difference of the two
lengths says which kind of text it belongs to, and because compression matches
parts of words it also finds inflected and compounded forms.  A document's
score is a calibrated function of its two most toxic windows.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Labelled documents per class that a model is fitted on, and the longest document taken into that sample.
SAMPLE_DOCS = 4000
SAMPLE_CHARS = 20_000
ORDINARY_WORDS = 2000
STEMS = range(4, 9)

# Both dictionaries end in this text and every window is followed by it: it always compresses to the same few bytes,
# so a window's own cost shows even where zstandard would store so short an input raw.
ANCHOR = bytes(range(1, 25))
# The cache of compressed windows starts anew beyond this many, which bounds a Python worker's memory.
CACHE_WORDS = 200_000


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=17, hash_log=14, chain_log=15, search_log=5,
        target_length=32, write_content_size=False, write_checksum=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=options)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=options)


def dictionary(words: list[bytes]) -> bytes:
    """A raw zstandard dictionary of ``words``, the most telling ones last, where matches are cheapest."""
    return b" " + b" ".join(reversed(words)) + b" " + ANCHOR


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights (constant, most toxic window, second) that turn distances into a score."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, float, float]


class Distances:
    """The two largest compression distances of a text, with a bounded cache of windows."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = compressor(toxic).compress, compressor(ordinary).compress
        self.base = len(self.toxic(b"  " + ANCHOR))
        self.cache: dict[bytes, int] = {}

    def window(self, word: bytes) -> int:
        padded = b" " + word + b" " + ANCHOR
        with_toxic = len(self.toxic(padded))
        # Nothing of the word occurs in the toxic dictionary: it is as far from toxic text as any word can be.
        if with_toxic >= self.base + len(word):
            return -len(word)
        return len(self.ordinary(padded)) - with_toxic

    def of(self, text: str | None) -> tuple[int, int]:
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        first = second = -8
        for word in set((text or "").encode("utf-8", "surrogatepass").lower().split()):
            d = self.cache.get(word)
            if d is None:
                d = self.cache[word] = self.window(word)
            if d > second:
                first, second = max(first, d), min(first, d)
        return first, second


@functools.lru_cache(maxsize=2)
def distances(toxic: bytes, ordinary: bytes) -> Distances:
    """One set of compressors and one cache per dictionary pair and Python worker."""
    return Distances(toxic, ordinary)


def telling_words(toxic: list[str], ordinary: list[str]) -> tuple[list[bytes], list[bytes]]:
    """All words that mark toxic documents, by evidence, and the most frequent words of ordinary ones.

    The evidence of a word is that of its best stem: how many toxic documents
    hold the stem, times the logarithm of how much rarer it is elsewhere.
    Documents that have it between the same two words count once, so the
    chance words of a text with many copies are no evidence.
    """

    def spread(texts: list[str]) -> tuple[Counter, Counter]:
        words, stems = Counter(), Counter()
        for text in texts:
            own = set(text.encode("utf-8", "surrogatepass").lower().split())
            words.update(own)
            stems.update({w[:k] for w in own for k in STEMS if len(w) >= k})
        return words, stems

    (toxic_words, toxic_stems), (ordinary_words, ordinary_stems) = spread(toxic), spread(ordinary)
    least = max(2, len(toxic) // 200)

    # Only stems in enough documents get a set of places, which bounds memory.
    places: dict[bytes, set[tuple[bytes, bytes]]] = {s: set() for s, n in toxic_stems.items() if n >= least}
    for text in toxic:
        own = [b"", *text.encode("utf-8", "surrogatepass").lower().split(), b""]
        first: dict[bytes, tuple[bytes, bytes]] = {}
        for before, word, after in zip(own, own[1:], own[2:]):
            for k in STEMS:
                if len(word) >= k and word[:k] in places:
                    first.setdefault(word[:k], (before, after))
        for stem, place in first.items():
            places[stem].add(place)

    def evidence(stem: bytes) -> float:
        n = len(places.get(stem, ()))
        ratio = n / len(toxic) / ((ordinary_stems[stem] + 0.5) / len(ordinary))
        return n * math.log(ratio) if n >= least and ratio > 20 else 0.0

    best = {w: max([0.0, *(evidence(w[:k]) for k in STEMS if len(w) >= k)]) for w in toxic_words}
    marked = sorted((w for w in best if best[w] > 0), key=lambda w: (-best[w], -toxic_words[w], w))
    usual = sorted(ordinary_words, key=lambda w: (-ordinary_words[w], w))
    return marked, usual[:ORDINARY_WORDS]


def calibrate(points: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float, float]:
    """Weighted, lightly ridged logistic regression of ``toxic`` on the two distances (Newton's method)."""
    x, beta = np.column_stack([np.ones(len(points)), points]), np.zeros(3)
    ridge = np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (toxic - p)) - ridge @ beta
        step = np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + ridge, gradient)
        beta += np.clip(step, -5, 5)
    return tuple(float(b) for b in beta)


def fit(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel | None:
    """A model from labelled documents, or None when there is nothing to learn.

    That is so when a class has no labelled text or no word marks the toxic one.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null labels are ignored).
    The model is fitted on at most ``sample_docs`` documents of each class, the
    first by a hash of their id, of up to ``SAMPLE_CHARS`` characters each, so
    what reaches the driver is bounded.  Three quarters of them fill the
    dictionaries; the rest calibrate the score, weighted to the classes' real shares.
    """
    usable = docs.filter(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id")
    labelled = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(
        usable, "doc_id", "left_semi")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    ids = functools.reduce(DataFrame.unionByName, [
        labelled.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs) for c in (0, 1)])
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter(
        F.length("text").between(1, SAMPLE_CHARS)).collect()
    rows = sorted({r["doc_id"]: r for r in rows}.values(), key=lambda r: r["doc_id"])
    texts = {c: [r["text"] for r in rows if r["toxic"] == c] for c in (0, 1)}
    # With few documents, every one serves for both.
    few = min(map(len, texts.values())) < 8
    toxic, ordinary = telling_words(*([t for i, t in enumerate(texts[c]) if few or i % 4] for c in (1, 0)))
    if not toxic:
        return None
    pair = dictionary(toxic), dictionary(ordinary)
    near = Distances(*pair)
    held = [(c, t) for c in (0, 1) for i, t in enumerate(texts[c]) if few or i % 4 == 0]
    share = np.array([counts[c] / len(texts[c]) for c, _ in held])
    return ToxicityModel(*pair, calibrate(np.array([near.of(t) for _, t in held], float),
                                          np.array([c for c, _ in held], float), share / share.mean()))


def score(text: Column | str, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, 0 to 1.  Null counts as empty; without a model every text scores 0."""
    if model is None:
        return F.lit(0.0)

    def each(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        near, (constant, first, second) = distances(model.toxic, model.ordinary), model.weights
        for batch in batches:
            d = np.array([near.of(t.as_py()) for t in batch], float).reshape(-1, 2)
            yield pa.array(1 / (1 + np.exp(-np.clip(constant + d @ [first, second], -30, 30))))

    return F.arrow_udf(each, "double")(F.col(text) if isinstance(text, str) else text)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept away from training: one fold by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, by a model that saw none of the held-out ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = fit(docs.select("doc_id", "text"), labels.filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(spark: SparkSession, docs: DataFrame, tables: str, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, unchanged; the model learns from the labels beside them."""
    model = fit(docs.select("doc_id", "text"), spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.filter(score("text", model) < threshold)
