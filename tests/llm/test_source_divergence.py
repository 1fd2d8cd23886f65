"""The source audit against a brute-force version in whole numbers, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from sensorlake.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, id long, words string, g long, p long, value string"


def brute(docs, min_docs, top):
    """Every share and distance one by one, as their definitions say."""
    texts = [(lang or "", source or "", [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")])
             for text, lang, source in docs]
    spread, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, found in texts:
        spread[lang].update(set(found))
        counts[lang, source].update(found)
    kept = {lang: sorted(t for t, n in spread[lang].items() if n >= min_docs) for lang, _ in counts}

    def shares(n, terms):
        total = sum(n[t] for t in terms) + len(terms)
        return {t: 1 + 10**9 * (n[t] + 1) // total for t in terms}

    p = {group: shares(n, kept[group[0]]) for group, n in counts.items()}
    q = {lang: shares(sum((n for group, n in counts.items() if group[0] == lang), Counter()), terms)
         for lang, terms in kept.items()}
    rows = set()
    for lang, source in counts:
        mine = p[lang, source]
        pairs = [(other, sum((mine[t] - p[lang, other][t]) ** 2 // p[lang, other][t] for t in kept[lang]))
                 for group, other in counts if group == lang and other != source]
        marks = [(t, (mine[t] - q[lang][t]) ** 2 // q[lang][t]) for t in kept[lang]
                 if counts[lang, source][t] and mine[t] > q[lang][t]]
        for part, items in (("pair", pairs), ("term", marks)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
            rows |= {(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)
                     if part == "pair" or rank <= top}
    return rows


def test_divergence_equals_brute_force(spark):
    rng = random.Random(3)
    words = ["a", "b", "Bee", "bee", "É", "é", "Über", "日本", "😀", "sea", "don't", "x1y", "tail"]
    docs = [(" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s", "t", "ü", None]))
            for _ in range(60)]
    docs += [(None, "en", "silent"), ("once only", "fr", "a"), ("twice", "fr", "b"), ("", "", ""), *docs[:5], ("a " * 50_000, "en", "s")]
    table = spark.createDataFrame([(i, *d, i, "w", i, i, "v") for i, d in enumerate(docs)], SCHEMA)
    for min_docs, top in ((3, 200), (2, 3)):
        got = source_divergence.divergence(table, min_docs, top).collect()
        assert {tuple(r) for r in got} == brute(docs, min_docs, top)
        assert len(got) == len({tuple(r) for r in got})


def test_no_documents_and_no_kept_terms(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "one", "en", "a", 0, "", 0, 0, ""), (2, "two", "en", "b", 0, "", 0, 0, "")]
    got = source_divergence.divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_terms_may_span_batches():
    rng = random.Random(5)
    rows = sorted((rng.randint(0, 9), g, rng.randint(1, 10**9), g + 1) for g in range(6) for _ in range(8))
    rows = list({r[:2]: r for r in rows}.values())

    def total(size):
        batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i:i + size])], ["id", "g", "p", "p0"])
                   for i in range(0, len(rows), size)]
        sums = Counter()
        for batch in source_divergence.shared_terms(iter(batches)):
            for g, h, value in zip(*(np.asarray(c) for c in batch.columns)):
                sums[int(g), int(h)] += int(value)
        return sums

    assert total(3) == total(100)
