"""Document operators against brute force and exact round trips, on small tables with nulls, ties and odd texts."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import bpe, line_dedup, packing, quality, simhash, sketches, toxicity
from sensorlake.llm.vocabulary import unit_encoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, dropped long, bucket string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts):
    """Documents with extra columns named like those the operators use themselves."""
    rows = [(i, t, "en", None if i % 7 else "web", len(t or ""), "x", i, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    plain = [words(rng, 80) for _ in range(20)]
    return [None, "", " \n\t", "one", *plain, plain[0], plain[0] + " more", words(rng, 30_000), "x" * 40_000, "ü日本😀 " * 60]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_every_stage_keeps_columns_and_takes_an_empty_table(spark, odd_texts, tmp_path):
    docs = documents(spark, odd_texts)
    labels = spark.createDataFrame([(5, 1, 0), (6, 1, 1), (7, 0, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (quality.keep_good, toxicity.keep_civil, line_dedup.drop_repeated_lines, simhash.keep_one_each):
        assert stage(spark, docs, str(tmp_path)).schema.names == docs.schema.names
        assert stage(spark, docs, str(tmp_path)).count() > 0
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert packing.pack_documents(spark, docs.limit(0), "").count() == 0


def test_measures_by_hand():
    assert quality.measure_text(None) == (0, 0, 0, 0, 0)
    assert quality.measure_text("a b c\na b c\n\n \n$ü") == (7, 8, 1, 1, 6)
    assert quality.measure_text("a a a a") == (4, 4, 0, 0, 4)


def test_symbol_junk_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(2)
    texts = [words(rng, 100) if i % 10 else words(rng, 100).replace(" ", "### ") for i in range(300)]
    kept = {r.doc_id for r in quality.keep_good(spark, documents(spark, texts), "").collect()}
    assert kept == {i for i in range(300) if i % 10}


def test_toxicity_on_held_out_text(spark):
    rng = random.Random(3)
    # Made-up insults stand for toxic words.
    texts = [words(rng, 60) + (rng.choice([" zorgface ", " blortling "]) * 2 if i % 3 == 0 else "") + words(rng, 20)
             for i in range(600)]
    docs = documents(spark, texts).select("doc_id", "text")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = docs.select("doc_id", toxicity.score("text", toxicity.fit(docs, labels)).alias("s")).filter("doc_id >= 400").collect()
    assert np.mean([(r.s >= 0.5) == (r.doc_id % 3 == 0) for r in scored]) > 0.95
    assert toxicity.fit(docs, labels.filter("toxic = 0")) is None


def test_variants_and_copies_do_not_crowd_out_rarer_toxic_words():
    rng = random.Random(11)
    # Made-up insults stand for toxic words: one in hundreds of forms, one rare, and a text with many copies.
    toxic = [f"{words(rng, 20)} zorgface{i} {words(rng, 20)}" for i in range(400)]
    toxic += [f"{words(rng, 20)} blortling {words(rng, 20)}" for _ in range(20)] + [f"{words(rng, 20)} quumblest {words(rng, 20)}"] * 30
    marked, _ = toxicity.telling_words(toxic, [words(rng, 40) for _ in range(1000)])
    assert b"blortling" in marked and b"quumblest" not in marked
    assert {f"zorgface{i}".encode() for i in range(400)} <= set(marked)


def test_any_four_positions_hold_an_indexed_triple():
    assert len(simhash.triples()) == 20
    assert all(any(set(t) <= set(four) for t in simhash.triples()) for four in combinations(range(8), 4))


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(30)] + [0, 0]
    for _ in range(300):
        v = rng.choice(values)
        for bit in rng.sample(range(64), rng.randint(0, 6)):
            v ^= 1 << bit
        values.append(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    group = list(range(len(values)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in combinations(range(len(values)), 2):
        if (values[i] ^ values[j]).bit_count() <= 4:
            a, b = sorted((root(i), root(j)))
            group[b] = a
    prints = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    assert {r.doc_id: r.component_id for r in simhash.near_duplicates(prints).collect()} == {
        i: root(i) for i in range(len(values))}


@pytest.mark.parametrize("edits", [1, 2])
def test_near_lines_match_brute_force(spark, edits):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcü😀 ") for _ in range(14)) + "end" for _ in range(8)]
    for _ in range(80):
        t, i = rng.choice(texts), rng.randrange(14)
        texts.append(rng.choice([t[:i] + t[i + 1:], t[:i] + "Z" + t[i:], t[:i] + "Y" + t[i + 1:]]))
    found = line_dedup.lines(documents(spark, texts), 5)
    text = {r.line_id: r.line for r in found.collect()}
    got = {frozenset((text[r.line_id], text[r.near_id])) for r in line_dedup.near_lines(found, edits).collect()}
    assert got == {frozenset(p) for p in combinations(set(text.values()), 2) if edit_distance(*p) <= edits}


def test_longer_lines_are_allowed_more_edits(spark):
    rng, allowed = random.Random(9), ((0, 1), (32, 2), (64, 4))
    texts = []
    for n in (30, 31, 33, 40, 62, 65, 67, 90):
        base = "".join(rng.choice("abcü😀 ") for _ in range(n - 2))
        texts.append(f"<{base}>")
        for _ in range(25):
            t = base
            for _ in range(rng.randint(1, 5)):
                i = rng.randrange(len(t))
                t = rng.choice([t[:i] + t[i + 1:], t[:i] + "Z" + t[i:], t[:i] + "Y" + t[i + 1:]])
            texts.append(f"<{t}>")
    found = line_dedup.lines(documents(spark, texts), 5)
    text = {r.line_id: r.line for r in found.collect()}
    got = {frozenset((text[r.line_id], text[r.near_id])) for r in line_dedup.near_lines(found, allowed).collect()}
    assert got == {frozenset(p) for p in combinations(set(text.values()), 2)
                   if edit_distance(*p) <= max(e for start, e in allowed if start <= min(map(len, p)))}


def test_a_changed_word_does_not_save_a_line(spark):
    line = "Please read the terms of use of this page before you copy any of it."
    texts = [line, line.replace("any", "all"), line.replace("copy any", "quote all")]
    got = [r.text for r in line_dedup.without_repeats(documents(spark, texts).select("doc_id", "text")).orderBy("doc_id").collect()]
    assert got == [texts[0], "", texts[2]]


def test_short_statements_go_and_single_words_stay(spark):
    texts = ["All rights reserved.\nContents", "Contents\nAll rights reserved.\nAll rights reversed.", "版权所有侵权必究", "版权所有侵权必究"]
    got = [r.text for r in line_dedup.without_repeats(documents(spark, texts).select("doc_id", "text")).orderBy("doc_id").collect()]
    assert got == [texts[0], "Contents\nAll rights reversed.", texts[2], ""]


def test_repeated_lines_go_and_copies_stay(spark):
    rng = random.Random(6)
    own = [words(rng, 30) for _ in range(4)]
    notice = "This notice stands in many documents, number 1."
    texts = [f"{own[0]}\n{notice}", f"{notice}\n{own[1]}", f"{own[2]}\n{notice.replace('1', '2')}", f"{own[0]}\n{notice}", "short\nshort"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs.select("doc_id", "text"), spare_copies=True).collect()}
    assert got == {0: texts[0], 1: own[1], 2: own[2], 3: texts[3], 4: texts[4]}
    # Without near-duplicate removal to follow, copies lose their lines like any other document.
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(docs.select("doc_id", "text")).collect()}
    assert got == {0: texts[0], 1: own[1], 2: own[2], 3: "", 4: texts[4]}


def test_only_near_duplicates_keep_shared_lines(spark):
    rng = random.Random(10)
    shared, first, second = words(rng, 60), words(rng, 40), words(rng, 40)
    docs = documents(spark, [f"{shared}\n{first}", f"{shared}\n{second}", f"{shared}\n{first}\n{shared}"])
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(spark, docs, "").collect()}
    assert got == {0: f"{shared}\n{first}", 1: second, 2: f"{shared}\n{first}"}
    assert {r.doc_id for r in simhash.keep_one_each(spark, line_dedup.drop_repeated_lines(spark, docs, ""), "").collect()} == {0, 1}


def test_sketches(spark, odd_texts):
    df = spark.createDataFrame([("a b c d e f", "a b c d e"), ("", None), ("", "a"), ("x y", "x y"), ("p q", "r s")], "a string, b string")
    df = sketches.with_sketch(sketches.with_sketch(df, "a", "sa"), "b", "sb")
    assert [r.near for r in sketches.containment(df, "sa", "sb", "near").collect()] == [1.0, 1.0, 0.0, 1.0, 0.0]
    long = odd_texts[-3]
    part = spark.createDataFrame([(long, long[:len(long) // 20], long[len(long) // 20:])], "a string, b string, c string")
    for c in "abc":
        part = sketches.with_sketch(part, c, f"s{c}")
    assert sketches.containment(part, "sa", "sb", "near").first().near > 0.95
    union = part.select(F.size(F.array_except(sketches.merged(F.col("sb"), F.col("sc")), "sa")).alias("n")).first().n
    assert union <= 4


def test_packing_is_gapless_and_tight(spark, odd_texts):
    q = packing.pack_documents(spark, documents(spark, odd_texts), "").toPandas().sort_values(["sequence_id", "offset"])
    for _, s in q.groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum().tolist()[:-1]] and s.length.sum() <= packing.CAPACITY
    assert set(q.doc_id) == set(range(len(odd_texts))) and not q.duplicated(["doc_id", "piece"]).any()
    assert q.sequence_id.nunique() <= -(-q.length.sum() // packing.CAPACITY) + 1


def test_encoders_equal_the_tokenizer(spark, odd_texts):
    rng, folder = random.Random(7), os.environ["TOKENIZER_DIR"]
    parts = ["a", "B", "'s", " ", "  ", "\n", "12", "?!", " ", "<|endoftext|>", "日本", "é", "Σ", "\r\n", "\x1c", "😀", "ing", ".", ",;", "The", "K", "É", "ß", "$", "\u0301"]
    texts = [t for t in odd_texts if t] + ["".join(rng.choices(parts, k=20)) for _ in range(2000)]
    fast, byte = packing.ByteEncoder(f"{folder}/byte_bpe_50k.json"), Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    word = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    units, byte_units = (unit_encoder(f"{folder}/{name}.json") for name in ("word_bpe_49k", "byte_bpe_50k"))
    assert units.splits_words and not byte_units.splits_words
    for t in texts:
        assert fast.encode(t).tolist() == byte.encode(t, add_special_tokens=False).ids
        assert byte_units.encode(t).tolist() == byte.encode(t, add_special_tokens=False).ids
        assert units.encode(t).tolist() == word.encode(t, add_special_tokens=False).ids


def test_long_runs_are_joined_exactly(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    word, rng = Tokenizer.from_file(path), random.Random(8)
    run = "".join(rng.choice("aeinorst") for _ in range(3000))
    texts = [run, f"Go {run}! <|endoftext|>{run}é 12", None, "", "ab cd", run, "!" * 500]
    encoded = bpe.encode(documents(spark, texts), path, leaf_chars=64)
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, path).collect()}
    for r in encoded.collect():
        want = word.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want and decoded[r.doc_id] == word.decode(want, skip_special_tokens=False)
    both = {r.doc_id: (r.ids, r.text) for r in bpe.encode(documents(spark, texts), path, 64, round_trip=True).collect()}
    assert both == {r.doc_id: (r.ids, decoded[r.doc_id]) for r in encoded.collect()}
