"""BPE encoding and decoding of whole texts, with very long unsplit runs encoded in parallel and joined as a tree.

A tokenizer splits text into pieces before it merges, and no merge crosses
pieces.  A piece without a split can still be as long as its document.  Such a
piece is cut into leaves that are encoded in parallel.  Neighbours are then
joined in pairs: a window around the join is encoded anew and grows until its
ids agree with both sides at its ends, which makes the joined ids exactly those
of the whole piece.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from sensorlake.llm.vocabulary import unit_encoder

LEAF_CHARS = 1 << 14
# Texts whose ids a task holds as Python objects before it hands them back.
CHUNK = 256


class PieceModel:
    """The merge model of a tokenizer file for parts of a piece: parts that end the piece, and parts that do not."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"] or ""
        self.inner = models.BPE(model["vocab"], merges)
        self.final = self.tokenizer.model
        self.lengths = {i: len(t.removesuffix(self.suffix) if self.suffix else t) for t, i in model["vocab"].items()}

    def encode(self, part: str, ends: bool) -> list[int]:
        return [t.id for t in (self.final if ends else self.inner).tokenize(part)]

    def chars(self, ids: list[int]) -> int:
        return sum(map(self.lengths.__getitem__, ids))

    def join(self, left: list[int], right: list[int], piece: str, at: int, ends: bool) -> list[int]:
        """The ids of ``piece`` from those of its parts before and after ``at``."""
        width = 4
        while True:
            a, b = left[-width:], right[:width]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            window = self.encode(piece[at - self.chars(a):at + self.chars(b)], ends and whole_right)
            if (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
                return left[:len(left) - len(a)] + window + right[len(b):]
            width *= 2


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def pieces(model: PieceModel, text: str) -> list[str]:
    """The pieces of a text as the tokenizer normalises and splits it."""
    normalizer, splitter = model.tokenizer.normalizer, model.tokenizer.pre_tokenizer
    return [p for p, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]


def joined_tree(model: PieceModel, leaves: list[tuple[str, list[int]]], ends: bool = True) -> list[int]:
    """The ids of a piece from its leaves ``(part, ids)``, joined in pairs until one is left."""
    while len(leaves) > 1:
        pairs = []
        for i in range(0, len(leaves) - 1, 2):
            (a, left), (b, right) = leaves[i:i + 2]
            pairs.append((a + b, model.join(left, right, a + b, len(a), ends and i + 2 == len(leaves))))
        leaves = pairs + leaves[len(leaves) - len(leaves) % 2:]
    return leaves[0][1]


def encode(docs: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS, round_trip: bool = False) -> DataFrame:
    """Replace ``text`` with ``ids``: what the tokenizer file gives for each whole text, without added special tokens.

    Null text counts as empty.  Documents with a run of more than
    ``leaf_chars`` characters without white space go through parallel leaves;
    the others are encoded where they are read.  With ``round_trip``, ``text``
    is what the ids decode to, made in the same pass so that a task holds one
    tokenizer and one batch of texts at a time.
    """
    long_run = F.coalesce(F.col("text").rlike(f"[^ \\n\\t\\r]{{{leaf_chars + 1}}}"), F.lit(False))
    others = [c for c in docs.columns if c != "text"]

    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = unit_encoder(tokenizer)
        for chunk in (batch[at:at + CHUNK] for batch in batches for at in range(0, len(batch), CHUNK)):
            ids = [encoder.encode(t).astype(np.int32) for t in chunk]
            texts = {"text": [encoder.decode(i) for i in ids]} if round_trip else {}
            yield pd.DataFrame({"ids": ids} | texts)

    made = F.pandas_udf(each, "ids array<int>, text string" if round_trip else "ids array<int>")("text").alias("made")
    plain = docs.filter(~long_run).select(*others, made).select(*others, "made.*")
    long = encode_long(docs.filter(long_run), tokenizer, leaf_chars).select(*others, "ids")
    return plain.unionByName(long.withColumn("text", decoded_text(tokenizer)) if round_trip else long)


def encode_long(docs: DataFrame, tokenizer: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``encode`` for documents with long unsplit runs: their leaves are spread over all tasks."""
    others = [c for c in docs.columns if c != "text"]
    # The rows' own content names them, so a task that runs again names them alike; equal rows have equal ids.
    keyed = docs.withColumn("row_key", F.sha2(F.to_json(F.struct(*docs.columns)), 256))

    def leaves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            model = piece_model(tokenizer)
            for key, text in zip(batch["row_key"], batch["text"]):
                # Special tokens in the text are split off before anything else.
                rows, group, size = [], [], 0
                for piece in split_specials(model, text):
                    if len(piece) > leaf_chars:
                        rows += [(group, False)] if group else []
                        parts = [piece[i:i + leaf_chars] for i in range(0, len(piece), leaf_chars)]
                        rows += [([p], i + 1 < len(parts)) for i, p in enumerate(parts)]
                        group, size = [], 0
                    else:
                        group.append(piece)
                        size += len(piece)
                        if size > leaf_chars:
                            rows.append((group, False))
                            group, size = [], 0
                rows += [(group, False)] if group else []
                yield pd.DataFrame({"row_key": key, "leaf": range(len(rows)), "parts": [r[0] for r in rows],
                                    "goes_on": [r[1] for r in rows]})

    def leaf_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            model = piece_model(tokenizer)
            specials = {t.content: i for i, t in model.tokenizer.get_added_tokens_decoder().items()}
            batch["ids"] = [[i for p in parts for i in ([specials[p]] if p in specials else model.encode(p, not on))]
                            for parts, on in zip(batch["parts"], batch["goes_on"])]
            yield batch

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        model, ids, open_leaves = piece_model(tokenizer), [], []
        for parts, on, own in rows.sort_values("leaf")[["parts", "goes_on", "ids"]].itertuples(index=False):
            if on or open_leaves:
                open_leaves.append((parts[0], list(own)))
                if not on:
                    ids += joined_tree(model, open_leaves)
                    open_leaves = []
            else:
                ids += list(own)
        return pd.DataFrame({"row_key": rows["row_key"].iloc[:1], "ids": [ids]})

    schema = "row_key string, leaf int, parts array<string>, goes_on boolean"
    texts = keyed.select("row_key", "text").dropDuplicates(["row_key"])
    spread = texts.mapInPandas(leaves, schema).repartition("row_key", "leaf")
    encoded = spread.mapInPandas(leaf_ids, f"{schema}, ids array<int>").groupBy("row_key").applyInPandas(
        joined, "row_key string, ids array<int>")
    return keyed.join(encoded, "row_key").select(*others, "ids")


def split_specials(model: PieceModel, text: str) -> Iterator[str]:
    """The pieces of a text in order, with special tokens as pieces of their own."""
    specials = [t.content for t in model.tokenizer.get_added_tokens_decoder().values()]
    found = min(((text.find(s), s) for s in specials if s in text), default=None)
    while found:
        at, special = found
        yield from pieces(model, text[:at])
        yield special
        text = text[at + len(special):]
        found = min(((text.find(s), s) for s in specials if s in text), default=None)
    yield from pieces(model, text)


def decoded_text(tokenizer: str) -> Column:
    """The text that the column ``ids`` decodes to; null for null."""
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = unit_encoder(tokenizer)
        for batch in batches:
            yield pd.Series([None if ids is None else encoder.decode(ids) for ids in batch], dtype=object)

    return F.pandas_udf(each, "string")("ids")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``ids`` with the ``text`` that the tokenizer file decodes them to, special tokens included."""
    return encoded.withColumn("text", decoded_text(tokenizer)).drop("ids")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
    return encode(docs, tokenizer, round_trip=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
