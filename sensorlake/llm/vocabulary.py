"""Encoding whole texts with a public tokenizer, one white-space-delimited unit at a time.

A unit is a run of white space and the run of other characters after it.  For
the tokenizers used here nothing crosses from one unit into the next, so a
unit's ids can be looked up instead of computed each time it recurs.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

UNIT = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+$")
# White space other than the four characters above: what counts as white space differs between libraries, so such texts,
# and texts that may hold special tokens, are encoded whole.
ODD_SPACE = re.compile(r"[^\S \n\t\r]|[\x1c-\x1f\x85᠎​﻿]")
CACHE_UNITS = 200_000
# Longer units are unlikely to recur and are not kept.
CACHE_CHARS = 64


class UnitEncoder:
    """Encodes whole texts to ids with a bounded cache of units; equal to encoding each text in one go."""

    def __init__(self, tokenizer: Tokenizer, encode_unit: Callable[[str], np.ndarray | array] | None = None) -> None:
        self.tokenizer = tokenizer
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.encode_unit = encode_unit or self.encode_whole
        self.cache: dict[str, bytes] = {}
        self.cache_units = CACHE_UNITS
        # Without a decoder of its own, a tokenizer decodes ids to their tokens with spaces between.
        tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        self.tokens = None if tokenizer.decoder or None in tokens else tokens

    def encode_whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids decode to, special tokens included."""
        if self.tokens is None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))

    def encode(self, text: str | None) -> np.ndarray:
        text = text or ""
        if ODD_SPACE.search(text) or any(s in text for s in self.specials):
            return self.encode_whole(text)
        if len(self.cache) > self.cache_units:
            self.cache.clear()
        units, known = UNIT.findall(text), self.cache
        parts = list(map(known.get, units))
        if None in parts:
            for i, part in enumerate(parts):
                if part is None:
                    unit = units[i]
                    parts[i] = ids = self.encode_unit(unit).tobytes()
                    if len(unit) <= CACHE_CHARS:
                        known[unit] = ids
        return np.frombuffer(b"".join(parts), np.uint32)


class WordEncoder(UnitEncoder):
    """A ``UnitEncoder`` that merges plain words itself if the tokenizer splits them from white space and marks.

    Splitting one short unit costs the tokenizer far more time than merging it.
    """

    LETTERS = [chr(c) for c in range(0x100) if chr(c).isalpha() and chr(c) not in "ªµº"]
    PLAIN = re.compile(rf"[ \n\t\r]*([{''.join(LETTERS)}]+)([.,;:!?#$%&*]*)")

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer, self.encode_word)
        self.cache_units = 3 * CACHE_UNITS
        self.merge = tokenizer.model.tokenize
        # How the tokenizer writes each letter before it merges.
        self.written = {ord(c): "".join(self.split(c)) for c in self.LETTERS}
        self.splits_words = self.split(" ÀbÉ.,$") == ["ÀbÉ".translate(self.written), ".,$"]

    def split(self, text: str) -> list[str]:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [p for p, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def encode_word(self, unit: str) -> np.ndarray | array:
        plain = self.splits_words and self.PLAIN.fullmatch(unit)
        if not plain:
            return self.encode_whole(unit)
        word, marks = plain.groups()
        merged = self.merge(word.translate(self.written))
        return array("I", [t.id for t in (merged + self.merge(marks) if marks else merged)])


@functools.lru_cache(maxsize=2)
def unit_encoder(path: str) -> UnitEncoder:
    """One encoder per tokenizer file and Python worker."""
    return WordEncoder(Tokenizer.from_file(path))
