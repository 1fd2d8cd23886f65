"""Repair of conversations whose turns are lost, empty, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system turn and then pairs of user and
assistant.  Every way to repair one is a path through a graph whose nodes are
the turns read so far and the last role kept; an edge keeps, re-roles or deletes
a turn, or inserts an empty one.  Edges weigh whole numbers: the high digits
carry the cost, and each further digit has its own place for one letter of the
audit, zero where the audit has ended.  The smallest sum is thus the cheapest
repair and, among equally cheap ones, that with the first audit in the alphabet.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tasks run this module's code; ship it by value so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = ".!?"
SOUND_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, KEEP, REROLE = "DIKR"

# The last role kept: none yet, then by its initial.  A repair may end after nothing or after an assistant.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")

# Turns after which the numbers are made small again, and bits for one letter (zero: the audit has ended).
BLOCK = 64
LETTER_BITS = 3
LETTER_DIGITS = {letter: digit for digit, letter in enumerate((DELETE, INSERT, KEEP, REROLE), 1)}
# An insert fits twice before each turn; one place is for the order of earlier blocks.
PLACES = 3 * (BLOCK + 1) + 1

REPAIR_SCHEMA = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
                 "repaired_sha256 string")


@dataclass(frozen=True)
class Costs:
    """What each edit costs; ``truncated`` is added for every cut-off turn that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


@dataclass(frozen=True)
class Path:
    """The best repair that ends in one node: its weight, used places, audit of earlier blocks and hash of its text."""

    weight: int = 0
    places: int = 0
    earlier: tuple | None = None
    text: "hashlib._Hash" = field(default_factory=hashlib.sha256)
    empty: bool = True

    def step(self, letter: str, cost: int) -> Path:
        """The path with one edit more; its text is as before."""
        digit = LETTER_DIGITS[letter] << LETTER_BITS * (PLACES - 1 - self.places)
        return replace(self, weight=self.weight + (cost << LETTER_BITS * PLACES) + digit, places=self.places + 1)

    def said(self, role: bytes, text: bytes) -> Path:
        """The path with one turn more in its text."""
        digest = self.text.copy()
        digest.update((b"" if self.empty else b"\n") + role + b":" + text)
        return replace(self, text=digest, empty=False)

    def letters(self, first: int = 0) -> str:
        """The audit of the current block, from place ``first``."""
        digits = (self.weight >> LETTER_BITS * (PLACES - 1 - k) & (1 << LETTER_BITS) - 1 for k in range(first, self.places))
        return "".join((DELETE, INSERT, KEEP, REROLE)[d - 1] for d in digits)


class Repair:
    """The cheapest repair of one conversation, found turn by turn.

    Only the best path to each of the four nodes is held, with a running hash
    of its text, so memory doesn't grow with the texts.
    """

    def __init__(self, costs: Costs) -> None:
        self.costs, self.best, self.turns, self.base = costs, {"": Path()}, 0, 0

    def insert(self) -> None:
        """Let each path take up to two empty turns."""
        for _ in range(2):
            for last, path in list(self.best.items()):
                for role in FOLLOWS[last]:
                    if role in ROLES:
                        new = path.step(INSERT, self.costs.insert)
                        if role not in self.best or new.weight < self.best[role].weight:
                            self.best[role] = new.said(ROLES[role].encode(), b"")

    def add(self, role: bytes, text: bytes, fault: str | None) -> None:
        """Take the next turn, whose first fault is ``fault``."""
        self.insert()
        stays = self.costs.truncated if fault == "truncated" else 0
        initial = role[:1].decode("latin-1")
        found: dict[str, tuple[Path, bytes | None]] = {}

        def offer(last: str, path: Path, role: bytes | None) -> None:
            if last not in found or path.weight < found[last][0].weight:
                found[last] = path, role

        for last, path in self.best.items():
            offer(last, path.step(DELETE, self.costs.delete), None)
            if fault in ("blank", "duplicate"):
                continue
            for follower in FOLLOWS[last]:
                if follower == initial:
                    offer(follower, path.step(KEEP, stays), role)
                if follower in ROLES:
                    offer(follower, path.step(REROLE, self.costs.rerole + stays), ROLES[follower].encode())
        self.best = {last: path if role is None else path.said(role, text) for last, (path, role) in found.items()}
        self.turns += 1
        if self.turns % BLOCK == 0:
            self.shorten()

    def shorten(self) -> None:
        """Start new numbers that hold only how the paths compare: their cost beyond the least and their audits' order."""
        high = LETTER_BITS * PLACES
        least = min(p.weight >> high for p in self.best.values())
        ordered = sorted(self.best, key=lambda last: self.best[last].weight & (1 << high) - 1)
        first = int(self.turns > BLOCK)
        self.best = {last: replace(
            p, weight=((p.weight >> high) - least << high) + (ordered.index(last) + 1 << high - LETTER_BITS), places=1,
            earlier=(p.earlier, p.letters(first))) for last, p in self.best.items()}
        self.base += least

    def finish(self) -> tuple[int, str, str]:
        """Cost, audit and the SHA-256 of the repaired text."""
        self.insert()
        path = min((self.best[last] for last in ENDS if last in self.best), key=lambda p: p.weight)
        parts, earlier = [path.letters(int(path.earlier is not None))], path.earlier
        while earlier:
            earlier, letters = earlier
            parts.append(letters)
        return self.base + (path.weight >> LETTER_BITS * PLACES), "".join(reversed(parts)), path.text.hexdigest()


def repairs(turns: Iterable[tuple], costs: Costs) -> Iterator[tuple]:
    """``(conversation, *REPAIR_SCHEMA)`` of each conversation, from its turns in order.

    A turn is ``(conversation, turn number, role, text, fault)``.
    """
    current = state = None

    def report() -> tuple:
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        return current, gaps, *faults.values(), illegal, *state.finish()

    for conversation, number, role, text, fault in turns:
        if state is None or conversation != current:
            if state is not None:
                yield report()
            current, state, numbers, illegal, before = conversation, Repair(costs), None, 0, None
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        if number is not None:
            # First, last and how many different ones; they come in ascending order.
            numbers = (numbers[0], number, numbers[2] + (number != numbers[1])) if numbers else (number, number, 1)
        if fault:
            faults[fault] += 1
        initial = role.decode("utf-8")[:1]
        illegal += before is not None and before + initial not in SOUND_PAIRS
        before = initial
        state.add(role, text, fault)
    if state is not None:
        yield report()


def first_fault(text: Column, seen: Column) -> Column:
    """``blank``, ``duplicate`` (``seen`` counts equal turns up to this one), ``truncated`` or null."""
    said = F.rtrim(text, F.lit(SPACE))
    return F.when(said == "", "blank").when(seen > 1, "duplicate").when(
        ~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated")


def repair(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per ``conv_id``: faults found, and the cheapest repair with its audit and the hash of its text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    by number, null first, and those with equal numbers by role and text; null
    roles and texts count as empty.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles don't fit.  The audit has a letter for
    each edit: keep, re-role, delete or insert.

    A hash is made from the first turn to the last, so one task reads a
    conversation from end to end; it holds none of its texts.
    """
    key = turns.schema["conv_id"]
    columns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = columns.repartition("conv_id").withColumn("seen", F.row_number().over(same))
    ordered = marked.sortWithinPartitions("conv_id", "turn", "role", "text", "seen").select(
        "conv_id", "turn", F.col("role").cast("binary"), F.col("text").cast("binary"),
        first_fault(F.col("text"), F.col("seen")).alias("fault"))
    names = [part.split()[0] for part in REPAIR_SCHEMA.split(", ")]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None

        def rows() -> Iterator[tuple]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        for found in repairs(rows(), costs):
            yield pa.RecordBatch.from_arrays(
                [pa.array([found[0]], kind), *(pa.array([v]) for v in found[1:])], ["conv_id", *names])

    return ordered.mapInArrow(each, f"conv_id {key.dataType.simpleString()}, {REPAIR_SCHEMA}")
