"""Finding damaged turns in conversations, and the cheapest edits that make them sound.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn, or nothing at all. Rows are dealt by conversation and sorted
by turn, and one pass carries the cheapest edits so far from batch to batch:
for each of four places in that pattern their cost, the digest of the repaired
text and, for every turn, four bytes that point back. Pointers leave the pass
in blocks, which Spark sorts (and spills) like other rows, so a conversation
of any length needs little memory until its edits are written down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Costs of edits by their initials; a truncated turn that stays costs one more.
COSTS = {"Delete": 3, "Insert": 2, "Keep": 0, "Rerole": 2}
TRUNCATED = 1
ACTIONS = "DKR"
BLOCK = 1 << 18
SPACE = " \t\n\x0b\f\r"
NEVER = 1 << 60

# Places in the pattern: 0 nothing yet, 1 after the system turn, 2 after a user's, 3 after an assistant's.
_NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
_WANTED = {0: "user", 1: "user", 2: "assistant", 3: "user"}


def _given(place: int) -> int:
    """Where a new or renamed turn leads."""
    return _NEXT[_WANTED[place][0], place]


@cache
def _step(costs: tuple[int, ...], ranks: tuple[int, ...], initial: str, fault: str) -> tuple:
    """One turn further: what it adds to all costs, the new costs, the new order of edits, and where each place came from.

    ``ranks`` orders the edits so far as text; of equally cheap ones the first
    in that order stay. An inserted turn may stand before this one.
    """
    found: dict[int, tuple] = {}
    for was, cost in enumerate(costs):
        if cost >= NEVER:
            continue
        for inserted in (False, True):
            place = _given(was) if inserted else was
            base = cost + COSTS["Insert"] * inserted
            moves = [("D", place, COSTS["Delete"])]
            if fault not in ("blank", "duplicate"):
                stays = TRUNCATED * (fault == "truncated")
                moves.append(("R", _given(place), COSTS["Rerole"] + stays))
                if (initial, place) in _NEXT:
                    moves.append(("K", _NEXT[initial, place], COSTS["Keep"] + stays))
            for letter, to, price in moves:
                new = (base + price, ranks[was], "I" * inserted + letter, was)
                found[to] = min(found.get(to, new), new)
    least = min(f[0] for f in found.values())
    order = sorted(found, key=lambda to: found[to][1:3])
    return (
        least,
        tuple(found[to][0] - least if to in found else NEVER for to in range(4)),
        tuple(order.index(to) if to in found else 4 for to in range(4)),
        tuple((found[to][3], len(found[to][2]) > 1, found[to][2][-1]) if to in found else None for to in range(4)),
    )


class _Conversation:
    """What one pass keeps of the conversation it is in."""

    def __init__(self, key: str | None):
        self.key, self.block, self.pointers = key, 0, bytearray()
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "gaps"), 0)
        self.cost, self.costs, self.ranks = 0, (0, NEVER, NEVER, NEVER), (0, 4, 4, 4)
        self.digests: list = [hashlib.sha256(), None, None, None]
        self.before: str | None = None
        self.first_turn: int | None = None
        self.last_turn, self.turns = 0, 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        if turn is not None:
            if self.first_turn is None:
                self.first_turn = turn
            self.turns += self.turns == 0 or turn != self.last_turn
            self.last_turn = turn
        if fault:
            self.counts[fault] += 1
        self.counts["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        more, self.costs, self.ranks, origins = _step(self.costs, self.ranks, initial, fault)
        self.cost += more
        self.digests = [o and self._digest(*o, role, text) for o in origins]
        for o in origins:
            self.pointers.append(o[0] | o[1] << 2 | ACTIONS.index(o[2]) << 3 if o else 0)

    def _digest(self, place: int, inserted: bool, action: str, role: str, text: str):
        """The digest of the repaired text so far for one way to go on."""
        digest = self.digests[place]
        if not inserted and action == "D":
            return digest
        digest = digest.copy()
        if inserted:
            digest.update(f"{'' if place == 0 else chr(10)}{_WANTED[place]}:".encode())
            place = _given(place)
        if action != "D":
            digest.update(f"{'' if place == 0 else chr(10)}{role if action == 'K' else _WANTED[place]}:{text}".encode())
        return digest

    def take_block(self) -> tuple:
        self.block, self.pointers, block = self.block + 1, bytearray(), (self.key, self.block, bytes(self.pointers))
        return *block, 0, *[0] * 6, "", False

    def end(self) -> tuple:
        """The last block, with the whole conversation's figures."""
        ways = [(self.costs[place] + COSTS["Insert"] * (place == 2), self.ranks[place], place) for place in (0, 2, 3) if self.costs[place] < NEVER]
        cost, _, place = min(ways)
        digest = self.digests[place]
        if place == 2:
            digest = digest.copy()
            digest.update(b"\nassistant:")
        if self.turns:
            self.counts["gaps"] = min(self.last_turn - self.first_turn + 1 - self.turns, 2**63 - 1)
        return self.key, self.block, bytes(self.pointers), place, *self.counts.values(), self.cost + cost, digest.hexdigest(), True


_FIGURES = "place int, blank long, duplicate long, truncated long, illegal long, gaps long, cost long, repaired_sha256 string, last boolean"


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[c].tolist() for c in batch.columns))


def _sweep(batches: Iterator[pd.DataFrame], block: int) -> Iterator[pd.DataFrame]:
    names = ["key", "block", "pointers", *(c.split()[0] for c in _FIGURES.split(", "))]
    out, now, held = [], None, 0
    for key, has_turn, turn, role, text, fault in _rows(batches):
        if now is None or key != now.key:
            if now:
                out.append(now.end())
            now = _Conversation(key)
        elif len(now.pointers) >= 4 * block:
            out.append(now.take_block())
        now.add(turn if has_turn else None, role, text, fault)
        held += 1
        if held >= block and out:
            yield pd.DataFrame(out, columns=names)
            out, held = [], 0
    if now:
        yield pd.DataFrame([*out, now.end()], columns=names)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follows each conversation's pointers from its last turn to its first."""
    names = ["key", "blank", "duplicate", "truncated", "illegal", "gaps", "cost", "repaired_sha256", "audit"]
    out, held = [], 0
    for key, block, pointers, place, *figures, last in _rows(batches):
        if last:
            at, kept, parts = place, figures, ["I"] if place == 2 else []
        letters = []
        for i in range(len(pointers) - 4, -1, -4):
            pointer = pointers[i + at]
            letters.append(ACTIONS[pointer >> 3])
            if pointer & 4:
                letters.append("I")
            at = pointer & 3
        parts.append("".join(letters))
        if block == 0:
            out.append((key, *kept, "".join(parts)[::-1]))
            held += 100 + len(out[-1][-1])
        if held >= BLOCK:
            yield pd.DataFrame(out, columns=names)
            out, held = [], 0
    yield pd.DataFrame(out, columns=names)


def _plain(turns: DataFrame, key: str) -> DataFrame:
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select(F.col(key).cast("string").alias("key"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def _fault(text: Column, repeated: Column) -> Column:
    end = F.rtrim(text, F.lit(SPACE))
    return F.when(end == "", "blank").when(repeated, "duplicate").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")


def audit_conversations(turns: DataFrame, key: str = "conv_id", block: int = BLOCK) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    ``turns`` has the key, turn, role and text. Turns are taken in order, null
    ones first; rows of one turn by role and text. Roles count by their
    first letter. The first fault that a row has counts: blank text, the same
    role and text as an earlier row, or an end without ``.``, ``!`` or ``?``.
    Returns per key: gaps (missing turn numbers), blank, duplicate, truncated,
    illegal (neighbours that may not follow each other), cost, audit
    and repaired_sha256. ``audit`` has one letter for each edit in order:
    Delete, Insert, Keep or Rerole; of equally cheap ones the first as text.
    The digest is that of the repaired ``role:text`` lines.

    A null role or text is an empty one; null keys are one conversation. No
    rows give no result, and other columns are left out.
    """
    rows = _plain(turns, key)
    # A common text of a long conversation is numbered on its own, so the pass needs no memory of texts.
    repeated = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    judged = rows.withColumn("repeated", repeated)
    dealt = judged.repartition("key").sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    seen = dealt.select("key", F.col("turn").isNotNull().alias("has_turn"), F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", _fault(F.col("text"), F.col("repeated")).alias("fault"))
    swept = seen.mapInPandas(lambda batches: _sweep(batches, block), f"key string, block long, pointers binary, {_FIGURES}")
    # All blocks of a conversation are in one partition already.
    traced = swept.sortWithinPartitions("key", F.desc("block")).mapInPandas(_edits, "key string, blank long, duplicate long, truncated long, illegal long, gaps long, cost long, repaired_sha256 string, audit string")
    return traced.select(F.col("key").cast(turns.schema[key].dataType).alias(key), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def repaired_turns(turns: DataFrame, audits: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns that remain after the edits in ``audits``, as ``audit_conversations`` returns them.

    Returns the key, turn (from 0, without gaps), role, text and edit (the
    letter that led to the turn). Inserted turns have an empty text.
    """
    edits = audits.select(F.col(key).cast("string").alias("key"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = edits.unionByName(_plain(turns, key).withColumn("is_turn", F.lit(True)))
    dealt = both.repartition("key").sortWithinPartitions("key", "is_turn", F.col("turn").asc_nulls_first(), "role", "text")

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, letters, at, place, number = None, "", 0, 0, 0
        for batch in batches:
            out = []

            def insert() -> None:
                nonlocal at, place, number
                while letters[at : at + 1] == "I":
                    out.append((key, number, _WANTED[place], "", "I"))
                    at, place, number = at + 1, _given(place), number + 1

            for row_key, role, text, is_turn in zip(*(batch[c].tolist() for c in batch.columns)):
                if not is_turn:
                    key, letters, at, place, number = row_key, text, 0, 0, 0
                else:
                    edit, at = letters[at], at + 1
                    if edit != "D":
                        role = role if edit == "K" else _WANTED[place]
                        out.append((key, number, role, text, edit))
                        place, number = _NEXT[role[0], place], number + 1
                insert()
            yield pd.DataFrame(out, columns=["key", "turn", "role", "text", "edit"])

    kept = dealt.select("key", "role", "text", "is_turn").mapInPandas(apply, "key string, turn long, role string, text string, edit string")
    return kept.withColumn("key", F.col("key").cast(turns.schema[key].dataType)).withColumnRenamed("key", key)
