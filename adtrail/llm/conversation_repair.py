"""Conversations whose turns are repaired with the fewest edits, reconstructed in linear space.

A repaired conversation is empty, or an optional system turn followed by pairs of
user and assistant turns. Going through it is in one of four states: nothing yet,
after the system turn, after a user turn, after an assistant turn. Each row is kept,
deleted or given another role, and empty turns may be inserted before it.

The cheapest edits are found by divide and conquer: four costs from the front and
four from the back meet in the middle of the conversation; the best state to
cross there splits it into two independent halves. Of equally cheap crossings, the one
whose edits so far come first in the alphabet is taken. No table of all rows and
states is kept: an edit history is held as one letter per row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.llm.shared import stored
from adtrail.llm.turns import numbered_turns

# What edits cost. A truncated row that stays costs one more.
COSTS = {"K": 0, "D": 3, "R": 2, "I": 2}

# The state after a turn of a role, by the state before it; other turns are not allowed there.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# The role that an inserted or changed turn gets in each state.
DUE_ROLE = {0: "u", 1: "u", 2: "a", 3: "u"}
# Insertions that complete a conversation in each state.
ENDINGS = ("", "II", "I", "")
ROLE_NAMES = {"u": "user", "a": "assistant"}

INITIALS = ("s", "u", "a", "")
FAULTS = ("fine", "blank", "duplicate", "truncated")
FIRST_LETTER = 65
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROWS_A_PIECE = 4096
SHORT = 8

Moves = tuple[tuple[tuple[int, str] | None, ...], ...]


@lru_cache(maxsize=None)
def _row_moves(letter: int) -> Moves:
    """The best edits that take a row from each state to each state: their cost and initials."""
    initial, fault = INITIALS[(letter - FIRST_LETTER) % 4], FAULTS[(letter - FIRST_LETTER) // 4]
    best: list[list[tuple[int, str] | None]] = [[None] * 4 for _ in range(4)]
    for start in range(4):
        state, edits, cost = start, "", 0
        for _ in range(3):  # up to two insertions before the row
            options = [(state, "D", COSTS["D"])]
            if fault in ("fine", "truncated"):
                stays = int(fault == "truncated")
                options.append((NEXT_STATE[state, DUE_ROLE[state]], "R", COSTS["R"] + stays))
                if (state, initial) in NEXT_STATE:
                    options.append((NEXT_STATE[state, initial], "K", COSTS["K"] + stays))
            for end, edit, more in options:
                found = (cost + more, edits + edit)
                best[start][end] = min(best[start][end] or found, found)
            state, edits, cost = NEXT_STATE[state, DUE_ROLE[state]], edits + "I", cost + COSTS["I"]
    return tuple(map(tuple, best))


@lru_cache(maxsize=1 << 16)
def _moves(letters: bytes) -> Moves:
    """As ``_row_moves``, for a few rows after one another."""
    if len(letters) == 1:
        return _row_moves(letters[0])
    first, second = _moves(letters[: len(letters) // 2]), _moves(letters[len(letters) // 2 :])
    return tuple(
        tuple(
            min(((a[0] + b[0], a[1] + b[1]) for a, row in zip(first[start], second, strict=True) if a and (b := row[end])), default=None)
            for end in range(4)
        )
        for start in range(4)
    )


def _from_front(letters: bytes, start: int) -> list[tuple[int, int] | None]:
    """For each state after the rows: the cost to get there, and the rank of its edits in the alphabet.

    The edits of two states always differ before either ends, since each ends with that of the last row.
    """
    reached: list[tuple[int, int] | None] = [(0, 0) if s == start else None for s in range(4)]
    for i in range(0, len(letters), SHORT):
        moves = _moves(letters[i : i + SHORT])
        best = [
            min(((r[0] + m[0], r[1], m[1]) for r, row in zip(reached, moves, strict=True) if r and (m := row[end])), default=None)
            for end in range(4)
        ]
        order = sorted(b[1:] for b in best if b)
        reached = [b and (b[0], order.index(b[1:])) for b in best]
    return reached


def _from_back(letters: bytes, end: int) -> list[int | None]:
    """For each state before the rows: the cost from there to ``end``."""
    left: list[int | None] = [0 if s == end else None for s in range(4)]
    for i in reversed(range(0, len(letters), SHORT)):
        left = [min((m[0] + c for m, c in zip(row, left, strict=True) if m and c is not None), default=None) for row in _moves(letters[i : i + SHORT])]
    return left


def _edits_between(letters: bytes, start: int, end: int) -> str:
    if len(letters) <= SHORT:
        return _moves(letters)[start][end][1] if letters else ""
    middle = len(letters) // 2 // SHORT * SHORT or SHORT
    front, back = _from_front(letters[:middle], start), _from_back(letters[middle:], end)
    _, _, crossing = min((f[0] + b, f[1], state) for state, (f, b) in enumerate(zip(front, back, strict=True)) if f and b is not None)
    return _edits_between(letters[:middle], start, crossing) + _edits_between(letters[middle:], crossing, end)


def cheapest_edits(letters: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits; of equally cheap ones, the first in the alphabet."""
    ends = [(f[0] + COSTS["I"] * len(ENDINGS[state]), f[1], state) for state, f in enumerate(_from_front(letters, 0)) if f]
    cost, _, end = min(ends)
    return cost, _edits_between(letters, 0, end) + ENDINGS[end]


def _misplaced(letters: bytes) -> int:
    """Neighbouring rows that are neither system and user, nor user and assistant, nor assistant and user."""
    roles = [INITIALS[(letter - FIRST_LETTER) % 4] for letter in letters]
    return sum(pair not in {("s", "u"), ("u", "a"), ("a", "u")} for pair in pairwise(roles))


def conversation_audits(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    A row's role counts by its first letter. A row is *blank* without a character
    other than white space, else *duplicate* if an earlier row has its role and text, else
    *truncated* if its last such character is not ``.``, ``!`` or ``?``. Edits, in order:
    K keeps a row; R makes it a user or assistant turn for 2; D deletes it for 3, and has
    to for blank and duplicate rows; I inserts an empty user or assistant turn for 2. A
    truncated row that stays costs 1 more.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and last),
    ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours in the wrong order),
    ``cost`` and ``audit`` (the initials of the edits). Rows are ordered as in
    ``numbered_turns``. Rows without a conversation id are left out.
    """
    rows = numbered_turns(turns, conv_col, turn_col, role_col, text_col)
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    initial, place = F.left("role", F.lit(1)), F.lit(3)
    for i, letter in enumerate(INITIALS[:3]):
        place = F.when(initial == letter, i).otherwise(place)
    marked = stored(rows.select(
        "conv_id", "position", "turn", F.xxhash64("role", "text").alias("key_a"), F.xxhash64("text", F.lit("second"), "role").alias("key_b"),
        place.alias("initial"), F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3).alias("fault"),
    ))
    keys = ["conv_id", "key_a", "key_b"]
    repeated = marked.groupBy(*keys).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when((F.col("fault") != 1) & (F.col("position") > F.col("first")), 2).otherwise(F.col("fault"))
    piece = F.floor(F.col("position") / ROWS_A_PIECE).alias("piece")
    pieces = (
        marked.join(repeated, keys, "left").select("conv_id", piece, "position", F.char(FIRST_LETTER + 4 * fault + F.col("initial")).alias("letters"))
        .groupBy("conv_id", "piece").agg(_joined("position").alias("letters")).groupBy("conv_id").agg(_joined("piece").alias("letters"))
    )
    numbers = marked.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    audits = pieces.join(numbers, "conv_id").mapInArrow(_audited, f"conv_id {marked.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in _COUNTS)}, audit string")
    return audits.withColumnRenamed("conv_id", conv_col)


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _joined(order: str):
    """Letters of a group, at most ``ROWS_A_PIECE`` rows or pieces of rows, as one string."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "letters"))), lambda x: x["letters"]), "")


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = {c: [] for c in (*_COUNTS[1:], "audit")}
        for letters in batch["letters"].to_pylist():
            letters = letters.encode()
            cost, audit = _short_edits(letters) if len(letters) <= 4 * SHORT else cheapest_edits(letters)
            for i, fault in enumerate(FAULTS[1:], 1):
                first = FIRST_LETTER + 4 * i
                found[fault].append(sum(letters.count(letter) for letter in range(first, first + 4)))
            found["illegal"].append(_misplaced(letters))
            found["cost"].append(cost)
            found["audit"].append(audit)
        columns = [batch["conv_id"], batch["gaps"], *(pa.array(found[c], pa.int64()) for c in _COUNTS[1:]), pa.array(found["audit"], pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", *_COUNTS, "audit"])


_short_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


def repaired_turns(turns: DataFrame, audits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits of ``audits``: ``conv_id, turn, role, text``, turns counted from 0.

    Each conversation's rows come in order and lie in one partition. They pass one
    by one behind their conversation's audit, so a long conversation needs no more memory
    than its audit has letters. Conversations that the edits leave empty have no row.
    """
    rows = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("conv_id"), F.lit(1).alias("kind"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    heads = audits.select(F.col(conv_col).alias("conv_id"), F.lit(0).alias("kind"), F.lit(None).cast(rows.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    ordered = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
    schema = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, turn long, role string, text string"
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(_edited, schema).withColumnRenamed("conv_id", conv_col)


class _Repair:
    """Applies the edits of one conversation to its rows as they come."""

    def __init__(self, audit: str = "") -> None:
        self.audit, self.at, self.state, self.turn = audit, 0, 0, 0

    def _turn(self, initial: str, role: str, text: str) -> tuple[int, str, str]:
        self.state, self.turn = NEXT_STATE[self.state, initial], self.turn + 1
        return self.turn - 1, role, text

    def insertions(self) -> Iterator[tuple[int, str, str]]:
        while self.at < len(self.audit) and self.audit[self.at] == "I":
            self.at += 1
            due = DUE_ROLE[self.state]
            yield self._turn(due, ROLE_NAMES[due], "")

    def row(self, role: str, text: str) -> Iterator[tuple[int, str, str]]:
        yield from self.insertions()
        edit, due = self.audit[self.at], DUE_ROLE[self.state]
        self.at += 1
        if edit == "K":
            yield self._turn(role[:1], role, text)
        elif edit == "R":
            yield self._turn(due, ROLE_NAMES[due], text)


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, repair, type_ = None, _Repair(), None
    for batch in batches:
        out, type_ = [], batch["conv_id"].type
        for found, kind, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text")), strict=True):
            if kind == 0:
                out.extend((conv, *turn) for turn in repair.insertions())
                conv, repair = found, _Repair(text)
            else:
                out.extend((conv, *turn) for turn in repair.row(role, text))
        yield _turn_rows(out, type_)
    if type_ is not None:
        yield _turn_rows([(conv, *turn) for turn in repair.insertions()], type_)


def _turn_rows(rows: list[tuple], conv_type: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    types = (conv_type, pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["conv_id", "turn", "role", "text"])
