"""Repairs the structure of conversations: turns that are missing, repeated, cut off or in the wrong role.

A sound conversation has at most one system turn, at its start, and then user and
assistant turns in strict alternation, ending with the assistant. A damaged one is
repaired by the cheapest edits: keep a turn, give it the other role, delete it, or insert
an empty one.

The edits come from aligning the turns to the alternating string itself, once for each
length it could have. Each alignment is a Wagner-Fischer table in which only cells are
filled that can still lie on a path as cheap as the best one known (Ukkonen's band). Of
equally cheap audits, the first in the order of their letters counts.

A long conversation is aligned block by block, for every role that a block can follow and
end on. An audit that is cheapest in a block stays so in the whole, ties included: no
audit is the beginning of another of the same cost, because what it lacks would cost
something. So the work grows with the number of turns only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
#: Turns that are aligned at once.
BLOCK = 64
BLANK = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
#: Role initials that may follow each other.
SOUND = {"su", "ua", "au"}
#: What a conversation can have come to: nothing yet, a system, a user or an assistant turn.
STATES = ("", "s", "u", "a")

REPAIRED = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired string"


def target(before: str, after: str, length: int) -> str | None:
    """The sound string of this length that leads from one state to another, as role initials."""
    if not length:
        return "" if before == after else None
    first = "a" if before == "u" else "u"
    plain = ((first + ("u" if first == "a" else "a")) * (length // 2 + 1))[:length]
    if plain[-1] == after:
        return plain
    opened = ("s" + plain)[:length]
    return opened if not before and opened[-1] == after else None


class _Costs:
    """Least costs of the turns of a block up to each place, and of leaving out or adding some."""

    def __init__(self, turns: str):
        # Turns are role initials, in capitals if cut off; "x" must be deleted.
        self.least, self.usable, self.cut = [0], [0], [0]
        for t in turns:
            self.least.append(self.least[-1] + (DELETE if t == "x" else CUT_OFF if t.isupper() else 0))
            self.usable.append(self.usable[-1] + (t != "x"))
            self.cut.append(self.cut[-1] + t.isupper())

    def bound(self, start: int, end: int, made: int) -> int:
        """No way to make so many turns of those from start to end costs less."""
        spare = self.usable[end] - self.usable[start] - made
        least = self.least[end] - self.least[start]
        if spare <= 0:
            return least - spare * INSERT
        cheap = min(spare, self.cut[end] - self.cut[start])
        return least + cheap * (DELETE - CUT_OFF) + (spare - cheap) * DELETE


def _edits(turn: str, wanted: str) -> Iterator[tuple[str, int]]:
    """How a turn can become the wanted one, and what it costs."""
    if turn != "x":
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() == wanted:
            yield "K", extra
        elif wanted in ROLES:
            yield "R", REROLE + extra


def align(turns: str, wanted: str, limit: int, costs: _Costs) -> tuple[int, str] | None:
    """Cheapest audit that turns ``turns`` into ``wanted``, the first of equals; None if it costs more than the limit."""
    size, length, never = len(turns), len(wanted), limit + 1
    shift = length - costs.usable[size]
    rows: list[dict[int, int]] = [{} for _ in range(size + 2)]
    for i in range(size, -1, -1):
        here, below = rows[i], rows[i + 1]
        # Paths that neither add nor leave out turns before, or after, this place; the band lies around both.
        ends = sorted((costs.usable[i], costs.usable[i] + shift))
        low, high = max(0, min(ends[0], length)), max(0, min(ends[1], length))
        while low and costs.bound(0, i, low - 1) + costs.bound(i, size, length - low + 1) <= limit:
            low -= 1
        while high < length and costs.bound(0, i, high + 1) + costs.bound(i, size, length - high - 1) <= limit:
            high += 1
        for j in range(high, low - 1, -1):
            if i == size and j == length:
                here[j] = 0
                continue
            best = never
            if i < size:
                best = below.get(j, never) + DELETE
            if j < length:
                if wanted[j] in ROLES:
                    best = min(best, here.get(j + 1, never) + INSERT)
                if i < size:
                    for _, cost in _edits(turns[i], wanted[j]):
                        best = min(best, below.get(j + 1, never) + cost)
            here[j] = best
    total = rows[0].get(0, never)
    if total > limit:
        return None
    audit, i, j = [], 0, 0
    while i < size or j < length:
        left = rows[i][j]
        # In the order of their letters: D, I, K, R.
        if i < size and rows[i + 1].get(j, never) + DELETE == left:
            audit.append("D")
            i += 1
        elif j < length and wanted[j] in ROLES and rows[i].get(j + 1, never) + INSERT == left:
            audit.append("I")
            j += 1
        else:
            audit.append(next(e for e, cost in _edits(turns[i], wanted[j]) if rows[i + 1].get(j + 1, never) + cost == left))
            i, j = i + 1, j + 1
    return total, "".join(audit)


@lru_cache(maxsize=50_000)
def repair_block(turns: str, before: str, after: str) -> tuple[int, str] | None:
    """Cheapest audit of a block between two states, over all lengths of the sound string; None if there is no way."""
    costs, size = _Costs(turns), len(turns)
    # At most one turn is added before each turn, and two or three at the end.
    wanted = {n: w for n in range(2 * size + 4) if (w := target(before, after, n)) is not None}
    if not wanted:
        return None
    bounds = sorted((costs.bound(0, size, n), n) for n in wanted)
    # Any way there is costs no more than deleting all turns and adding as many as the longest string has.
    best, spare, most = None, INSERT, DELETE * size + INSERT * (2 * size + 4)
    while best is None and spare <= 2 * most:
        limit = bounds[0][0] + spare
        for bound, n in bounds:
            if bound > limit:
                break
            found = align(turns, wanted[n], limit, costs)
            if found and (best is None or found < best):
                best, limit = found, found[0]
        spare *= 2
    return best


def repair(turns: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair of a whole conversation."""
    best: dict[str, tuple[int, str]] = {"": (0, "")}
    for at in range(0, len(turns), BLOCK):
        after = STATES if at + BLOCK < len(turns) else ("", "a")
        found: dict[str, tuple[int, str]] = {}
        for before, (cost, audit) in best.items():
            for state in after:
                if way := repair_block(turns[at : at + BLOCK], before, state):
                    whole = cost + way[0], audit + way[1]
                    found[state] = min(found.get(state, whole), whole)
        best = found
    return min(best.values())


def mended(audit: str, roles: list[str], texts: list[str]) -> list[str]:
    """The turns after the edits, as ``role:text``."""
    out, at, last = [], 0, "a"
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        if edit == "K":
            role = roles[at]
        else:
            role = ROLES["a" if last == "u" else "u"]
        out.append(f"{role}:{'' if edit == 'I' else texts[at]}")
        last = role[0]
        at += edit != "I"
    return out


_LAST = re.compile(r"[.!?]\Z")


def repaired(numbers: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """The fields of REPAIRED for the turns of one conversation, in order."""
    codes, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in zip(roles, texts):
        words = text.rstrip(BLANK)
        first = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if not words:
            fault, code = "blank", "x"
        elif (role, text) in seen:
            fault, code = "duplicate", "x"
        elif not _LAST.search(words):
            fault, code = "truncated", first.upper()
        else:
            fault, code = None, first
        if fault:
            faults[fault] += 1
        seen.add((role, text))
        codes.append(code)
    illegal = sum(a[:1] + b[:1] not in SOUND for a, b in zip(roles, roles[1:]))
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    cost, audit = repair("".join(codes))
    return gaps, *faults.values(), illegal, cost, audit, "\n".join(mended(audit, roles, texts))


def repair_conversations(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its key, faults, cost of repair, audit of edits and repaired text.

    Turns are taken in the order of ``turn``, those without one first; turns of the same number
    in the order of role and text. A NULL role or text counts as one space. ``blank``,
    ``duplicate`` (same role and text earlier) and ``truncated`` (no full stop, exclamation or
    question mark at the end) count each turn once. ``gaps`` are the missing turn numbers,
    ``illegal`` the neighbours whose roles may not follow each other. ``audit`` has a letter for
    each edit: Keep, Rerole, Delete, Insert. Rows with a NULL key are one conversation. A
    conversation is held by one task, since its repaired text is one value.
    """
    space, columns = F.lit(" "), [c.split()[0] for c in REPAIRED.split(", ")]
    rows = conversations.select(
        F.col(key).cast("string").alias("key"), F.col(turn).alias("turn"), F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text")
    )
    rows = rows.repartition("key").sortWithinPartitions("key", "turn", "role", "text")
    fields = ["key", *columns]
    types = [pa.string(), *[pa.string() if c in ("audit", "repaired") else pa.int64() for c in columns]]

    def mend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None

        def record(out: list[tuple]) -> pa.RecordBatch:
            values = list(zip(*out)) or [[]] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=fields)

        for batch in batches:
            out = []
            for own, number, who, words in zip(*[batch.column(c).to_pylist() for c in ("key", "turn", "role", "text")]):
                if held is None or held[0] != own:
                    if held is not None:
                        out.append((held[0], *repaired(*held[1:])))
                    held = own, [], [], []
                for values, value in zip(held[1:], (number, who, words)):
                    values.append(value)
            yield record(out)
        if held is not None:
            yield record([(held[0], *repaired(*held[1:]))])

    found = rows.mapInArrow(mend, f"key string, {REPAIRED}")
    return found.select(F.col("key").cast(conversations.schema[key].dataType).alias(key), *columns)
