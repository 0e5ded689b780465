"""Repair of conversations that lost, repeated or mislabelled turns.

A sound conversation may open with a system turn and then alternates user and assistant turns. The
cheapest edits that restore this order are found over a layered graph: a node is a line of the
conversation and the role that came last, an edge keeps (K), reroles (R), deletes (D) or inserts (I)
a turn. A path weighs one integer. Its high digits are the cost, its low digits the letters of its
edits, the first edit in the highest place and zeros behind the last. So the smallest integer is the
cheapest path and, among equals, the first in alphabetical order.

Long conversations are worked off in blocks from the end. The next block's four paths then take part
as one digit, their rank, so integers stay short. Texts are never gathered: the edits are found from
one byte a line, and the lines then pass by in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "DIKR"                       # digits 1 to 4; 0 fills up the end
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
CUT_SHORT = 3                          # for a turn that stays although it is cut short
#: What came last: nothing, a system turn, a user turn or an assistant turn; then what may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
STATE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: A line is coded as the state its role leads to (0: none), plus 4 if cut short, plus 8 if it must go.
SHORT, MUST_GO = 4, 8
BLOCK = 64
WIDTH = 3 * BLOCK + 3                  # at most two insertions before each line and at the end, and a rank
NEVER = 1 << 3 * WIDTH + 60


def _then(letter: str, cost: int, weight: int) -> int:
    """The weight of an edit followed by a path of that weight."""
    low = weight & (1 << 3 * WIDTH) - 1
    return ((weight >> 3 * WIDTH) + cost << 3 * WIDTH) + (LETTERS.index(letter) + 1 << 3 * (WIDTH - 1)) + (low >> 3)


def _insert(weights: list[int]) -> list[int]:
    """Let up to two insertions come first."""
    for _ in range(2):
        weights = [min(w, _then("I", COSTS["I"], weights[FOLLOWS[s]])) for s, w in enumerate(weights)]
    return weights


def _over(code: int, after: list[int]) -> list[int]:
    """Weights before a line from those after it, for every state."""
    role, extra = code % 4, CUT_SHORT if code & SHORT else 0
    weights = [_then("D", COSTS["D"], w) for w in after]
    if not code & MUST_GO:
        for state, follows in FOLLOWS.items():
            if role == follows or role == SYSTEM and state == NOTHING:
                weights[state] = min(weights[state], _then("K", extra, after[role]))
            weights[state] = min(weights[state], _then("R", COSTS["R"] + extra, after[follows]))
    return _insert(weights)


def _after_edit(letter: str, state: int, code: int) -> int:
    if letter == "D":
        return state
    return code % 4 if letter == "K" else FOLLOWS[state]


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the edits that put a conversation in order."""
    weights = _insert([0, NEVER, NEVER, 0])
    blocks = [("", weights)]
    for end in range(len(codes), 0, -BLOCK):
        if end < len(codes):
            # The letters so far become one digit: their rank in alphabetical order.
            low = [w & (1 << 3 * WIDTH) - 1 for w in weights]
            ranks = sorted(set(low))
            weights = [(w >> 3 * WIDTH << 3 * WIDTH) + (ranks.index(x) + 1 << 3 * (WIDTH - 1))
                       for w, x in zip(weights, low, strict=True)]
        block = codes[max(0, end - BLOCK):end]
        for code in reversed(block):
            weights = _over(code, weights)
        blocks.append((block, weights))
    state, letters = NOTHING, []
    last = 1 if len(codes) else 0
    for number in range(len(blocks) - 1, last - 1, -1):
        block, weights = blocks[number]
        digits = format(weights[state] & (1 << 3 * WIDTH) - 1, "o").zfill(WIDTH).rstrip("0")
        lines = iter(block)
        for digit in digits if number == last else digits[:-1]:
            letter = LETTERS[int(digit) - 1]
            state = _after_edit(letter, state, 0 if letter == "I" else next(lines))
            letters.append(letter)
    return blocks[-1][1][NOTHING] >> 3 * WIDTH, "".join(letters)


_usual_edits = lru_cache(1 << 16)(cheapest_edits)


def repaired_turns(audit: str, lines: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """(edit, role, text) of every turn that the edits leave or put in."""
    state = NOTHING
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(lines)
        if letter == "D":
            continue
        state = STATE_OF[role[0]] if letter == "K" else FOLLOWS[state]
        yield letter, role if letter == "K" else ROLES[state], text


# --- conversations as sorted streams ---------------------------------------------------

#: Lines of the same turn follow their role, then the hashes that stand for role and text.
ORDER = ("turn", "role", "mark_1", "mark_2")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _marked(rows: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return rows.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                       F.xxhash64(role, text).alias("mark_1"), F.xxhash64(text, F.lit(1), role).alias("mark_2"))


def _streamed(rows: DataFrame, order: Sequence[str], work: Callable[[Iterator[tuple]], Iterator[tuple]],
              made: dict[str, pa.DataType]) -> DataFrame:
    """Let each conversation's rows pass through ``work`` in order, as tuples without conv_id.

    ``work`` yields the columns ``made``. Rows are never gathered, so a conversation may have any length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = []

        def tuples() -> Iterator[tuple]:
            for batch in batches:
                kinds[:] = [batch.schema.field(0).type, *made.values()]
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        found = ((conv, *row) for conv, own in groupby(tuples(), key=itemgetter(0))
                 for row in work(own))
        while part := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*part, strict=True), kinds, strict=True)],
                names=["conv_id", *made])

    names = {pa.int64(): "long", pa.string(): "string"}
    schema = ", ".join([f"conv_id {rows.schema[0].dataType.simpleString()}", *(f"{c} {names[t]}" for c, t in made.items())])
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


def _inspected(lines: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and cheapest edits of one conversation."""
    codes, counts = bytearray(), dict.fromkeys(COUNTS, 0)
    first_place = lowest = latest = before = None
    distinct = 0
    for _, turn, _, mark_1, mark_2, is_line, code in lines:
        place = turn, mark_1, mark_2
        if not is_line:  # announces where a text comes first
            first_place = place
            continue
        if code & MUST_GO:
            counts["blank"] += 1
        elif place != first_place:
            counts["duplicate"] += 1
            code |= MUST_GO
        elif code & SHORT:
            counts["truncated"] += 1
        first_place = None
        if before is not None and (not code % 4 or FOLLOWS.get(before) != code % 4 or before == NOTHING):
            counts["illegal"] += 1
        before = code % 4
        codes.append(code)
        if turn is not None and turn != latest:
            lowest, latest, distinct = turn if lowest is None else lowest, turn, distinct + 1
    if distinct:
        counts["gaps"] = latest - lowest + 1 - distinct
    counts["cost"], audit = (_usual_edits if len(codes) <= BLOCK else cheapest_edits)(bytes(codes))
    yield *counts.values(), audit


def inspect_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``rows`` has conv_id, turn (a whole number), role and text; null roles and texts count as empty. Turns
    come in order, nulls first. Of the faults of a line the first counts: ``blank``, ``duplicate`` (role and
    text seen before) or ``truncated`` (no closing mark at its end). ``gaps`` counts missing turn numbers and
    ``illegal`` neighbours whose roles may not follow each other. ``audit`` has a letter for each edit.
    """
    marked = _marked(rows)
    state = F.coalesce(*(F.when(F.startswith("role", F.lit(r)), s) for r, s in STATE_OF.items()), F.lit(0))
    text = F.col("text")
    code = state + F.when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 0).otherwise(SHORT) + \
        F.when(text.rlike(r"[^\x20\x09-\x0D]"), 0).otherwise(MUST_GO)
    lines = marked.select("conv_id", *ORDER, F.lit(1).alias("is_line"), code.alias("code"))
    # Null turns come first, here as in the order of lines.
    first = F.when(F.max(F.col("turn").isNull()), None).otherwise(F.min("turn"))
    firsts = lines.groupBy("conv_id", "role", "mark_1", "mark_2").agg(first.alias("turn")).withColumns(
        {"is_line": F.lit(0), "code": F.lit(0)})
    return _streamed(lines.unionByName(firsts), [*ORDER, "is_line"], _inspected,
                     dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string()})


def _with_edits(rows: DataFrame, work: Callable, made: dict[str, pa.DataType]) -> DataFrame:
    """Stream every conversation after its own report."""
    reports = inspect_conversations(rows).withColumn("report", F.struct(*COUNTS, "audit")).select("conv_id", "report")
    both = _marked(rows).unionByName(reports, allowMissingColumns=True)
    return _streamed(both.withColumn("is_line", F.col("report").isNull()), ["is_line", *ORDER], work, made)


def _turns(own: Iterator[tuple]) -> tuple[dict, Iterator[tuple[str, str, str]]]:
    """A conversation's report and its repaired turns."""
    report = next(own)[-2]
    return report, repaired_turns(report["audit"], ((row[2], row[3]) for row in own))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and edit (K, R or I).

    Conversations of which nothing stays have no rows. Input as for ``inspect_conversations``; other
    columns are left out.
    """
    def repaired(own: Iterator[tuple]) -> Iterator[tuple]:
        for turn, (edit, role, text) in enumerate(_turns(own)[1]):
            yield turn, role, text, edit

    return _with_edits(rows, repaired, {"turn": pa.int64(), "role": pa.string(), "text": pa.string(), "edit": pa.string()})


def repair_digests(rows: DataFrame) -> DataFrame:
    """The report of each conversation with the SHA-256 of its repaired turns.

    Turns are hashed as ``role:text``, divided by newlines.
    """
    def digested(own: Iterator[tuple]) -> Iterator[tuple]:
        report, turns = _turns(own)
        digest = hashlib.sha256()
        for number, (_, role, text) in enumerate(turns):
            digest.update(("\n" * (number > 0) + f"{role}:{text}").encode())
        yield *report.values(), digest.hexdigest()

    return _with_edits(rows, digested, dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()})
