"""Conversation repair against a search over whole role sequences, and long conversations by blocks."""

import hashlib
import heapq
import random
import re

import pytest

from staywise.llm import conversations
from staywise.llm.conversations import cheapest_edits, inspect_conversations, repair_conversations, repair_digests

CODES = [1, 2, 2, 2, 3, 3, 3, 0, 6, 7, 5, 10, 11]


def searched(codes):
    """The cheapest edits by trying whole role sequences in order of cost and letters."""
    initials, heap = {1: "s", 2: "u", 3: "a"}, [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for r in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + r))
        if at < len(codes):
            code = codes[at]
            extra = 3 if code & 4 else 0
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if code < 8:
                for r in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, audit + "R", at + 1, roles + r))
                if code % 4:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + initials[code % 4]))


@pytest.fixture
def block_size(monkeypatch):
    def set_size(lines):
        monkeypatch.setattr(conversations, "BLOCK", lines)
        monkeypatch.setattr(conversations, "WIDTH", 3 * lines + 3)
        monkeypatch.setattr(conversations, "NEVER", 1 << 3 * (3 * lines + 3) + 60)
    return set_size


@pytest.mark.parametrize("lines", [1, 2, 64])
def test_cheapest_edits(block_size, lines):
    block_size(lines)
    draw = random.Random(lines)
    for _ in range(60):
        codes = bytes(draw.choice(CODES) for _ in range(draw.randint(0, 5)))
        assert cheapest_edits(codes) == searched(codes), list(codes)


def test_blocks_change_nothing(block_size):
    codes = bytes(random.Random(4).choice(CODES) for _ in range(400))
    found = set()
    for lines in (500, 64, 7):
        block_size(lines)
        found.add(cheapest_edits(codes))
    assert len(found) == 1


# Chat turns made up for the test.
SCHEMA = "conv_id long, turn long, role string, text string, audit string"
TALKS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (2, "assistant", "Hello.")],
    2: [(0, "user", "Hi?"), (0, "user", "Hi?"), (5, "assistant", "cut of")],
    3: [(None, "assistant", "Well."), (3, "user", " \n"), (4, "user", "Why?")],
    4: [(1, None, None), (2, "user", "")],
    None: [(1, "user", "A."), (2, "user", "B."), (3, "assistant", "C.")],
}
REPORTS = {
    1: (0, 0, 0, 0, 0, 0, "KKK"),
    2: (4, 0, 1, 1, 1, 7, "KDK"),
    3: (0, 1, 0, 0, 1, 7, "DDD"),
    4: (0, 2, 0, 0, 1, 8, "DD"),
    None: (0, 0, 0, 0, 1, 3, "KIKK"),
}


@pytest.fixture(scope="module")
def talks(spark):
    rows = [(c, *line, "x") for c, lines in TALKS.items() for line in lines]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


def test_reports(talks):
    found = {r["conv_id"]: tuple(r)[1:] for r in inspect_conversations(talks).collect()}
    assert found[1] == REPORTS[1] and found[2] == REPORTS[2] and found[4] == REPORTS[4]
    assert {c: r[:5] for c, r in found.items()} == {c: r[:5] for c, r in REPORTS.items()}
    codes = {3: bytes([3, 14, 2]), None: bytes([2, 2, 3])}
    assert all(found[c][5:] == searched(own) for c, own in codes.items())


def test_repaired_turns_alternate_and_match_their_digest(talks):
    turns = {}
    for r in sorted(repair_conversations(talks).collect(), key=lambda r: r["turn"]):
        turns.setdefault(r["conv_id"], []).append(r)
    assert 4 not in turns and turns[1][2]["text"] == "Hello."
    for own in turns.values():
        assert re.fullmatch("s?(ua)+", "".join(r["role"][0] for r in own))
        assert [r["turn"] for r in own] == list(range(len(own)))
    for r in repair_digests(talks).collect():
        text = "\n".join(f"{t['role']}:{t['text']}" for t in turns.get(r["conv_id"], []))
        assert r["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversation_and_empty_table(spark, talks):
    lines = [(9, n, "user" if n % 2 == 0 else "assistant", f"Line {n}.", "x") for n in range(5000)]
    report = inspect_conversations(spark.createDataFrame(lines, SCHEMA)).first()
    assert (report["cost"], report["audit"]) == (0, "K" * 5000)
    assert repair_digests(talks.limit(0)).count() == 0
