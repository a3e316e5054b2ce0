"""Conversation repair against trying all edits.  All chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from crossrate.llm import conversation_repair
from crossrate.llm.conversation_repair import FAULTS, FIRST_LETTER, Grammar

SCHEMA = "conv_id long, turn long, role string, text string, part string"
ROLES = "sua-"


def all_edits(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """The cheapest way to a sound conversation, by trying every edit of every row and up to two insertions between."""
    @lru_cache(None)
    def ways(at: int, roles: str, inserted: int) -> list[tuple[int, str]]:
        found = [(0, "")] if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles) else []
        options = [(3, "I", role, at, inserted + 1) for role in "ua" if inserted < 2]
        if at < len(rows):
            role, fault = rows[at]
            options.append((4, "D", "", at + 1, 0))
            if fault in ("none", "truncated"):
                extra = 3 if fault == "truncated" else 0
                options += [(extra, "K", role, at + 1, 0), *((3 + extra, "R", new, at + 1, 0) for new in "ua")]
        for cost, edit, role, then, count in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                found += [(cost + more, edit + rest) for more, rest in ways(then, roles + role, count)]
        return [min(found)] if found else []

    return ways(0, "", 0)[0]


def test_cheapest_edits_equal_trying_all():
    chance = random.Random(2)
    samples = [tuple((chance.choice("suuaaa-"), chance.choice(("none", "none", *FAULTS))) for _ in range(chance.randint(1, 6)))
               for _ in range(300)]
    letters = ["".join(chr(FIRST_LETTER + ROLES.index(r) * len(FAULTS) + FAULTS.index(f)) for r, f in rows) for rows in samples]
    assert Grammar().solve(letters) == [all_edits(rows) for rows in samples]


def repaired(spark, rows):
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    diagnosis = conversation_repair.diagnose(table)
    lines = conversation_repair.repair(table, diagnosis)
    digests = {r.conv_id: r.sha256 for r in conversation_repair.transcript_digests(lines).collect()}
    texts: dict[int, list[str]] = {}
    for row in sorted(lines.collect(), key=lambda r: (r.conv_id, r.position)):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert digests == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in texts.items()}
    return {r.conv_id: tuple(r)[1:] for r in diagnosis.collect()}, texts


def test_faults_and_repairs(spark):
    found, texts = repaired(spark, [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (1, 1, "assistant", "Hi!"), (1, 4, "user", "And"),
        (2, 5, "system", "Be kind."), (2, None, None, None),
        (3, None, "user", "Where?"), (3, 0, "user", " \t"), (3, 2, "user", "Here. "),
        (4, 0, "system", "Rules."), (4, 1, "user", "Why?"), (4, 2, "assistant", "So.")])
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {1: (2, 0, 1, 1, 1, 8, "KKDD"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (1, 1, 0, 0, 2, 7, "KDR"),
                     4: (0, 0, 0, 0, 0, 0, "KKK")}
    assert texts == {1: ["user:Hello.", "assistant:Hi!"], 3: ["user:Where?", "assistant:Here. "],
                     4: ["system:Rules.", "user:Why?", "assistant:So."]}


def test_one_very_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", 7)
    rows = [(1, turn, ("user", "assistant")[turn % 2], f"Number {turn}.") for turn in range(300)]
    found, texts = repaired(spark, rows + [(1, 299, "assistant", "Number 299.")] * 50)
    assert found == {1: (0, 0, 50, 0, 50, 200, "K" * 300 + "D" * 50)}
    assert texts[1] == [f"{role}:{text}" for _, _, role, text in rows]


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", "")]])
def test_nothing_left(spark, rows):
    found, texts = repaired(spark, rows)
    assert texts == {} and len(found) == len(rows)
