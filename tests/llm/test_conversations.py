"""Conversation repair against trying every record of edits."""

from __future__ import annotations

import hashlib
import itertools
import re

import pytest

from gridstats.llm import conversations
from gridstats.llm.conversations import COMPLETE, EditRecords, cheapest_edits, conversation_audit, repaired_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, audit string"


def all_records(signs, inserts):
    """Cost and edits of every way to repair the turns with so many new ones at most."""
    found = []

    def go(at, roles, cost, edits, left):
        if at == len(signs) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits))
        if left:
            for role in "ua":
                go(at, roles + role, cost + 2, edits + "I", left - 1)
        if at < len(signs):
            go(at + 1, roles, cost + 3, edits + "D", left)
            if signs[at] not in "-=":
                extra = signs[at].isupper()
                go(at + 1, roles + signs[at].lower(), cost + extra, edits + "K", left)
                for role in "ua":
                    go(at + 1, roles + role, cost + extra + 2, edits + "R", left)

    go(0, "", 0, "", inserts)
    return found


def best(signs):
    ends = cheapest_edits(signs)
    return min(ends[e] for e in COMPLETE if e in ends)


def test_cheapest_edits_come_first_in_the_alphabet():
    for n in range(4):
        for signs in itertools.product("uaSoA-", repeat=n):
            assert best("".join(signs)) == min(all_records(signs, 3))


@pytest.mark.parametrize("modulus", [conversations.MODULUS, 3])
def test_long_records_compare_as_text_even_if_hashes_collide(monkeypatch, modulus):
    monkeypatch.setattr(conversations, "MODULUS", modulus)
    records, made = EditRecords(), {"": 0}
    for text in ["".join(t) for n in range(1, 7) for t in itertools.product("DK", repeat=n)]:
        made[text] = records.longer(made[text[:-1]], text[-1])
    for a, b in itertools.product(made, repeat=2):
        assert records.before(made[a], made[b]) == (a < b)
    assert records.text(made["DKKDKD"]) == "DKKDKD"


# Chat turns made up for the test.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two?"), (2, 4, "assistant", "and so"), (2, 5, "assistant", "\t"),
    (3, None, None, None), (3, None, "user", None),
    (None, 1, "user", "Nobody?"), (None, 2, "assistant", "Yes."), (None, 2, "assistant", "Yes."),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)


def test_faults_edits_and_repaired_turns(spark):
    report, turns = repaired_conversations(table(spark, TURNS).repartition(3))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 0, 1, 2, 6, "KIKKD"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        None: (0, 0, 1, 0, 1, 3, "KKD"),
    }
    own = sorted((r.place, r.role, r.text) for r in turns.collect() if r.conv_id == 2)
    assert own == [(0, "user", "One."), (1, "assistant", ""), (2, "user", "Two?"), (3, "assistant", "and so")]


def test_conversations_cut_into_segments_give_the_same(spark):
    rows = [(5, t, "user" if t % 3 else "assistant", f"Line {t % 40}{'.' if t % 5 else ''}") for t in range(300)]
    whole, turns = repaired_conversations(table(spark, rows))
    whole, turns = whole.collect(), sorted(turns.collect())
    cut, parts = repaired_conversations(table(spark, rows), segment_turns=7)
    assert cut.collect() == whole and sorted(parts.collect()) == turns
    assert [r.place for r in turns] == list(range(len(turns)))


def test_conversations_without_turns_and_empty_tables(spark):
    turns = table(spark, TURNS)
    ids = turns.unionByName(table(spark, [(9, 0, "user", "Gone.")]))
    found = {r.conv_id: r for r in conversation_audit(turns, ids).collect()}
    assert len(found) == 5 and found[9].audit == "" and found[9].cost == 0
    assert found[9].repaired_sha256 == found[3].repaired_sha256 == hashlib.sha256().hexdigest()
    assert found[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello.\nassistant:Hi!").hexdigest()
    assert conversation_audit(turns.limit(0), ids.limit(0)).count() == 0
