"""Repair of conversations and the tree of their shared beginnings against plain versions. All turns are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from adtrail.llm.conversation_repair import FAULTS, FIRST_LETTER, INITIALS, cheapest_edits, conversation_audits, repaired_turns
from adtrail.llm.conversation_trie import NodeTable, conversation_prefixes, prefix_ends, prefix_tree
from adtrail.llm.shared import stored
from adtrail.llm.turns import numbered_turns
from tests.llm.plain import cheapest, judged, tree

TURNS = "conv_id long, turn int, role string, text string, position string, piece long"


def made_up_turns() -> list[tuple]:
    """Conversations with nulls, repeats, unknown roles, ties and a few shared beginnings."""
    rng = random.Random(5)
    texts = ["Hello.", "Hello.", "What now?", "cut off in the", "", None, " \t", "Über alles!", "Done. \n"]
    rows = [(conv, turn if rng.random() > 0.1 else None, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
            for conv in range(60) for turn in range(rng.choice([1, 2, 3, 5, 14]))]
    rows += rows[:30] + [(None, 0, "user", "No conversation."), (77, None, None, None)]
    rng.shuffle(rows)
    return rows


def by_conversation(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [row[2:] for row in sorted(turns)] for conv, turns in found.items()}


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 3) for row in rows], TURNS)


def test_cheapest_edits_equal_trying_all():
    rng = random.Random(1)
    for _ in range(3000):
        rows = [(rng.choice(["system", "user", "assistant", "user", "assistant", "tool"]), "", rng.choice(["", "", "", *FAULTS[1:]])) for _ in range(rng.choice([0, 1, 2, 3, 6, 9, 17, 40]))]
        letters = bytes(FIRST_LETTER + 4 * FAULTS.index(fault or "fine") + ("sua".index(role[0]) if role[0] in INITIALS else 3) for role, _, fault in rows)
        assert cheapest_edits(letters) == cheapest(rows)[:2]


def test_repaired_conversations_equal_a_plain_repair(spark):
    rows = made_up_turns()
    turns = frame(spark, rows)
    audits = stored(conversation_audits(turns))
    found = {r.conv_id: (r.cost, r.audit, []) for r in audits.collect()}
    for r in repaired_turns(turns, audits).collect():
        assert r.turn == len(found[r.conv_id][2])
        found[r.conv_id][2].append((r.role, r.text))
    assert found == {conv: cheapest(judged(turns)) for conv, turns in by_conversation(rows).items()}


def test_a_long_conversation_is_repaired_in_pieces(spark):
    rows = [(1, n, "user" if n % 2 == 0 or n == 9001 else "assistant", f"Turn {n % 9500}.") for n in range(10_000)]
    audits = stored(conversation_audits(frame(spark, rows)))
    found = audits.collect()[0]
    # The last 500 turns repeat earlier ones. Turn 9001 says the wrong role, which costs 2 to mend.
    assert (found.duplicate, found.illegal, found.cost) == (500, 2, 2 + 3 * 500)
    assert found.audit == "K" * 9001 + "R" + "K" * 498 + "D" * 500
    assert repaired_turns(frame(spark, rows), audits).count() == 9500


def test_tree_equals_a_plain_tree(spark):
    rows = made_up_turns()
    rows += [(conv + 1000, *rest) for conv, *rest in rows if conv is not None and conv % 3 == 0]
    rows += [(conv, turn, "user", f"Turn {turn if turn < 5000 else turn + conv}.") for conv in (5000, 5001) for turn in range(9000)]
    others = spark.createDataFrame([(4000, None), (3, None), (None, None)], "conv_id long, node_a string")
    prefixes = stored(conversation_prefixes(frame(spark, rows), others))
    ends = defaultdict(list)
    for r in prefix_ends(prefixes).collect():
        ends[r.node_a, r.node_b].append(r.conv_id)
    found = sorted((r.depth, r.conv_id, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_chars, tuple(sorted(ends[r.node_a, r.node_b])))
                   for r in prefix_tree(prefixes).collect())
    long_ones = {5000, 5001}
    conversations = by_conversation(rows) | {4000: []}
    plain = tree({c: t for c, t in conversations.items() if c not in long_ones})
    # The two long conversations share 5000 turns and then differ; a plain tree of them would hold all their beginnings.
    saved = [len(f"Turn {n}.") for n in range(5000)]
    shared = [(d, 5000, 5000 if d > 1 else plain[0][1], 2, 1 if d < 5000 else 2, 2, sum(saved[d - 1 :]), ()) for d in range(1, 5001)]
    apart = [(d, c, 5000 if d == 5001 else c, 1, int(d < 9000), 1, 0, (c,) if d == 9000 else ()) for c in long_ones for d in range(5001, 9001)]
    root = plain[0]
    plain[0] = (0, root[1], -1, root[3] + 2, root[4] + 1, root[5] + 2, root[6] + sum(saved), root[7])
    assert found == sorted([*plain, *shared, *apart])


@pytest.mark.parametrize("n", [0, 1, 2, 50_000])
def test_every_digest_has_its_own_slot(n):
    rng = np.random.default_rng(3)
    a, b = rng.integers(-(2**62), 2**62, (2, n)) // 7 * 7
    table = NodeTable(a, b)
    assert sorted(table.slots(a, b)) == list(range(n))
    assert (table.slots(a + 1, b) == -1).all()


def test_empty_tables(spark):
    turns = spark.createDataFrame([], TURNS)
    audits = conversation_audits(turns)
    assert numbered_turns(turns).count() == audits.count() == repaired_turns(turns, audits).count() == 0
    assert prefix_tree(stored(conversation_prefixes(turns))).count() == 0
