"""Plain versions of conversation repair and of the tree of shared beginnings, for rows held in memory."""

from __future__ import annotations

import heapq
from collections import defaultdict

NEXT_ROLES = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
WHITE_SPACE = " \t\n\x0b\x0c\r"


def judged(rows: list[tuple[str, str]]) -> list[tuple[str, str, str]]:
    """Ordered rows of role and text, with their faults."""
    found, seen = [], set()
    for role, text in rows:
        bare = text.rstrip(WHITE_SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest(rows: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, initials and result of the cheapest edits, found by trying all of them, cheapest first."""
    queue, seen = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in ("", "a"):
            return cost, audit, out
        if (at, state) in seen:
            continue
        seen.add((at, state))
        due = "a" if state == "u" else "u"
        name = {"a": "assistant", "u": "user"}[due]
        heapq.heappush(queue, (cost + 2, audit + "I", at, due, [*out, (name, "")]))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, state, out))
            if fault in ("", "truncated"):
                stays = cost + (fault == "truncated")
                heapq.heappush(queue, (stays + 2, audit + "R", at + 1, due, [*out, (name, text)]))
                if (state, role[:1]) in NEXT_ROLES:
                    heapq.heappush(queue, (stays, audit + "K", at + 1, role[:1], [*out, (role, text)]))


def tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Nodes as depth, smallest conversation, that of the parent, members, children, leaves, saved characters, and the conversations that end there."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    below = {node: [0, 0, 0] for node in members}
    for node in sorted(members, key=len, reverse=True):
        below[node][1] += below[node][0] == 0
        below[node][2] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            parent = below[node[:-1]]
            parent[0], parent[1], parent[2] = parent[0] + 1, parent[1] + below[node][1], parent[2] + below[node][2]
    return sorted((len(node), min(convs), min(members[node[:-1]]) if node else -1, len(convs), *below[node], tuple(ends[node])) for node, convs in members.items())
