"""The conversation trie against a trie built turn by turn in Python."""

import hashlib
import random
import zlib

import pytest

from ledgerline.llm.prefix_trie import prefix_trie, rebuild, roll_up

SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def expected(rows):
    own = {}
    for conv, turn, role, text, *_ in rows:
        own.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    members, children = {}, {}
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        found = [node]
        for n in found:
            found.extend(children.get(n, []))
        return found

    out = set()
    for node, convs in members.items():
        subtree = below(node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n)
        ends = ",".join(map(str, sorted(c for c in convs if len(rebuilt[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(n not in children for n in subtree)
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(convs), len(node), parent, len(convs), len(children.get(node, [])), leaves, saved, digest))
    return out


def conversations(seed):
    """Made-up turns: short ones that often agree, nulls, repeated rows, and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(0, 40), *range(195, 240), 12_345, 30_001]:
        for turn in range(rng.randint(1, 9)):
            rows.append((conv, turn, rng.choice(["user", "assistant", None]), rng.choice(["", "a", "日本", None, "b" * 70]), 1))
    rows += rows[:5]
    rows += [(7, None, "user", "first", 2), (8, None, None, None, 2)]
    rows += [(77, turn, "user", f"{turn % 5}", 0) for turn in range(300)]
    return rows


@pytest.mark.parametrize("task_weight", [40, 100_000])
def test_trie_matches_one_built_turn_by_turn(spark, task_weight):
    rows = conversations(3)
    found = prefix_trie(*rebuild(spark.createDataFrame(rows, SCHEMA)), task_weight).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == expected(rows)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(*rebuild(spark.createDataFrame([], SCHEMA))).collect() == []


def test_totals_of_a_forest_match_plain_sums():
    import numpy as np

    rng = random.Random(5)
    for shape in (lambda i: i - 1, lambda i: 0, lambda i: rng.randrange(i), lambda i: rng.randrange(max(0, i - 3), i)):
        parents = [-1, -1, *[shape(i) for i in range(2, 400)]]
        values = np.array([[rng.randint(0, 9), 1] for _ in parents])
        plain = values.copy()
        for node in reversed(range(2, 400)):
            plain[parents[node]] += plain[node]
        assert (roll_up(parents, plain[:, 1].tolist(), values) == plain).all()
