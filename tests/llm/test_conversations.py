"""Conversation operators against brute force. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quotelens.llm import dialogue_repair, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


@pytest.fixture(scope="module")
def turns(spark):
    """Conversations that share beginnings, with nulls, repeated rows, a long one, and a row without a conversation."""
    rng = random.Random(1)
    rows = [(None, 0, "user", "lost", "x")]
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn if turn or conv % 9 else None, "user assistant system umpire".split()[turn % 2 if rng.random() < 0.8 else rng.randint(0, 3)], rng.choice(["Yes.", "No?", "So", "", "Été!"]), "x"))
    rows += rows[5:9] + [(70, 0, None, None, None)] + [(80, i, "user", f"Turn {i}.", "x") for i in range(3000)]
    return spark.createDataFrame(rows, TURNS).repartition(7)


def in_order(turns) -> dict:
    """Turns of each conversation as (turn, role, text), nulls first and then empty."""
    found = defaultdict(list)
    for r in turns.where("conv_id IS NOT NULL").collect():
        found[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {conv: [(t if known else None, role, text) for known, t, role, text in sorted(rows)] for conv, rows in found.items()}


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str]:
    """The lowest cost and its first audit, worked out from the last turn (role, fault) back to the first."""
    due = lambda last: 3 if last == 2 else 2
    after = [(0, ""), None, None, (0, "")]
    for i in range(len(rows), -1, -1):
        ways = [[after[last]] if i == len(rows) and after[last] else [] for last in range(4)]
        for last in range(4) if i < len(rows) else ():
            (role, fault), extra = rows[i], 5 * (rows[i][1] == "truncated")
            options = [(2, "D", last)]
            if fault in ("sound", "truncated"):
                options += [(1 + extra, "R", due(last))] + [(extra, "K", due(last))] * (role[:1] == "ua"[due(last) - 2]) + [(extra, "K", 1)] * (role[:1] == "s" and last == 0)
            ways[last] = [(cost + after[then][0], edit + after[then][1]) for cost, edit, then in options if after[then]]
        for _ in range(3):
            best = [min(w, default=None) for w in ways]
            for last in range(4):
                if best[due(last)]:
                    ways[last].append((best[due(last)][0] + 5, "I" + best[due(last)][1]))
        after = [min(w, default=None) for w in ways]
    return after[0]


def test_repairs_are_the_cheapest(turns, spark):
    listed = spark.createDataFrame([(1,), (99,), (None,)], "conv_id long")
    repairs = dialogue_repair.repair_conversations(turns, listed).cache()
    found = {r.conv_id: r for r in repairs.collect()}
    given = in_order(turns)
    assert set(found) == {*given, 99}
    written = defaultdict(list)
    for r in dialogue_repair.repaired_turns(turns, repairs).orderBy("conv_id", "turn").collect():
        written[r.conv_id].append(f"{r.role}:{r.text}")
    for conv, r in found.items():
        rows, seen, faults = given.get(conv, []), set(), []
        for _, role, text in rows:
            fault = "blank" if not text.split() else "duplicate" if (role, text) in seen else "sound" if text.rstrip()[-1] in ".!?" else "truncated"
            seen.add((role, text))
            faults.append((role, fault))
        assert (r.cost, r.audit) == cheapest(faults)
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == kind for _, f in faults) for kind in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        numbers = {t for t, _, _ in rows if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(written[conv]).encode()).hexdigest()
    assert dialogue_repair.repair_conversations(turns.limit(0)).count() == 0


def test_giant_conversations_note_their_edits_in_a_file(monkeypatch):
    rng = random.Random(2)
    rows = [(rng.choice(["user", "assistant", "other"]), rng.choice(["sound", "sound", "truncated", "blank"])) for _ in range(500)]
    monkeypatch.setattr(dialogue_repair, "IN_MEMORY", 16)
    repair = dialogue_repair.Repair()
    for turn, (role, fault) in enumerate(rows):
        repair.add(turn, role, "", fault)
    assert repair.result()[5:7] == cheapest(rows)


def expected_trie(given: dict) -> set:
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, set()
    paths = {conv: tuple((role, text) for _, role, text in turns) for conv, turns in given.items()}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = sum(leaves for leaves, _ in below) or 1, own + sum(size for _, size in below)
        if node:
            children[node[:-1]].append(node)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        rows.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_matches_brute_force(turns, spark):
    turns = turns.where("conv_id <> 80 OR turn < 40")
    listed = spark.createDataFrame([(1,), (99,)], "conv_id long")
    found = prefix_trie.described_trie(turns, listed).collect()
    expected = expected_trie({**in_order(turns), 99: []})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert prefix_trie.described_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("shard_convs", [1, 5, 1000])
def test_totals_do_not_depend_on_shards(turns, shard_convs):
    paths = prefix_trie.conversation_paths(turns.where("conv_id < 60")).cache()
    nodes = prefix_trie.prefix_trie(paths, shard_convs).collect()
    assert {(r.conv_id, r.depth, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes) for r in nodes} == {(*r[:2], *r[3:7]) for r in expected_trie(in_order(turns.where("conv_id < 60")))}


def test_queue_returns_values_by_key_when_it_spills():
    rng = random.Random(3)
    queue, pushed = prefix_trie.SpillingQueue(most=10), defaultdict(list)
    for level in range(20, 0, -1):
        for value in range(40):
            key = (-level, rng.randbytes(1))
            queue.push(key, (value, level))
            pushed[key].append((value, level))
        for key in sorted(k for k in pushed if k[0] == -level):
            assert sorted(queue.pop_all(key)) == sorted(pushed[key])
