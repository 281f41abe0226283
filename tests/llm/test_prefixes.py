"""The tree of conversation beginnings against one built from whole texts."""

import hashlib
import random
from zlib import crc32

from retailkit.llm import prefixes
from retailkit.llm.prefixes import prefix_tree


def brute(rows: list[tuple]) -> dict:
    """Every node from rebuilt texts: (first member, depth) to the other columns."""
    own = {}
    for c, turn, role, text in rows:
        own.setdefault(c, []).append((turn is not None, turn or 0, role or "", hashlib.sha256(f"{len(role or '')} {role or ''}{text or ''}".encode()).hexdigest(), text or ""))
    own = {c: [(t[2], t[4]) for t in sorted(turns)] for c, turns in own.items()}
    members = {}
    built = {}
    for c, turns in own.items():
        h = crc32(str(c).encode()) % 6
        built[c] = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(built[c]) + 1):
            members.setdefault(tuple(built[c][:d]), []).append(c)
    out = {}
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if len(built[c]) == len(node))
        out[min(ids), len(node)] = (
            min(members[node[:-1]]) if node else None, len(ids), sum(len(n) == len(node) + 1 for n in below),
            sum(all(len(m) <= len(n) or m[: len(n)] != n for m in below) for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


def made_up_turns() -> list[tuple]:
    """Invented chats, many of which begin alike."""
    pick = random.Random(2)
    rows = []
    for c in [*range(100, 160), *range(205, 225), 300, 301, 302]:
        for turn in range(pick.choice([1, 2, 4, 7, 9])):
            rows.append((c, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["hi", "hé 😀", "tell me"])))
    return rows + [(400, None, None, None), (400, None, "user", "first"), (401, 3, "", "x"), (401, 3, "", "x"), (402, 1, "us", "erhi"), (403, 1, "user", "hi")]


def result(df) -> dict:
    rows = df.collect()
    out = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(out) == len(rows)
    return out


def test_tree_matches_brute_force(spark):
    rows = made_up_turns()
    schema = "conv_id long, turn long, role string, text string, depth int"
    df = spark.createDataFrame([(*r, 1) for r in rows] + [(None, 1, "user", "nobody", 1)], schema)
    assert result(prefix_tree(df)) == brute(rows)
    assert prefix_tree(df.limit(0)).count() == 0


def test_mixed_beginnings_are_told_apart(spark, monkeypatch):
    """With tiny moduli different beginnings meet; the tree is then taken anew until none do."""
    rows = [(c, t, "user", f"{c % 3} {t}") for c in range(500, 506) for t in range(2)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(prefixes, "PRIMES", (11, 11, 11, 13))
    monkeypatch.setattr(prefixes, "MULTIPLIERS", (2, 2, 2, 2))
    assert result(prefix_tree(df)) == brute(rows)


def test_one_long_conversation_beside_many_copies(spark):
    rows = [(7, t, "user", "x" * (t % 5)) for t in range(120)] + [(c, 0, "user", "hello") for c in range(10_000, 10_250)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert result(prefix_tree(df)) == brute(rows)
