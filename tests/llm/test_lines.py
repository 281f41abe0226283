"""Removal of repeated lines against a brute-force version, and the filters behind it."""

import random

import numpy as np

from corpus import documents, prose
from retailkit.llm.cuckoo import CuckooFilter
from retailkit.llm.lines import LineIndex, drop_repeated_lines, line_references

SPACE = " \t\n\x0b\x0c\r"


def brute(texts: dict) -> dict:
    """Kept text, lines and dropped lines of each document, line by line."""
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))

    holders = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        out[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def corpus() -> dict:
    """Invented lines that many documents share, and odd texts."""
    pick = random.Random(8)
    pool = [" ".join(prose(i, 4)) for i in range(12)] + ["", " ", "short", "ÄÖÜ äöü ßß", "äöü ÄÖÜ ßß", "nine char", "ten chars!"]
    texts = {i: "\n".join(pick.choice([x, f"  {x.upper()}\t", x + "\r"]) for x in pick.choices(pool, k=pick.randint(1, 9))) for i in range(40)}
    return texts | {50: None, 51: "", 52: "\n", 53: "\n\n" + pool[0], 54: pool[0] + "\n", 55: pool[0], 56: " " + pool[0], 57: "x" * 3_000_000 + "\n" + pool[1]}


def result(df) -> dict:
    return {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in df.collect()}


def test_lines_match_brute_force_as_documents_come_and_go(spark, scratch):
    texts = corpus()
    index = LineIndex(spark, f"{scratch}/index", shards=3)
    references = line_references(documents(spark, texts)).persist()
    for part in range(3):
        index.insert(references.filter(f"doc_id % 3 = {part}"))
    assert result(drop_repeated_lines(documents(spark, texts), index)) == brute(texts)

    # Inserting a document again changes nothing, also through a new object for the same folder.
    index = LineIndex(spark, f"{scratch}/index")
    index.insert(references.filter("doc_id < 5"))
    assert result(drop_repeated_lines(documents(spark, texts), index)) == brute(texts)

    left = {i: t for i, t in texts.items() if i % 4 and i > 2}
    index.delete(spark.createDataFrame([(i,) for i in texts if i not in left] + [(999,)], "doc_id long"))
    assert result(drop_repeated_lines(documents(spark, left), index)) == brute(left)

    index.insert(references)
    assert result(drop_repeated_lines(documents(spark, texts), index)) == brute(texts)


def test_odd_rows(spark, scratch):
    line = "a line that repeats"
    rows = [("x", 1, line, 0.5), ("x", 1, line, 0.5), ("x", None, line, 0.5), ("x", 2, line + "\nnew", 0.5)]
    df = spark.createDataFrame(rows, "extra string, doc_id bigint, text string, high double")
    index = LineIndex(spark, f"{scratch}/index")
    index.insert(line_references(df))
    out = sorted((r.doc_id or 0, r.kept) for r in drop_repeated_lines(df, index).collect())
    assert out == [(0, line), (1, line), (1, line), (2, "new")]
    empty = LineIndex(spark, f"{scratch}/empty")
    empty.insert(line_references(df.limit(0)))
    assert drop_repeated_lines(df.limit(0), empty).count() == 0


def test_filters_never_lose_a_key():
    pick = np.random.default_rng(1)
    held, known = np.zeros(0, dtype=np.uint64), CuckooFilter()
    for size in (10, 5000, 300, 40_000, 7):
        new = pick.integers(0, 2**63, size).astype(np.uint64)
        known.add(new)
        held = np.concatenate((held, new))
        known = CuckooFilter(known.tobytes())
        assert known.contains(held).all()
        gone = pick.permutation(len(held)) < len(held) // 3
        known.remove(held[gone])
        held = held[~gone]
        assert known.contains(held).all()
    assert known.contains(pick.integers(0, 2**63, 100_000).astype(np.uint64)).mean() < 0.001
