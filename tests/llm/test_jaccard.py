"""Near-duplicate classes and link counts, against all pairs."""

import re
from itertools import combinations

import pytest

from corpus import documents, prose
from retailkit.llm import jaccard
from retailkit.llm.jaccard import near_duplicates
from retailkit.llm.staging import components


def _expected(texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[a-z0-9]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)
    for _ in range(len(texts)):
        for a, b in combinations(texts, 2):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    for a, b in combinations(texts, 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
    return {i: (root[i], links[i]) for i in texts}


@pytest.mark.parametrize("small, block", [(200, 2048), (2, 3)])
def test_classes_and_links_match_all_pairs(spark, monkeypatch, small, block):
    # The second case splits every bucket as far as it goes and compares it in many blocks.
    monkeypatch.setattr(jaccard, "SMALL_BUCKET", small)
    monkeypatch.setattr(jaccard, "BLOCK", block)
    base = prose(1, 200)
    texts = {i: " ".join(prose(i, 60)) for i in range(100, 130)}
    for k in range(12):  # a chain: each text differs a little more from the first
        texts[50 - k] = " ".join(base[: 200 - 4 * k] + prose(k + 900, 4 * k))
    texts |= {1: "Three short WORDS", 2: "three, short words!", 3: None, 4: "", 5: "...", 60: texts[50], 61: texts[50].upper()}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == _expected(texts)


def test_rows_without_id_and_repeated_rows(spark):
    rows = documents(spark, {None: "a b c d e f", 1: "a b c d e f"})
    found = sorted(((r.doc_id or 0, r.class_id or 0, r.n_links) for r in near_duplicates(rows.union(rows)).collect()))
    assert found == [(0, 0, 0), (0, 0, 0), (1, 1, 0), (1, 1, 0)]
    assert near_duplicates(documents(spark, {})).count() == 0


def test_versions_and_copies_of_a_row(spark):
    one, two = prose(1, 100), prose(2, 100)
    # Document 1 stands there twice with one text and once with another; each text has a near copy.
    rows = [(1, one), (1, one), (1, two), (2, [*one, "end"]), (3, [*two, "end"]), (3, [*two, "end"]), (4, prose(3, 100))]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in rows], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.class_id, r.n_links) for r in near_duplicates(docs).collect())
    assert found == [(1, 1, 1), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1), (3, 1, 1), (4, 4, 0)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 110)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "u bigint, v bigint")).collect()}
    assert roots == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 110)}
