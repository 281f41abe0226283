"""Repeated passages and repeated strings, against brute-force versions."""

import re
from collections import Counter

import numpy as np
import pytest

from corpus import documents, prose
from retailkit.llm import passages, substrings
from retailkit.llm.passages import cut_earlier_passages, remove_earlier_passages, window_ranks
from retailkit.llm.substrings import long_matches, remove_repeated_strings


def _texts():
    a, b, c = prose(1, 90), prose(2, 80), prose(3, 30)
    return {
        5: " ".join(a),
        7: " ".join(b[:20] + a[10:75] + b[20:]),
        2: "\n".join(a[30:88]),
        9: " ".join(c * 6),  # repeats itself
        10: " ".join(a),
        11: " ".join(a),
        12: None,
        13: "",
        14: "one",
        15: "äß " * 150,
        16: " ".join(b[:49] + a[40:88] + c),
        17: "\x0b\x1c ".join(b[:30]) + "\f\r\n" + "\t".join(b[30:]),
        18: " ".join(["other" if k == 60 else w for k, w in enumerate(a)]),
    }


def _kept_words(texts, window):
    first = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = {j for k in range(len(w) - window + 1) if first[tuple(w[k : k + window])] < i for j in range(k, k + window)}
        out[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    return out


@pytest.mark.parametrize("rivals", [1000, 0])
def test_earlier_passages_match_brute_force(spark, monkeypatch, rivals):
    monkeypatch.setattr(passages, "MOST_RIVALS", rivals)
    texts = _texts()
    rows = remove_earlier_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, re.findall(r"[^\x20\x09-\x0D]+", r.kept)) for r in rows} == _kept_words(texts, 50)


def test_equal_windows_have_equal_ranks():
    random = np.random.default_rng(0)
    for length in (1, 2, 3, 7, 50):
        values = np.tile(random.integers(0, 2, 60), 3)
        windows = [tuple(values[k : k + length]) for k in range(len(values) - length + 1)]
        ranks = window_ranks(values, length).tolist()
        assert len(ranks) == len(windows) and len(set(zip(ranks, windows, strict=True))) == len(set(ranks)) == len(set(windows))
    assert len(window_ranks(values[:20], 50)) == 0


def test_text_without_earlier_passages_is_unchanged(spark):
    texts = {1: "  some words\n\n here ", None: " ".join(prose(1, 60)), 3: " ".join(prose(1, 60))}
    kept = {r.doc_id: r.kept for r in remove_earlier_passages(documents(spark, texts)).collect()}
    assert kept == texts


def test_documents_without_earlier_passages(spark):
    a, b, c = (" ".join(prose(seed, 60)) for seed in (1, 2, 3))
    rows = [(1, a, "x"), (2, a, "y"), (3, b + " " + a, "x"), (3, c + " " + a, "y"), (3, c + " " + a, "y"), (4, "", None), (None, a, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    kept = [(1, a, "x"), (3, b + " ", "x"), (3, c + " ", "y"), (3, c + " ", "y"), (4, "", None), (None, a, "x")]
    assert sorted(map(str, map(tuple, cut_earlier_passages(spark, docs, "").collect()))) == sorted(map(str, kept))


@pytest.mark.parametrize("rivals", [1000, 0])
def test_repeated_strings_match_brute_force(spark, monkeypatch, rivals):
    monkeypatch.setattr(substrings, "MOST_RIVALS", rivals)
    texts = _texts()
    data = {i: (t or "").encode() for i, t in texts.items()}
    times = Counter(b[k : k + 200] for b in data.values() for k in range(len(b) - 199))
    expected = {}
    for i, b in data.items():
        gone = np.zeros(len(b), dtype=int)
        for k in range(len(b) - 199):
            if times[b[k : k + 200]] > 1:
                gone[k : k + 200] = 1
        spans = int((np.diff(np.append(0, gone)) == 1).sum())
        expected[i] = (len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone, strict=True) if not g))
    rows = remove_repeated_strings(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_long_matches_against_all_pairs():
    random = np.random.default_rng(0)
    for _ in range(200):
        text = np.append(random.integers(0, 3, random.integers(2, 200)), 0)
        length = int(random.integers(1, 8))
        windows = [tuple(text[k : k + length]) for k in range(len(text) - length + 1)]
        times = Counter(windows)
        found = long_matches(text, length)
        assert all(found[k] == (times[w] > 1) for k, w in enumerate(windows) if 0 not in w)


def test_empty_table(spark):
    assert remove_earlier_passages(documents(spark, {})).count() == 0
    assert remove_repeated_strings(documents(spark, {})).count() == 0
