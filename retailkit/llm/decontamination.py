"""Search for test items in training documents, also for edited copies.

Word n-grams of the items are the seeds, except those that are common in the documents. Where a document has a seed, the passage around it is
aligned with the item by Smith-Waterman local alignment over words, so a copy with some words
replaced, dropped or added still scores high.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.hashing import FOLDED_WORDS, SequenceHash, split_words, text_slices, within_rows
from retailkit.llm.staging import staged

#: Items searched in one pass over the documents; a longer list takes more passes.
ITEMS_PER_PASS = 20_000

#: An n-gram is common if it occurs more often than this, and more than once in 100,000 words.
COMMON_TIMES = 100
COMMON_RATE = 1e-5

#: Least score of a copy in words, and the share of the item that is enough where it is shorter.
#: A phrase that a short item has in common with other texts is no copy of it.
LEAST_WORDS = 7.5
SHORT_SHARE = 0.9

#: Cells of one alignment step.
CELLS = 2_000_000


class Items(NamedTuple):
    """Test items as word hashes, with their seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def _items(rows: list, gram: int) -> Items:
    batch = pa.RecordBatch.from_arrays([pa.array([r["text"] for r in rows], pa.string())], ["text"])
    parts = [split_words(t, FOLDED_WORDS) for t in text_slices(iter([batch]), "text")]
    words = np.concatenate([p.hash for p in parts] or [np.zeros(0, np.uint64)])
    counts = np.concatenate([np.diff(p.bounds) for p in parts] or [np.zeros(0, np.int64)])
    bounds = np.append(0, np.cumsum(counts))
    item, at = within_rows(bounds, gram)
    seeds = SequenceHash(words).windows(gram)[at] if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(seeds, kind="stable")
    return Items(np.array([r["item_id"] for r in rows]), words, bounds, seeds[order], item[order], (at - bounds[item])[order])


def _seed_hits(texts, items: Items, gram: int):
    """Words of the texts, and the row and word position of each n-gram that is a seed."""
    words = split_words(texts, FOLDED_WORDS)
    row, at = within_rows(words.bounds, gram)
    if not len(at) or not len(items.seeds):
        return words, at[:0], at[:0], at[:0].view(np.uint64)
    grams = SequenceHash(words.hash).windows(gram)[at]
    marks = np.zeros(1 << 20, dtype=bool)
    marks[(items.seeds >> np.uint64(44)).astype(np.int64)] = True
    maybe = np.flatnonzero(marks[(grams >> np.uint64(44)).astype(np.int64)])
    found = items.seeds[np.minimum(np.searchsorted(items.seeds, grams[maybe]), len(items.seeds) - 1)] == grams[maybe]
    hit = maybe[found]
    return words, row[hit], at[hit], grams[hit]


def _rare(documents: DataFrame, items: Items, gram: int) -> Items:
    """The items without the seeds that are common in the documents as a whole.

    An item of which more than a quarter would go keeps all its seeds. Replacing every fifth word
    destroys three in five seeds of three words, so such a copy still has one that is searched for.
    """
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            words, _, _, hits = _seed_hits(texts, shared.value, gram)
            seed, count = np.unique(hits, return_counts=True)
            # The row without a seed has the number of words.
            columns = [pa.array([*seed.view(np.int64).tolist(), None], pa.int64()), pa.array([*count.tolist(), len(words.hash)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["seed", "n"])

    counted = documents.select("text").mapInArrow(run, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    words = pc.sum(counted.filter(pc.is_null(counted["seed"]))["n"]).as_py() or 0
    often = counted.filter(pc.and_(pc.is_valid(counted["seed"]), pc.greater(counted["n"], max(COMMON_TIMES, words * COMMON_RATE))))
    rare = ~np.isin(items.seeds, often["seed"].to_numpy().view(np.uint64))
    sizes, left = (np.bincount(x, minlength=len(items.ids)) for x in (items.seed_item, items.seed_item[rare]))
    keep = rare | (left * 4 < sizes * 3)[items.seed_item]
    return items._replace(seeds=items.seeds[keep], seed_item=items.seed_item[keep], seed_at=items.seed_at[keep])


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage with its item, row by row.

    Both are matrices of word hashes, padded with 0 and 1. A match counts 1; a replaced, missing or
    extra word costs a half.
    """
    score = np.zeros((len(passages), passages.shape[1] + 1), dtype=np.float32)
    slope = np.arange(score.shape[1], dtype=np.float32) / 2
    best = np.zeros(len(passages), dtype=np.float32)
    for k in range(items.shape[1]):
        same = np.where(passages == items[:, k : k + 1], np.float32(1), np.float32(-0.5))
        now = np.maximum(score - np.float32(0.5), 0)
        now[:, 1:] = np.maximum(now[:, 1:], score[:, :-1] + same)
        score = np.maximum.accumulate(now + slope, axis=1) - slope  # extra words in the passage
        best = np.maximum(best, score.max(axis=1))
    return best


def _matrix(values: np.ndarray, start: np.ndarray, end: np.ndarray, fill: int) -> np.ndarray:
    at = start[:, None] + np.arange(int((end - start).max()))
    return np.where(at < end[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(fill))


def _matches(texts, items: Items, gram: int, least: float):
    """Row, item number, score and first word of the best passage, for each pair that scores enough for a copy."""
    words, row, at, seed = _seed_hits(texts, items, gram)
    first = np.searchsorted(items.seeds, seed)
    times = np.searchsorted(items.seeds, seed, side="right") - first
    each = np.repeat(np.arange(len(row)), times)
    s = np.repeat(first - np.cumsum(times) + times, times) + np.arange(len(each))
    item, row = items.seed_item[s], row[each]
    length = np.diff(items.bounds)[item]
    # Copies are looked for in overlapping passages, by where the item would begin.
    step = length // 2 + 1
    begin = at[each] - words.bounds[row] - items.seed_at[s]
    pairs = np.unique(np.stack([length, row, item, begin // step]), axis=1).T
    out = []
    while len(pairs):
        width = int(pairs[min(len(pairs), 4096) - 1, 0]) * 5 // 2 + 4
        now, pairs = pairs[: max(1, min(4096, CELLS // width))], pairs[max(1, min(4096, CELLS // width)) :]
        length, row, item, place = now.T
        step = length // 2 + 1
        start = np.clip(words.bounds[row] + (place - 1) * step, words.bounds[row], words.bounds[row + 1])
        end = np.clip(words.bounds[row] + (place + 2) * step + length, start, words.bounds[row + 1])
        score = align(_matrix(words.hash, start, end, 0), _matrix(items.words, items.bounds[item], items.bounds[item + 1], 1)) / length
        good = score >= np.maximum(least, np.minimum(SHORT_SHARE, LEAST_WORDS / length))
        out.append(np.stack([row, item, -score * 1e6, start - words.bounds[row]])[:, good])
    found = np.concatenate(out, axis=1) if out else np.zeros((4, 0))
    found = found[:, np.lexsort(found[::-1])]
    best = np.ones(found.shape[1], dtype=bool)
    best[1:] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    row, item, score, start = found[:, best]
    return row.astype(np.int64), item.astype(np.int64), -score / 1e6, start.astype(np.int64)


def contaminated(documents: DataFrame, benchmark: DataFrame, gram: int = 3, least: float = 0.5) -> DataFrame:
    """doc_id, item_id, score and first_word for each document that holds a copy of a test item.

    documents: doc_id and text; benchmark: item_id and text; other columns are ignored. score is the
    best alignment score over the item's number of words, 1 for an exact copy; first_word says where
    the aligned passage begins. A copy scores at least least; of items under 15 words it must be more
    complete, and of items up to 8 words it must have every word. Words are compared without case and
    punctuation. Items with fewer words than a seed, and NULL texts, match nothing. A repeated row is
    reported again.
    """
    documents = documents.select("doc_id", "text")
    benchmark = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    schema = "doc_id bigint, item_id bigint, score double, first_word bigint"

    def one(k: int) -> DataFrame:
        part = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k)
        items = _rare(documents, _items(part.orderBy("item_id", "text").collect(), gram), gram)
        shared = documents.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts in text_slices(batches, "text"):
                row, item, score, start = _matches(texts, shared.value, gram, least)
                ids = texts.batch.column("doc_id").take(pa.array(row))
                columns = [ids, pa.array(shared.value.ids[item].astype(np.int64)), pa.array(score), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "score", "first_word"])

        return documents.mapInArrow(run, schema)

    return reduce(DataFrame.union, [one(k) for k in range(passes)])


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, exactly or edited."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    found = contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(staged(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(*docs.columns)
