"""Removal of byte strings that occur more than once in the corpus.

Every byte inside a string of a fixed length that also starts somewhere else, in the same text or
in another one, is removed. Stretches of text that may repeat are gathered by their minimiser (see
retailkit.llm.windows). Each gathered block gets a run-length index: the Burrows-Wheeler transform
of the block, compressed to its runs, with the suffix positions sampled at the run ends. The match
length of every position follows from those samples in one pass over the text, and positions with a
match of the full length start a repeated string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.hashing import BYTE_VALUES, Texts, text_slices
from retailkit.llm.staging import staged
from retailkit.llm.windows import NO_ID, PLACE, Tokens, covered, keyed, listed, repeated_windows, repeats, with_places

#: A minimiser with more different stretches than this is compared window by window instead.
MOST_RIVALS = 5000

#: Bytes that one run-length index covers, give or take the stretches of one minimiser.
INDEX_BYTES = 1_000_000


def _bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return BYTE_VALUES[texts.data], texts.offsets


#: Symbols that fit into one sort key, at nine bits each.
PACKED = 7


def _suffix_ranks(text: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 7, 14, 28, ... symbols, until every suffix has its own."""
    keys = np.zeros(len(text), dtype=np.uint64)
    for k in range(PACKED):
        # One more than the symbol, as 0 stands for the end of the text.
        keys[: max(0, len(text) - k)] |= (text[k:] + 1).astype(np.uint64) << np.uint64(9 * (PACKED - 1 - k))
    ranks = [np.unique(keys, return_inverse=True)[1].astype(np.uint32)]
    while ranks[-1].max() < len(text) - 1:
        step = PACKED << (len(ranks) - 1)
        keys = ranks[-1].astype(np.uint64) << np.uint64(32)
        keys[:-step] |= ranks[-1][step:].astype(np.uint64) + np.uint64(1)
        ranks.append(np.unique(keys, return_inverse=True)[1].astype(np.uint32))
    return ranks


def long_matches(text: np.ndarray, length: int) -> np.ndarray:
    """True for each position whose next `length` symbols also start at another position.

    text: integers below 511; strings are kept apart by a 0 after each of them, and a window that
    reaches over a 0 says nothing. The match with the suffix before is computed at the heads of the
    runs of the transform alone. Any other position continues the match of the position to its
    left, which is one symbol longer.
    """
    n = len(text)
    ranks = _suffix_ranks(text)
    order = np.empty(n, dtype=np.int64)
    order[ranks[-1].astype(np.int64)] = np.arange(n)
    transform = text[order - 1]
    head = np.ones(n, dtype=bool)
    head[1:] = transform[1:] != transform[:-1]
    start = int(ranks[-1][0])
    head[start : start + 2] = True  # nothing stands before the first position
    sampled = np.flatnonzero(head)
    sampled = sampled[sampled > 0]
    a, b = order[sampled], order[sampled - 1]
    match = np.zeros(len(sampled), dtype=np.int64)
    steps = [(r, PACKED << k) for k, r in enumerate(ranks)][::-1] + [(text, 1)] * (PACKED - 1)
    for values, width in steps:
        inside = np.maximum(a, b) + match + width <= n
        i, j = np.where(inside, a + match, 0), np.where(inside, b + match, 0)
        match += (inside & (values[i] == values[j])) * width
    before = np.full(n, -1, dtype=np.int64)  # match with the suffix before, at the sampled positions
    before[a] = match
    before[order[0]] = 0
    known = before >= 0
    latest = np.maximum.accumulate(np.where(known, np.arange(n), 0))
    before = before[latest] - (np.arange(n) - latest)
    far = before[order] >= length  # in suffix order: the match is shared with the suffix before
    out = np.zeros(n, dtype=bool)
    out[order[far]] = True
    out[order[np.flatnonzero(far) - 1]] = True
    return out


def _indexed(documents: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Among the given stretches, the windows that also start elsewhere in them, as places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            row, place = listed(texts)
            start = texts.offsets[row] + place["start"]
            strings = [texts.data[a:b].tobytes() for a, b in zip(start, start + place["windows"] - 1 + length, strict=True)]
            ids, versions = (texts.batch.column(c).take(pa.array(row)) for c in ("doc_id", "version"))
            columns = [pa.array(place["minimiser"]), ids, versions, pa.array(place["start"]), pa.array(place["windows"]), pa.array(strings, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "doc_id", "version", "start", "windows", "string"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0

        def found() -> pa.RecordBatch:
            table = pa.Table.from_batches(group).combine_chunks()
            strings = table.column("string").to_pylist()
            text = np.frombuffer(b"\0".join(strings) + b"\0", dtype=np.uint8).astype(np.int64) + 1
            ends = np.cumsum([len(s) + 1 for s in strings])
            text[ends - 1] = 0
            first = ends - np.array([len(s) + 1 for s in strings])
            windows = table.column("windows").to_numpy()
            each = np.repeat(np.arange(len(strings)), windows)
            within = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
            hit = long_matches(text, length)[first[each] + within]
            each, within = each[hit], within[hit]
            new = np.ones(len(each), dtype=bool)
            new[1:] = (each[1:] != each[:-1]) | (within[1:] != within[:-1] + 1)
            at = np.flatnonzero(new)
            rows = pa.array(each[at])
            start = table.column("start").to_numpy()[each[at]] + within[at]
            columns = [*(table.column(c).take(rows).combine_chunks() for c in ("doc_id", "version")), pa.array(start.astype(np.int32)), pa.array(np.diff(np.append(at, len(each))).astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "start", "windows"])

        for batch in batches:  # sorted by minimiser; a block ends where the minimiser changes
            keys = batch.column("minimiser").to_numpy()
            bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys)) if len(keys) else [0]
            sizes = np.append(0, np.cumsum(batch.column("windows").to_numpy() + length))
            done = 0
            for a in bounds[:-1]:
                continues = a == 0 and group and group[-1].column("minimiser")[-1].as_py() == keys[0]
                if not continues and size + sizes[a] - sizes[done] >= INDEX_BYTES:
                    group.append(batch.slice(done, a - done))
                    yield found()
                    group, size, done = [], 0, a
            group.append(batch.slice(done))
            size += sizes[-1] - sizes[done]
        if sum(len(b) for b in group):
            yield found()

    strings = with_places(documents, places, ["minimiser", "start", "windows"]).mapInArrow(cut, f"minimiser bigint, {PLACE}, string binary")
    return strings.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(index, PLACE)


def remove_repeated_strings(documents: DataFrame, length: int = 200, gram: int = 32) -> DataFrame:
    """Per document: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (removed runs).

    documents: doc_id and text; other columns are ignored. Texts are compared as UTF-8 bytes, so
    kept may end or begin inside a character. Strings are judged on the input and never reach over
    the end of a text. A NULL text counts as empty. Repeated rows repeat each other's strings.
    """
    tokens = Tokens(_bytes, length, gram)
    texts = keyed(documents)
    found = repeats(texts, tokens, earlier_only=False)
    few = F.col("rivals") <= MOST_RIVALS
    places = found.settled.union(_indexed(texts, found.open.filter(few), length))
    many = found.open.filter(~few)
    if not many.isEmpty():  # without any, the texts would be shuffled for nothing
        places = places.union(repeated_windows(texts, many, tokens, earlier_only=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            out = covered(part, part.offsets, length)
            opens = out.copy()
            opens[1:] &= ~out[:-1]
            edges = part.offsets[:-1][np.diff(part.offsets) > 0]
            opens[edges] = out[edges]

            def per_text(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(flags))[part.offsets])

            ends = np.append(0, np.cumsum(~out))[part.offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(part.data[~out])])
            columns = [part.batch.column("doc_id"), kept, *(pa.array(x) for x in (np.diff(part.offsets), per_text(out), per_text(opens)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    held = with_places(texts, staged(places, "places"), ["start", "windows"], "left")
    cut = held.mapInArrow(run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def substring_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the remaining bytes)."""
    cleaned = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
