"""Removal of word passages that an earlier document already has.

Windows of a fixed number of words are compared over the whole corpus by super-k-mers (see
retailkit.llm.windows). Those that repeat as a whole are settled at once. Where different ones
share a minimiser, each travels as one packed string to the bucket of its minimiser, and sorting
the bucket counts every window exactly. Every word inside a window that also starts in a document
with a smaller id is removed; the first document keeps the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.hashing import PLAIN_WORDS, Texts, split_words, text_slices
from retailkit.llm.staging import staged
from retailkit.llm.windows import NO_ID, PLACE, Tokens, covered, keyed, listed, repeated_windows, repeats, with_places

#: A minimiser with more different super-k-mers than this has its windows spread over all tasks instead.
MOST_RIVALS = 1000


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, PLAIN_WORDS)
    return words.hash, words.bounds


def window_ranks(values: np.ndarray, length: int) -> np.ndarray:
    """A number per window of a fixed length, equal for equal windows only.

    values: integers below 2**32. Windows are sorted by halves that were sorted before.
    """
    width = 1
    while width < length and len(values):
        step = min(width, length - width)
        pairs = values[: max(0, len(values) - step)].astype(np.uint64) << np.uint64(32) | values[step:].astype(np.uint64)
        values = np.unique(pairs, return_inverse=True)[1]
        width += step
    return values


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by minimiser, in tables that never part a minimiser."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("minimiser").to_numpy()
        if held and held[-1].column("minimiser")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        last = int(np.searchsorted(keys, keys[-1]))  # where the last minimiser begins
        if last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _sorted_windows(documents: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Among the windows of the given super-k-mers, those that a document with a smaller id has, as places."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            words = split_words(texts, PLAIN_WORDS)
            row, place = listed(texts)
            first = words.bounds[row] + place["start"]
            spans = zip(words.start[first], words.end[first + place["windows"] + window - 2], strict=True)
            strings = pa.array([texts.data[a:b].tobytes() for a, b in spans], pa.binary()).cast(pa.string())
            ids, versions = (texts.batch.column(c).take(pa.array(row)) for c in ("doc_id", "version"))
            columns = [pa.array(place["minimiser"]), ids, versions, pa.array(place["start"]), pa.array(place["windows"]), strings]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "doc_id", "version", "start", "windows", "words"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _buckets(batches):
            words = pc.ascii_split_whitespace(bucket.column("words").combine_chunks())
            ranks = window_ranks(words.flatten().dictionary_encode().indices.to_numpy(), window)
            windows, ids, start = (bucket.column(c).to_numpy() for c in ("windows", "doc_id", "start"))
            row = np.repeat(np.arange(len(windows)), windows)
            within = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            rank = ranks[words.offsets.to_numpy()[row] + within]
            first = np.full(len(ranks), np.iinfo(np.int64).max)
            np.minimum.at(first, rank, ids[row])
            later = ids[row] > first[rank]
            row, within = row[later], within[later]
            # Consecutive windows of one super-k-mer make one place.
            new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 1))
            counts = np.diff(np.append(new, len(row)))
            at = row[new]
            columns = [ids[at], bucket.column("version").to_numpy()[at], (start[at] + within[new]).astype(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "version", "start", "windows"])

    strings = with_places(documents, places, ["minimiser", "start", "windows"]).mapInArrow(pack, f"minimiser bigint, {PLACE}, words string")
    return strings.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(count, PLACE)


def remove_earlier_passages(documents: DataFrame, window: int = 50, gram: int = 16) -> DataFrame:
    """Per document: doc_id, version (hash of its text), kept (the text without the removed words), n_words and n_removed.

    documents: doc_id and text; other columns are ignored. Words are runs of characters other than
    ASCII white space. Windows are judged on the input, not on what is left. kept has the white
    space of the input between the words that stay. A NULL text counts as empty, and texts shorter
    than a window never change. A row without an id keeps its text and is not compared; rows that
    repeat an id do not remove each other's words.
    """
    tokens = Tokens(_words, window, gram)
    texts = keyed(documents)
    found = repeats(texts, tokens, earlier_only=True)
    few = F.col("rivals") <= MOST_RIVALS
    places = found.settled.union(_sorted_windows(texts, found.open.filter(few), window)).union(
        repeated_windows(texts, found.open.filter(~few), tokens, earlier_only=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words = split_words(part, PLAIN_WORDS)
            out = covered(part, words.bounds, window)
            # A removed word goes with the white space up to the next word of its text.
            after = np.append(words.start[1:], 0)
            last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
            after[last] = part.offsets[1:][words.row[last]]
            change = np.zeros(len(part.data) + 1, dtype=np.int8)
            np.add.at(change, words.start[out], 1)
            np.add.at(change, after[out], -1)
            keep = np.cumsum(change[:-1], dtype=np.int8) == 0
            ends = np.append(0, np.cumsum(keep))[part.offsets]
            kept = pa.LargeStringArray.from_buffers(len(part.offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part.data[keep]))
            counts = np.diff(words.bounds)
            gone = np.diff(np.append(0, np.cumsum(out))[words.bounds])
            columns = [*(part.batch.column(c) for c in ("doc_id", "version")), kept.cast(pa.string()), pa.array(counts), pa.array(gone)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "kept", "n_words", "n_removed"])

    held = with_places(texts, staged(places, "places"), ["start", "windows"], "left")
    cut = held.mapInArrow(run, "doc_id bigint, version bigint, kept string, n_words bigint, n_removed bigint")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256 (of the kept words joined by one space)."""
    cleaned = remove_earlier_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    words = F.trim(F.regexp_replace("kept", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def cut_earlier_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of earlier ones; a document of which nothing is left goes."""
    changed = remove_earlier_passages(docs).filter("n_removed > 0").dropDuplicates(["doc_id", "version"])
    # The text tells rows apart that repeat an id.
    same = F.expr("d.doc_id = c.doc_id and xxhash64(d.text) = c.version")
    joined = docs.alias("d").join(changed.alias("c"), same, "left").filter("c.doc_id is null or c.n_words > c.n_removed")
    changes = {"text": "coalesce(c.kept, d.text)", "n_chars": "if(c.doc_id is null, d.n_chars, length(c.kept))"}
    return joined.select(*[F.expr(changes.get(c, f"d.`{c}`")).alias(c) for c in docs.columns])
