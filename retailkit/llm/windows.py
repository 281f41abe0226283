"""Where do windows of a fixed length occur again, over all texts of a corpus?

Shared by the two deduplications of repeated passages. A window is a number of consecutive tokens
of one text: words or bytes. Every window has a minimiser, the smallest hash among the shorter
n-grams inside it; equal windows have equal minimisers. Consecutive windows that share one form a
super-k-mer, which travels as a whole: as its minimiser, a hash of its tokens and its place. Equal
super-k-mers settle all their windows at once. Only where one minimiser occurs in different
super-k-mers are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.hashing import SequenceHash, Texts, signed, text_slices, within_rows
from retailkit.llm.staging import staged


class Tokens(NamedTuple):
    """What windows are made of: values(texts) gives a hash per token and the bounds of each text."""

    values: Callable[[Texts], tuple[np.ndarray, np.ndarray]]
    window: int
    gram: int


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each span of a width, by doubling."""
    span = 1
    out = x
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:-rest], out[rest:]) if rest else out


def super_kmers(texts: Texts, tokens: Tokens) -> tuple[np.ndarray, ...]:
    """Row, first window (counted from the row's start), number of windows, minimiser and hash of each super-k-mer."""
    values, bounds = tokens.values(texts)
    seq = SequenceHash(values)
    row, at = within_rows(bounds, tokens.window)
    if not len(at):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none.view(np.uint64), none.view(np.uint64)
    grams = seq.windows(tokens.gram)
    # The leftmost smallest n-gram: high bits compare the hashes, low bits the positions.
    ranked = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least = _sliding_minimum(ranked, tokens.window - tokens.gram + 1)[at] & np.uint64(0xFFFFFFFF)
    new = np.ones(len(at), dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    place = start - bounds[row[first]]
    return row[first], place, count, grams[least[first].astype(np.int64)], seq.spans(start, start + count - 1 + tokens.window)


#: Columns that say where a super-k-mer or a run of windows stands.
PLACE = "doc_id bigint, version bigint, start int, windows int"

#: Stands for a missing document id, so that such rows can be joined.
NO_ID = -(2**63)


def keyed(documents: DataFrame) -> DataFrame:
    """doc_id (NO_ID for NULL), version (a hash of the text, which tells rows apart that repeat an id) and text."""
    return documents.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text")
    )


def _places(documents: DataFrame, tokens: Tokens) -> DataFrame:
    """Every super-k-mer of the documents: minimiser, content and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            row, start, count, minimiser, content = super_kmers(texts, tokens)
            ids, versions = (texts.batch.column(c).take(pa.array(row)) for c in ("doc_id", "version"))
            columns = [signed(minimiser), signed(content), ids, versions, pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "content", "doc_id", "version", "start", "windows"])

    return documents.mapInArrow(run, f"minimiser bigint, content bigint, {PLACE}")


class Repeats(NamedTuple):
    """settled: places whose windows all occur again. open: for each super-k-mer whose minimiser also
    occurs in a different one, its place (or places, see repeats) and the number of different ones (rivals)."""

    settled: DataFrame
    open: DataFrame


def repeats(documents: DataFrame, tokens: Tokens, earlier_only: bool) -> Repeats:
    """Compare whole super-k-mers over all documents (see keyed()).

    earlier_only: a window counts as repeated only if a document with a smaller id has it.
    """
    places = staged(_places(documents.filter(F.col("doc_id") != NO_ID) if earlier_only else documents, tokens), "super-k-mers")
    first = F.min(F.struct("doc_id", "version", "start", "windows")).alias("first")
    contents = staged(places.groupBy("minimiser", "content").agg(first, F.count("*").alias("times")), "contents")
    again = staged(contents.filter("times > 1").select("minimiser", "content", F.col("first.doc_id").alias("first_id")), "again")
    settled = places.join(again, ["minimiser", "content"])
    rivals = staged(contents.groupBy("minimiser").agg(F.count("*").alias("rivals")).filter("rivals > 1"), "rivals")
    unsettled = contents.select("minimiser", "times", "first.*")
    if earlier_only:  # every place in the first document is open, also when it has the super-k-mer several times
        settled = staged(settled, "settled")
        within = settled.filter("doc_id = first_id").select("minimiser", F.lit(2).alias("times"), "doc_id", "version", "start", "windows")
        unsettled = unsettled.filter("times = 1").union(within)
        settled = settled.filter("doc_id > first_id")
    return Repeats(settled.select("doc_id", "version", "start", "windows"), staged(unsettled.join(rivals, "minimiser"), "open"))


def with_places(documents: DataFrame, places: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """The keyed documents with their places as one array column."""
    held = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return documents.join(held, ["doc_id", "version"], how)


def listed(texts: Texts) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Row and fields of every entry of the places column of a slice."""
    lists = texts.batch.column("places")
    row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    entries = lists.flatten()
    return row, {f.name: entries.field(f.name).to_numpy(zero_copy_only=False) for f in entries.type}


def repeated_windows(documents: DataFrame, places: DataFrame, tokens: Tokens, earlier_only: bool) -> DataFrame:
    """Among the windows of the given super-k-mers, those that occur again; one place per window.

    Each window travels as a hash, so that even a minimiser with very many super-k-mers is spread
    over all tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            values, bounds = tokens.values(texts)
            row, place = listed(texts)
            each = np.repeat(np.arange(len(row)), place["windows"])
            within = np.arange(len(each)) - np.repeat(np.cumsum(place["windows"]) - place["windows"], place["windows"])
            start = place["start"][each] + within
            hashes = SequenceHash(values).windows(tokens.window)[bounds[row[each]] + start]
            ids, versions = (texts.batch.column(c).take(pa.array(row[each])) for c in ("doc_id", "version"))
            columns = [pa.array(place["minimiser"][each]), signed(hashes), ids, versions, pa.array(start.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "window", "doc_id", "version", "start"])

    held = with_places(documents, places, ["minimiser", "start", "windows"])
    single = staged(held.mapInArrow(run, "minimiser bigint, window bigint, doc_id bigint, version bigint, start int"), "windows")
    seen = single.groupBy("minimiser", "window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("times"))
    again = staged(seen.filter("first < last" if earlier_only else "times > 1").select("minimiser", "window", "first"), "repeated-windows")
    found = single.join(again, ["minimiser", "window"])
    if earlier_only:
        found = found.filter("doc_id > first")
    return found.select("doc_id", "version", "start", F.lit(1).alias("windows"))


def covered(texts: Texts, bounds: np.ndarray, window: int) -> np.ndarray:
    """True for each token of a slice that lies in a window of its places column."""
    row, place = listed(texts)
    change = np.zeros(bounds[-1] + 1, dtype=np.int64)
    if len(row):
        start = bounds[row] + place["start"]
        np.add.at(change, start, 1)
        np.add.at(change, start + place["windows"] - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0
