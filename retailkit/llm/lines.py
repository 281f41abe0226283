"""Removal of lines that an earlier document already has, kept up to date as documents come and go.

The index of a growing corpus has two parts. Exact reference counts say for each line (known by a
128-bit hash) how many documents have it and which is the first; they are stored as tables. Cuckoo
filters, one per shard of the hashes, say which lines were seen before. Lines of new documents ask
the filters first: most are new, and only those that may be known are looked up in the tables.
Because the filters can also forget, documents can be deleted again; what they had shared with only
one other document is then no longer a repeated line.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.cuckoo import CuckooFilter
from retailkit.llm.hashing import BYTE_VALUES, SequenceHash, Texts, mix, signed, text_slices
from retailkit.llm.lookup import look_up
from retailkit.llm.staging import staged
from retailkit.sources import storage

#: Lines with fewer characters, white space at the ends not counted, are never removed.
LEAST_CHARS = 10

KEY = ["high", "low"]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_VALUES = BYTE_VALUES[_LOWER], mix(BYTE_VALUES)[_LOWER]


class Lines(NamedTuple):
    """Lines of a slice of texts in order: row, byte span, and hashes and characters of the trimmed line."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    high: np.ndarray
    low: np.ndarray
    chars: np.ndarray


def split_lines(texts: Texts) -> Lines:
    """Every line of the texts; an empty text is one empty line. ASCII letters are hashed in lower case."""
    data, offsets = texts.data, texts.offsets
    rows, breaks = len(offsets) - 1, np.flatnonzero(data == 10)
    row_of = np.searchsorted(offsets, breaks, side="right") - 1
    last = np.searchsorted(breaks, offsets[1:]) + np.arange(rows)  # the last line of each row
    end = np.empty(len(breaks) + rows, dtype=np.int64)
    end[np.arange(len(breaks)) + row_of] = breaks
    end[last] = offsets[1:]
    start = np.empty_like(end)
    start[1:] = end[:-1] + 1
    start[np.append(0, last[:-1] + 1)[:rows]] = offsets[:-1]
    solid = np.flatnonzero(~_SPACE[data])
    first, after = np.searchsorted(solid, start), np.searchsorted(solid, end)
    full = first < after
    a, b = start.copy(), start.copy()
    a[full], b[full] = solid[first[full]], solid[after[full] - 1] + 1
    high, low = (SequenceHash(values[data]).spans(a, b) for values in _VALUES)
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    row = np.repeat(np.arange(rows), np.diff(np.append(-1, last)))
    return Lines(row, start, end, high, low, characters[b] - characters[a])


def line_references(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """high, low (hash of a line) and doc_id, once for each document and different line that may be removed.

    documents: doc_id and text. Rows without an id are left out, and rows that repeat one count as one document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            lines = split_lines(texts)
            long = np.flatnonzero(lines.chars >= least_chars)
            ids = texts.batch.column("doc_id").take(pa.array(lines.row[long]))
            yield pa.RecordBatch.from_arrays([signed(lines.high[long]), signed(lines.low[long]), ids], [*KEY, "doc_id"])

    found = documents.filter("doc_id is not null").select("doc_id", "text").mapInArrow(run, "high bigint, low bigint, doc_id bigint")
    return found.distinct()


STATE = "step int, shards int, documents array<string>, counts array<string>, shared array<string>, filters string"
COUNTS = "high bigint, low bigint, step int, n bigint, first bigint"
FILTERS = "shard int, tables array<binary>"


class LineIndex:
    """The lines of a corpus, stored under a folder; see the module's description.

    An object made anew for the same folder goes on with what is stored. Every change writes new
    tables and then one row that names them, so that an interrupted change leaves the index as it was.

    shards: how many filters there are, fixed when the index is begun. One task keeps one filter in
    memory, so choose about one shard per quarter of a million expected lines.
    """

    def __init__(self, spark: SparkSession, folder: str, shards: int = 64):
        self.spark, self.folder = spark, folder
        if storage.latest_version(spark, folder) is None:
            self._commit(0, shards, [], [], [], None)

    def _state(self) -> dict:
        return storage.read_latest(self.spark, self.folder).first().asDict()

    def _commit(self, *state) -> None:
        storage.replace_table(self.spark.createDataFrame([state], STATE), self.folder)

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str) -> str:
        path = storage.new_run_folder(self.spark, name)
        storage.write_new_table(df, path)
        return path

    def _filters(self, state: dict) -> DataFrame:
        return self._read([state["filters"]] if state["filters"] else [], FILTERS)

    def _changed_filters(self, state: dict, keys: DataFrame, add: bool) -> str:
        """Write the filters with the keys added or removed."""

        def run(new: pa.Table, old: pa.Table) -> pa.Table:
            kept = CuckooFilter(old.column("tables")[0].as_py() if old.num_rows else None)
            high = new.column("high").to_numpy().view(np.uint64)
            kept.add(high) if add else kept.remove(high)
            shard = (new if new.num_rows else old).column("shard")[0].as_py()
            return pa.table({"shard": pa.array([shard], pa.int32()), "tables": pa.array([kept.tobytes()], pa.list_(pa.binary()))})

        keyed = keys.select(_shard(state), "high")
        both = keyed.groupBy("shard").cogroup(self._filters(state).groupBy("shard"))
        return self._write(both.applyInArrow(run, FILTERS), "line-filters")

    def insert(self, references: DataFrame) -> None:
        """Take in documents, given by their line_references(). Documents that the index has are skipped."""
        state = self._state()
        step = state["step"] + 1
        held = self._read(state["documents"], "high bigint, low bigint, doc_id bigint")
        if state["documents"]:
            ids = references.select("doc_id").distinct()
            references = references.join(held.select("doc_id").join(ids, "doc_id", "left_semi").distinct(), "doc_id", "left_anti")
        documents = self._write(references.select(*KEY, "doc_id"), "line-references")
        arrived = self.spark.read.parquet(documents).groupBy(*KEY).agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))

        def run(new: pa.Table, old: pa.Table) -> pa.Table:
            known = CuckooFilter(old.column("tables")[0].as_py() if old.num_rows else None)
            return new.drop_columns("shard").append_column("maybe", pa.array(known.contains(new.column("high").to_numpy().view(np.uint64))))

        asked = arrived.select(_shard(state), *KEY, F.lit(step).alias("step"), "n", "first")
        both = asked.groupBy("shard").cogroup(self._filters(state).groupBy("shard"))
        asked = staged(both.applyInArrow(run, f"{COUNTS}, maybe boolean"), "asked-lines")
        maybe = asked.filter("maybe").drop("maybe")
        earlier = staged(self._read(state["counts"], COUNTS).join(maybe.select(*KEY), KEY, "left_semi"), "known-lines")
        known = earlier.select(*KEY).distinct()
        new = staged(asked.filter("not maybe").drop("maybe").union(maybe.join(known, KEY, "left_anti").select(*COUNTS_COLUMNS)), "new-lines")
        repeated = maybe.join(known, KEY, "left_semi").select(*COUNTS_COLUMNS)
        shared = repeated.union(earlier.select(*COUNTS_COLUMNS)).union(new.filter("n > 1"))
        self._commit(
            step, state["shards"], [*state["documents"], documents], [*state["counts"], self._write(new, "line-counts")],
            [*state["shared"], self._write(shared, "shared-lines")], self._changed_filters(state, new, add=True))

    def delete(self, doc_ids: DataFrame) -> None:
        """Forget the documents of a table with the column doc_id. Ids that the index lacks change nothing.

        Counts of their lines are taken anew from the documents left. The count tables are rewritten
        once per call, so delete many documents at a time.
        """
        state = self._state()
        step = state["step"] + 1
        held = self._read(state["documents"], "high bigint, low bigint, doc_id bigint")
        gone = doc_ids.select("doc_id").distinct()
        touched = staged(held.join(gone, "doc_id", "left_semi").select(*KEY).distinct(), "touched-lines")
        documents = self._write(held.join(gone, "doc_id", "left_anti").select(*KEY, "doc_id"), "line-references")
        left = self.spark.read.parquet(documents).join(touched, KEY, "left_semi")
        anew = staged(left.groupBy(*KEY).agg(F.lit(step).alias("step"), F.count("*").alias("n"), F.min("doc_id").alias("first")), "recounted-lines")

        def rewritten(paths: list[str], changed: DataFrame) -> DataFrame:
            return self._read(paths, COUNTS).join(touched, KEY, "left_anti").select(*COUNTS_COLUMNS).union(changed)

        self._commit(
            step, state["shards"], [documents], [self._write(rewritten(state["counts"], anew), "line-counts")],
            [self._write(rewritten(state["shared"], anew.filter("n > 1")), "shared-lines")],
            self._changed_filters(state, touched.join(anew, KEY, "left_anti"), add=False))

    def references(self) -> DataFrame:
        """high, low and doc_id of all lines of the documents in the index."""
        return self._read(self._state()["documents"], "high bigint, low bigint, doc_id bigint")

    def shared_lines(self) -> DataFrame:
        """Lines of at least two documents: high, low, n (documents) and first (the smallest doc_id)."""
        parts = self._read(self._state()["shared"], COUNTS).distinct()
        return parts.groupBy(*KEY).agg(F.sum("n").alias("n"), F.min("first").alias("first")).filter("n > 1")


COUNTS_COLUMNS = [*KEY, "step", "n", "first"]


def _shard(state: dict):
    return F.pmod(F.xxhash64("high"), F.lit(state["shards"])).cast("int").alias("shard")


def drop_repeated_lines(documents: DataFrame, index: LineIndex) -> DataFrame:
    """Per document: doc_id, kept (the text without lines that an earlier document has), n_lines and n_dropped.

    documents: doc_id and text of documents in the index; other columns are ignored. Lines end at
    \\n. They are compared without white space at the ends and without regard to the case of A-Z;
    lines under ten characters always stay. A NULL text counts as empty. A row without an id keeps
    all its lines. Rows that repeat an id are one document and do not remove each other's lines.
    """
    references, shared = index.references(), staged(index.shared_lines(), "shared-lines")
    found = look_up(references, shared, KEY, "n", references.count()).filter("doc_id > first")
    lists = found.groupBy("doc_id").agg(F.collect_list("high").alias("repeated"))
    texts = documents.select("doc_id", "text")
    held = texts.filter("doc_id is not null").join(lists, "doc_id", "left").unionByName(
        texts.filter("doc_id is null"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lines = split_lines(part)
            lists = part.batch.column("repeated")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            repeated = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            # A line goes if the list of its own document has it.
            salt = mix(np.arange(part.batch.num_rows, dtype=np.uint64))
            out = np.isin(lines.high ^ salt[lines.row], repeated ^ salt[owner]) & (lines.chars >= LEAST_CHARS)
            n, gone = (np.bincount(lines.row[x], minlength=part.batch.num_rows) for x in (slice(None), out))
            kept = _without(part, lines, out)
            yield pa.RecordBatch.from_arrays([part.batch.column("doc_id"), kept, pa.array(n), pa.array(gone)], ["doc_id", "kept", "n_lines", "n_dropped"])

    return held.mapInArrow(run, "doc_id bigint, kept string, n_lines bigint, n_dropped bigint")


def _without(part: Texts, lines: Lines, out: np.ndarray) -> pa.Array:
    """The texts without some of their lines; the others stay joined by \\n."""
    keep = np.ones(len(part.data) + 1, dtype=bool)
    row_end = part.offsets[1:][lines.row]
    change = np.zeros(len(part.data) + 2, dtype=np.int32)
    np.add.at(change, lines.start[out], 1)
    np.add.at(change, np.minimum(lines.end[out] + 1, row_end[out]), -1)  # with the \n that ends it
    keep = np.cumsum(change[:-1]) == 0
    # Where the last lines of a text go, so does the \n before them.
    stays = np.flatnonzero(~out)
    final = stays[np.append(lines.row[stays][1:] != lines.row[stays][:-1], True)] if len(stays) else stays
    cut = final[lines.end[final] < row_end[final]]
    keep[lines.end[cut]] = False
    ends = np.append(0, np.cumsum(keep[:-1]))[part.offsets]
    texts = pa.LargeStringArray.from_buffers(len(part.offsets) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(part.data[keep[:-1]]))
    return texts.cast(pa.string())


def line_digests(spark: SparkSession, folder: str, arrivals: int = 3) -> DataFrame:
    """Per document: doc_id, n_lines, n_dropped and kept_sha256, after removal of repeated lines.

    The documents enter a new index in several arrivals, as those of a growing corpus do, so that
    an insertion handles one part of the lines at a time.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    references = staged(line_references(documents), "references")
    shards = max(8, references.count() // 250_000)
    index = LineIndex(spark, storage.new_run_folder(spark, "line-index"), shards)
    for part in range(arrivals):
        index.insert(references.filter(F.pmod(F.xxhash64("doc_id"), F.lit(arrivals)) == part))
    kept = drop_repeated_lines(documents, index)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
