"""Near-duplicate join: documents whose sets of word n-grams have a high Jaccard similarity.

The candidate search follows a chosen path. In every run each set picks one of its n-grams by a
random order; sets that picked the same one meet in a bucket. Buckets that are still large are
split again, each by an order of its own, down to a fixed depth. Similar sets mostly pick the same
n-grams and stay together; other sets part. All pairs of a final bucket are then compared exactly.
The number of runs follows from the recall wanted for a pair right at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm.hashing import FOLDED_WORDS, SequenceHash, Texts, mix, signed, split_words, text_slices
from retailkit.llm.staging import components, staged

#: Splits of a large bucket within one run.
DEPTH = 3

#: A bucket up to this size is compared at once instead of being split.
SMALL_BUCKET = 200

#: Sets on either side of one comparison task; larger buckets are compared block by block.
BLOCK = 2048


def shingles(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word n-grams of each text, their bounds per text, and a hash of all its words.

    A text with fewer words than the length has one n-gram of all its words.
    """
    words = split_words(texts, FOLDED_WORDS)
    seq, bounds = SequenceHash(words.hash), words.bounds
    counts = np.diff(bounds)
    per_row = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    first = np.cumsum(per_row) - per_row
    row = np.repeat(np.arange(len(counts)), per_row)
    start = np.arange(per_row.sum()) - first[row] + bounds[:-1][row]
    grams = seq.spans(start, np.minimum(start + length, bounds[1:][row]))
    return grams, np.append(first, per_row.sum()), seq.spans(bounds[:-1], bounds[1:])


def runs_for(threshold: float, recall: float) -> int:
    """Runs after which a pair at the threshold has met with the given probability, at full depth."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))


def _paths(documents: DataFrame, length: int, runs: int) -> DataFrame:
    """Per document with words: doc_id, same (hash of its words) and path, DEPTH codes for each run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in text_slices(batches, "text"):
            grams, bounds, same = shingles(texts, length)
            full = np.flatnonzero(np.diff(bounds))
            cut, size = bounds[full], np.diff(bounds)[full]
            path = np.zeros((len(full), runs * DEPTH), dtype=np.uint64)
            for r in range(runs if len(full) else 0):
                code = np.full(len(full), r + 1, dtype=np.uint64)
                for level in range(DEPTH):
                    seed = np.repeat(mix(code), size)
                    order = (grams ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
                    order ^= order >> np.uint64(32)
                    order *= np.uint64(0x94D049BB133111EB)
                    code = mix(code * np.uint64(31) + np.minimum.reduceat(order, cut))
                    path[:, r * DEPTH + level] = code
            ids = texts.batch.column("doc_id").take(pa.array(full))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * runs * DEPTH), signed(path.ravel()))
            yield pa.RecordBatch.from_arrays([ids, signed(same[full]), lists], ["doc_id", "same", "path"])

    return documents.mapInArrow(run, "doc_id bigint, same bigint, path array<bigint>")


def _buckets(texts: DataFrame, runs: int) -> DataFrame:
    """Per text and run: the bucket where its run ends, if any other text ends there too."""
    codes = texts.select("same", F.posexplode("path").alias("at", "code"))
    counts = staged(codes.groupBy("code").agg(F.count("*").alias("n")).filter("n > 1"), "bucket-sizes")
    size = [F.coalesce(F.max(F.when(F.col("at") % DEPTH == k, F.col("n"))), F.lit(1)) for k in range(DEPTH)]
    code = [F.max(F.when(F.col("at") % DEPTH == k, F.col("code"))) for k in range(DEPTH)]
    end = F.lit(DEPTH - 1)
    for k in reversed(range(DEPTH - 1)):
        end = F.when(F.col("size")[k] <= SMALL_BUCKET, k).otherwise(end)
    return (
        codes.join(counts, "code")
        .groupBy("same", F.expr(f"int(at / {DEPTH})").alias("run"))
        .agg(F.array(*size).alias("size"), F.array(*code).alias("codes"))
        .withColumn("end", end)
        .select("same", "run", F.col("codes")[F.col("end")].alias("bucket"), F.col("size")[F.col("end")].alias("n"))
        .filter("n > 1")
    )


def _compare(own: list[tuple], other: list[tuple] | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set, as the number of copies linked to it, and the smallest id connected to it here.

    own, other: (id, copies, run, ends, set); other is None when own is compared with itself.
    A pair that met in an earlier run is left out of the count, as it was counted there.
    """
    rows = own if other is None else own + other
    sets = [np.frombuffer(x[4], dtype=np.uint32) for x in rows]
    size = np.array([len(s) for s in sets])
    values, inverse, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[inverse] > 1
    columns = np.cumsum(times > 1) - 1
    at = np.repeat(np.arange(len(rows)), size)[shared]
    column = columns[inverse[shared]]
    ids = np.array([x[0] for x in rows])
    copies = np.array([x[1] for x in rows])
    ends = np.array([x[3] for x in rows], dtype=np.int64).reshape(len(rows), -1)
    run = rows[0][2]
    a = np.arange(len(own))
    b = a if other is None else np.arange(len(own), len(rows))
    common = np.zeros((len(a), len(b)), dtype=np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):  # columns in strips, for bounded memory
        here = (column >= low) & (column < low + 4096)
        strip = np.zeros((len(rows), 4096), dtype=np.float32)
        strip[at[here], column[here] - low] = 1
        common += strip[a] @ strip[b].T
    linked = common >= threshold * (size[a][:, None] + size[b][None, :] - common) - 1e-4
    if other is None:
        np.fill_diagonal(linked, False)
    for r in range(run):
        linked &= (ends[a, r][:, None] != ends[b, r][None, :]) | (ends[a, r] == 0)[:, None]
    links = np.zeros(len(rows), dtype=np.int64)
    links[a] += linked @ copies[b]
    if other is not None:
        links[b] += copies[a] @ linked
    least = np.argsort(np.argsort(ids))  # ranks, so that the smallest id is passed on
    while True:
        known = least.copy()
        least[a] = np.minimum(least[a], np.where(linked, least[b][None, :], len(rows)).min(axis=1))
        least[b] = np.minimum(least[b], np.where(linked, least[a][:, None], len(rows)).min(axis=0))
        if (least == known).all():
            return links, np.sort(ids)[least]


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """same, links and least (smallest connected set) per set and comparison; sets without links are left out.

    members: bucket, left and right (its blocks), block (the set's own), same, copies, run, ends, set.
    A set that a repeated row brings twice counts once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        key, group, out = None, [], []

        def flush() -> None:
            left, right = key[1], key[2]
            own = list({x[4]: x[4:] for x in group if x[3] == left}.values())
            other = list({x[4]: x[4:] for x in group if x[3] == right}.values()) if left != right else None
            if own and (other or other is None and len(own) > 1):
                links, least = _compare(own, other, threshold)
                ids = [x[0] for x in own + (other or [])]
                out.extend((ids[i], int(links[i]), int(least[i])) for i in np.flatnonzero(links))

        def batch() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(3)], ["same", "links", "least"])
            out.clear()
            return done

        for row in rows:
            if row[:3] != key:
                if key is not None:
                    flush()
                    if len(out) > 10_000:
                        yield batch()
                key, group = row[:3], []
            group.append(row)
        if key is not None:
            flush()
        yield batch()

    keys = ["bucket", "left", "right"]
    dealt = members.select(*keys, "block", "same", "copies", "run", "ends", "set").repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "same bigint, links bigint, least bigint")


def near_duplicates(documents: DataFrame, length: int = 5, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per document: doc_id, class_id (smallest id of its group) and n_links (documents at the threshold or above).

    documents: doc_id and text; other columns are ignored. Words are compared without case and
    punctuation. Groups are connected: two members may be similar only through others. A document
    without words, or without an id, is a group of its own without links. Repeated rows count once.
    If an id stands for several texts, each is compared by itself, and the document has the smallest
    class and the highest number of links among them.
    """
    documents = documents.select("doc_id", "text")
    runs = runs_for(threshold, recall)
    signatures = staged(_paths(documents.filter("doc_id is not null"), length, runs), "signatures")
    same = staged(signatures.groupBy("same").agg(F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")), "same-words")
    firsts = same.select("same", F.col("first").alias("doc_id"), "copies")
    texts = signatures.join(firsts, ["same", "doc_id"]).dropDuplicates(["same"])
    ended = staged(_buckets(texts.select("same", "path"), runs), "buckets")

    ends = ended.groupBy("same").agg(F.map_from_entries(F.collect_set(F.struct("run", "bucket"))).alias("ends"))
    ends = ends.select("same", F.array(*[F.coalesce(F.col("ends")[r], F.lit(0)) for r in range(runs)]).alias("ends"))
    met = staged(ended.join(ends, "same"), "met")
    # A bucket whose members all met in one earlier run has nothing new.
    earlier = F.lit(False)
    for r in range(runs):
        earlier |= (F.lit(r) < F.min("run")) & (F.min(F.col("ends")[r]) != 0) & (F.min(F.col("ends")[r]) == F.max(F.col("ends")[r]))
    fresh = staged(met.groupBy("bucket").agg(earlier.alias("old")).filter("not old").select("bucket"), "fresh-buckets")

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = (
        met.join(fresh, "bucket")
        .withColumn("blocks", blocks)
        .withColumn("block", F.expr("int(pmod(xxhash64(same), blocks))"))
        .groupBy("same")
        .agg(F.first("ends").alias("ends"), F.collect_set(F.struct("bucket", "run", "blocks", "block")).alias("places"))
        .join(firsts, "same")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            grams, bounds, same = shingles(part, length)
            # Other texts of the same document are compared in rows of their own.
            meant = np.flatnonzero(same.view(np.int64) == part.batch.column("same").to_numpy())
            packed = [np.unique(grams[bounds[k] : bounds[k + 1]].astype(np.uint32)).tobytes() for k in meant]
            rest = part.batch.select(["same", "copies", "ends", "places"]).take(pa.array(meant))
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(packed, pa.binary())], [*rest.schema.names, "set"])

    packed = documents.join(placed, "doc_id").mapInArrow(
        sets, "same bigint, copies bigint, ends array<bigint>, places array<struct<bucket:bigint,run:int,blocks:int,block:int>>, set binary"
    )
    members = (
        packed.select("same", "copies", "ends", "set", F.explode("places").alias("p"))
        .select("same", "copies", "ends", "set", "p.*")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("left", F.least("block", "with"))
        .withColumn("right", F.greatest("block", "with"))
    )
    links = staged(_links(members, threshold), "links")
    roots = components(links.select(F.col("same").alias("u"), F.col("least").alias("v"))).withColumnRenamed("node", "same")
    named = staged(roots.join(firsts, "same"), "linked-texts")
    classes = named.join(named.groupBy("root").agg(F.min("doc_id").alias("class_id")), "root").select("same", "class_id")
    linked = links.groupBy("same").agg(F.sum("links").alias("links"))
    groups = (
        firsts.join(linked, "same", "left")
        .join(classes, "same", "left")
        .select("same", F.coalesce("class_id", "doc_id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    found = signatures.select("doc_id", "same").join(staged(groups, "groups"), "same")
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: five-word n-grams, similarity 0.8."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with its columns unchanged."""
    kept = near_duplicates(docs).filter("class_id = doc_id or doc_id is null").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
