"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained by follow-the-regularised-leader (FTRL-proximal): every weight has its own
learning rate, and an L1 penalty leaves most weights at zero. What remains is a short list of
bucket numbers and weights that is sent to every task; scoring reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retailkit.llm.hashing import FOLDED_WORDS, Texts, mix, seeded, split_words, text_slices


class Settings(NamedTuple):
    """Training parameters.

    max_rows bounds the labelled rows that the model is fitted on, so that fitting is one small
    task at any corpus size; they are the rows with the smallest hashes of their id.
    buckets bounds the number of weights; those left at zero are not sent to the tasks.
    """

    max_rows: int = 30_000
    buckets: int = 1 << 22
    epochs: int = 2
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.1


def features(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each word, each pair of neighbours and each pair with one word between."""
    words = split_words(texts, FOLDED_WORDS)
    h, row = words.hash, words.row
    parts, rows = [seeded(h, 0)], [row]
    for gap in (1, 2):
        same = row[gap:] == row[:-gap]
        parts.append(seeded(mix(h[:-gap] * np.uint64(3) + h[gap:]), gap)[same])
        rows.append(row[gap:][same])
    return np.concatenate(rows), (np.concatenate(parts) & np.uint64(buckets - 1)).astype(np.int64)


def _counts(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, bucket) pairs with a damped count, sorted by row."""
    row, bucket = features(texts, buckets)
    pair, count = np.unique(row * buckets + bucket, return_counts=True)
    return pair // buckets, pair % buckets, 1 + np.log(count)


def fit(batches: Iterator[pa.RecordBatch], settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """Buckets with non-zero weights, those weights and the intercept, from rows of text and label."""
    examples = []
    for texts in text_slices(batches, "text"):
        row, bucket, value = _counts(texts, settings.buckets)
        label = texts.batch.column("label").to_numpy(zero_copy_only=False)
        cut = np.searchsorted(row, np.arange(len(label) + 1))
        examples += [(bucket[a:b].astype(np.int32), value[a:b].astype(np.float32), y) for a, b, y in zip(cut, cut[1:], label, strict=False)]
    z = np.zeros(settings.buckets + 1)
    n = np.zeros(settings.buckets + 1)
    order = np.random.default_rng(7)

    def weights(i: np.ndarray) -> np.ndarray:
        kept = np.abs(z[i]) > settings.l1
        return np.where(kept, -(z[i] - np.sign(z[i]) * settings.l1) / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2), 0.0)

    for _ in range(settings.epochs):
        for k in order.permutation(len(examples)):
            bucket, value, y = examples[k]
            i, x = np.append(bucket, settings.buckets), np.append(value, 1.0)
            w = weights(i)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - y) * x
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / settings.alpha * w
            n[i] += g * g
    used = np.flatnonzero(np.abs(z[:-1]) > settings.l1)
    return used, weights(used), float(weights(np.array([settings.buckets]))[0])


def train(rows: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """One row with the fitted model: bucket list, weight list and intercept.

    rows: id, text and label (0 or 1). At most settings.max_rows of them are used, chosen by a
    hash of the id; rows without an id or a label are left out. Without any rows the model is
    empty and scores every text as 0.5.
    """
    chosen = (
        rows.filter("id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("id"), "id", F.xxhash64("text"))
        .limit(settings.max_rows)
        .select("text", F.col("label").cast("double").alias("label"))
        .coalesce(1)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, w, bias = fit(batches, settings)
        yield pa.RecordBatch.from_arrays([pa.array([used]), pa.array([w]), pa.array([bias])], ["buckets", "weights", "bias"])

    return chosen.mapInArrow(run, "buckets array<bigint>, weights array<double>, bias double")


def score(documents: DataFrame, model: DataFrame, text: str = "text", settings: Settings = Settings(), name: str = "score") -> DataFrame:
    """All rows and columns of documents, and their score (0 to 1) as the last column, called name.

    A NULL or empty text gets the score of a text without words. model is the one row of train();
    its size is bounded by settings.buckets. A column that already has the name is replaced.
    """
    used, values, bias = model.first() or ([], [], 0.0)
    shared = documents.sparkSession.sparkContext.broadcast((np.array(used, dtype=np.int64), np.array(values)))
    documents = documents.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(settings.buckets, dtype=np.float32)
        weights[shared.value[0]] = shared.value[1]
        for texts in text_slices(batches, text):
            row_of, bucket = features(texts, settings.buckets)
            w = weights[bucket]
            hit = np.flatnonzero(w)  # few features carry a weight
            pair, count = np.unique(row_of[hit] * settings.buckets + bucket[hit], return_counts=True)
            sums = np.bincount(pair // settings.buckets, weights[pair % settings.buckets] * (1 + np.log(count)), texts.batch.num_rows)
            p = 1 / (1 + np.exp(-np.clip(sums + bias, -35, 35)))
            yield pa.RecordBatch.from_arrays([*texts.batch.columns, pa.array(p)], [*texts.batch.schema.names, name])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(name, DoubleType())]))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def model_of(spark: SparkSession, folder: str, documents: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """A model fitted on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    chosen = labels.filter("label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most max_rows labels
    return train(labelled.select(F.col("doc_id").alias("id"), "text", "label"), settings)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.5)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(documents, model_of(spark, folder, documents))
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that score below 0.5, with their columns unchanged."""
    name = "toxicity"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return score(docs, model_of(spark, folder, docs), name=name).filter(F.col(name) < 0.5).drop(name)
