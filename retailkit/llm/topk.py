"""Exact top-k search by inner product over a bit-sliced index.

The index keeps, for a block of vectors, one bitmap per attribute and bit of its quantised value.
For a query, the bitmaps are weighted and added with bitmap arithmetic, which yields the bit slices
of an approximate score for all rows of the block at once. Rows are then selected from the most
significant slice downward. Rounding errors are bounded, so every row that could belong to the
result is kept; those few are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of one index block, and queries that are answered from one copy of it.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096

#: Bits kept of each attribute and of each query weight.
VALUE_BITS = 7
WEIGHT_BITS = 6


class BitSlicedIndex:
    """Bitmaps of the quantised attributes of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        low = vectors.min()
        self.shift = max(0, int(vectors.max() - low).bit_length() - VALUE_BITS)
        values = (vectors - low) >> self.shift
        padded = np.zeros((-(-len(vectors) // 64) * 64, vectors.shape[1]), dtype=np.uint8)
        padded[: len(vectors)] = values
        bits = (padded.T[:, None, :] >> np.arange(VALUE_BITS, dtype=np.uint8)[None, :, None]) & 1
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)
        self.present = np.packbits(np.arange(len(padded)) < len(vectors), bitorder="little").view(np.uint64)
        # How far any row is from the middle of what the quantised values leave out, and from their mean.
        rest = vectors - low - (values << self.shift) - ((1 << self.shift) - 1) / 2
        self.rest = float(np.sqrt((rest**2).sum(axis=1).max()))
        self.spread = float(np.sqrt(((values - values.mean(axis=0)) ** 2).sum(axis=1).max()))

    def _sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bit slices of the weighted sum of all attributes, up to a constant.

        A negative weight counts the complement of the value, which differs by a constant only.
        """
        waiting: list[list[np.ndarray]] = [[] for _ in range(64)]
        for attribute in np.flatnonzero(weights):
            weight = abs(int(weights[attribute]))
            slices = self.slices[attribute] if weights[attribute] > 0 else ~self.slices[attribute]
            for bit in range(weight.bit_length()):
                if weight >> bit & 1:
                    for k in range(VALUE_BITS):
                        waiting[bit + k].append(slices[k])
        out = []
        for place, column in enumerate(waiting):
            while len(column) > 2:  # three bitmaps of one place make one there and one in the next place
                a, b, c = column.pop(), column.pop(), column.pop()
                either = a ^ b
                column.append(either ^ c)
                waiting[place + 1].append((a & b) | (either & c))
            if len(column) == 2:
                a, b = column
                column[:] = [a ^ b]
                waiting[place + 1].append(a & b)
            out.append(column[0] if column else np.zeros_like(self.present))
            if not any(waiting[place + 1 :]):
                break
        return out

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that may be among the k highest inner products with an integer query; none is missed."""
        cut = max(0, int(np.abs(query).max()).bit_length() - WEIGHT_BITS)
        weights = (query + (1 << cut >> 1)) >> cut
        error = np.linalg.norm(query) * self.rest + np.linalg.norm(query - (weights << cut)) * self.spread * (1 << self.shift)
        return self._select(self._sum(weights), k, int(2 * error / (1 << (cut + self.shift))) + 2)

    def _select(self, slices: list[np.ndarray], k: int, margin: int) -> np.ndarray:
        """Rows whose sliced score is at most margin below the k-th highest."""
        tied, found, limit = self.present, 0, 0
        for place in reversed(range(len(slices))):
            high = tied & slices[place]
            count = int(np.bitwise_count(high).sum())
            if found + count >= k:
                tied, limit = high, limit | 1 << place
            else:
                tied, found = tied & ~slices[place], found + count
        limit -= margin
        if limit <= 0:
            return np.arange(len(self.vectors))
        above, equal = np.zeros_like(self.present), self.present
        for place in reversed(range(len(slices))):
            if limit >> place & 1:
                equal = equal & slices[place]
            else:
                above, equal = above | (equal & slices[place]), equal & ~slices[place]
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little"))


def _best(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query."""
    ids = candidates.column("id").to_numpy()
    index = BitSlicedIndex(np.stack(candidates.column("vector").to_numpy()))
    out = []
    for query_id, query in zip(queries.column("id").to_numpy(), queries.column("vector").to_numpy(), strict=True):
        rows = index.candidates(query, k + 1)  # one more, as the query itself is no result
        rows = rows[ids[rows] != query_id]
        scores = index.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        out.append((np.full(len(best), query_id), ids[rows][best], scores[best]))
    return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], names=["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), id and score of the k highest inner products of every query, ties to the smaller id.

    vectors, queries: id (long) and vector (array of long); other columns are ignored. A query is
    compared with every vector of its own length but the one with its own id. Rows with a NULL id, an
    empty or NULL vector, or a NULL in it take no part; of rows that repeat an id the smallest vector
    counts.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = df.filter("id is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
        return whole.groupBy("id").agg(F.min("vector").alias("vector"))

    vectors, queries = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, count: int, other: str, times: int) -> DataFrame:
        return df.select(
            "id",
            "vector",
            F.size("vector").alias("length"),
            F.pmod(F.xxhash64("id"), F.lit(count)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(times - 1).cast("bigint"))).alias(other),
        )

    keys = ["length", "block", "part"]
    found = (
        dealt(vectors, "block", blocks, "part", parts)
        .groupBy(*keys)
        .cogroup(dealt(queries, "part", parts, "block", blocks).groupBy(*keys))
        .applyInArrow(lambda a, b: _best(a, b, k) if len(a) and len(b) else NONE, "query_id bigint, id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


NONE = pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "id", "score")})


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding, by inner product of components in 1/1024 steps."""
    finite = "size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").filter(finite)
    vectors = vectors.selectExpr("vec_id as id", "transform(embedding, x -> floor(1024 * double(x))) as vector")
    return top_k(vectors, vectors.filter("id % 100 = 0")).withColumnRenamed("id", "vec_id")
