"""SentencePiece encoding and decoding of whole texts in batches.

Texts are cut at spaces, and every distinct stretch between them is encoded once per batch.
Stretches of equal length advance together: the hashes of all their substrings are looked up in the
sorted hashes of the pieces, which gives a lattice of possible pieces for each. For a unigram model
the best path through the lattice is found by Viterbi's algorithm with a vectorised maximum per
position. A BPE model defines its result by the order of merges, which the best path does not
always give; for those the merges are carried out on the same lattice.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from retailkit.llm.hashing import mix, text_slices

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6

#: Encoded stretches kept between batches.
CACHED = 300_000

#: Stretches up to this length are merged together; longer ones one by one.
LONG = 48


class Pieces:
    """The pieces of a SentencePiece model, ready to encode and decode."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        spec = proto.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that keep texts as they are (identity normaliser) are supported")
        self.kind = proto.trainer_spec.model_type
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        self.prefix = SPACE if spec.add_dummy_prefix else ""
        self.scores = np.array([p.score for p in proto.pieces], dtype=np.float64)
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == UNKNOWN)
        words = {p.piece: i for i, p in enumerate(proto.pieces) if p.type in (NORMAL, USER_DEFINED)}
        if any(SPACE in w.lstrip(SPACE) for w in words):
            raise ValueError("models with pieces that reach over a space are not supported")
        self.ids = words
        self.bytes = {int(p.piece[3:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.texts = [
            bytes([int(p.piece[3:-1], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() if p.type in (NORMAL, USER_DEFINED) else b""
            for p in proto.pieces
        ]
        self.longest = max(map(len, words))
        self.floor = min((proto.pieces[i].score for i in words.values()), default=0.0) - 10.0
        hashes = np.zeros(len(words), dtype=np.uint64)
        by_length = defaultdict(list)
        for k, w in enumerate(words):
            by_length[len(w)].append((k, w))
        for length, group in by_length.items():
            codes = _codes([w for _, w in group], length)
            total = np.zeros((len(group), 1), dtype=np.uint64)
            for k in range(length):
                total = _extended(total, codes[:, k : k + 1])
            hashes[[k for k, _ in group]] = mix(total)[:, 0]
        # Merges go by falling score; equal scores share a place in the order.
        self.order = np.unique(-self.scores, return_inverse=True)[1].astype(np.int32)
        self.never = np.int32(len(self.scores))
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], np.array(list(words.values()))[order]
        self.marks = np.zeros(1 << 22, dtype=bool)
        self.marks[(self.hashes >> np.uint64(42)).astype(np.int64)] = True
        # Characters that no longer piece holds always stand alone, so texts are cut around them too.
        joined = "".join(sorted({c for w in words if len(w) > 1 for c in w if c != SPACE}))
        self.stretches = re.compile(f"{SPACE}*[{re.escape(joined)}]+|{SPACE}+|." if joined else ".", re.DOTALL)
        self.cache: dict[str, bytes] = {}

    def lattice(self, words: list[str]) -> np.ndarray:
        """For equally long words: the piece number of every substring by word, start and length - 1, or -1."""
        codes = _codes(words, len(words[0]))
        size = codes.shape[1]
        out = np.full((len(words), size, min(self.longest, size)), -1, dtype=np.int32)
        hashes = np.zeros_like(codes)
        for length in range(1, out.shape[2] + 1):
            hashes = _extended(hashes[:, : size - length + 1], codes[:, length - 1 :])
            mixed = mix(hashes).ravel()
            maybe = np.flatnonzero(self.marks[(mixed >> np.uint64(42)).astype(np.int64)])
            wanted = mixed[maybe]
            at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            found = self.hashes[at] == wanted
            row, start = np.divmod(maybe[found], size - length + 1)
            out[row, start, length - 1] = self.numbers[at[found]]
        return out

    def viterbi(self, lattice: np.ndarray) -> np.ndarray:
        """Length of the piece that begins at each position on the best path, or 0."""
        n, size, longest = lattice.shape
        best = np.full((n, size + 1), -np.inf)
        best[:, 0] = 0
        back = np.ones((n, size + 1), dtype=np.int64)
        for end in range(1, size + 1):
            for length in range(min(longest, end), 0, -1):  # of equal paths, the one with the longer last piece
                piece = lattice[:, end - length, length - 1]
                missing = self.floor if length == 1 else -np.inf  # an unknown character
                score = best[:, end - length] + np.where(piece >= 0, self.scores[piece], missing)
                better = score > best[:, end]
                best[better, end] = score[better]
                back[better, end] = length
        lengths = np.zeros((n, size), dtype=np.int64)
        at = np.full(n, size)
        rows = np.arange(n)
        while len(rows):
            length = back[rows, at[rows]]
            at[rows] -= length
            lengths[rows, at[rows]] = length
            rows = rows[at[rows] > 0]
        return lengths

    def merges(self, lattice: np.ndarray) -> np.ndarray:
        """Length of the piece that begins at each position after all merges, or 0."""
        n, size, longest = lattice.shape
        order = np.where(lattice >= 0, self.order[lattice], self.never).ravel()
        lengths = np.ones((n, size), dtype=np.int32)
        column = np.arange(size, dtype=np.int32)
        left = np.arange(n if size > 1 else 0)
        now = lengths[left]
        while len(left):
            after = np.minimum(column + now, size - 1)
            both = now + np.take_along_axis(now, after, axis=1)
            fits = (now > 0) & (column + now < size) & (both <= longest)
            at = (left[:, None] * size + column) * longest + np.where(fits, both, 1) - 1
            value = np.where(fits, order[at], self.never)
            pick = value.argmin(axis=1)
            rows = np.arange(len(left))
            more = value[rows, pick] < self.never
            lengths[left[~more]] = now[~more]
            joined = both[rows, pick][more]
            left, now, pick = left[more], now[more], pick[more]
            rows = rows[: len(left)]
            now[rows, pick + now[rows, pick]] = 0
            now[rows, pick] = joined
        return lengths

    def merge_one(self, word: str) -> np.ndarray:
        """merges() for one long stretch, with the possible merges in a queue."""
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        alive = np.ones(size, dtype=bool)
        queue: list[tuple[float, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                end = after[after[i]]
                piece = self.ids.get(word[i:end]) if end - i <= self.longest else None
                if piece is not None:
                    heapq.heappush(queue, (-self.scores[piece], i, end))

        for i in range(size):
            offer(i)
        while queue:
            _, i, end = heapq.heappop(queue)
            if not alive[i] or after[i] >= size or after[after[i]] != end:
                continue
            alive[after[i]] = False
            after[i] = end
            if end < size:
                before[end] = i
            offer(before[i])
            offer(i)
        return alive

    def _numbers(self, piece: str) -> list[int]:
        number = self.ids.get(piece)
        if number is not None:
            return [number]
        return [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]

    def _keep(self, word: str, pieces: list[str]) -> None:
        self.cache[word] = np.array([x for p in pieces for x in self._numbers(p)], dtype=np.int32).tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Piece numbers of each text, packed as 32-bit integers."""
        cut = [self.stretches.findall(self.prefix + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.cache) > CACHED:
            self.cache.clear()
        new = defaultdict(list)
        for word in {w for words in cut for w in words if w not in self.cache}:
            new[len(word)].append(word)
        for length, words in new.items():
            if length > LONG and self.kind == BPE:
                for word in words:
                    starts = [*np.flatnonzero(self.merge_one(word)).tolist(), length]
                    self._keep(word, [word[a:b] for a, b in zip(starts, starts[1:], strict=False)])
                continue
            step = max(1, 200_000 // (length * min(length, self.longest)))
            for i in range(0, len(words), step):
                part = words[i : i + step]
                lattice = self.lattice(part)
                lengths = (self.merges if self.kind == BPE else self.viterbi)(lattice)
                row, start = np.nonzero(lengths)
                numbers = lattice[row, start, lengths[row, start] - 1]
                packed = numbers.tobytes()
                ends = np.cumsum(np.bincount(row, minlength=len(part))) * 4
                self.cache.update(zip(part, (packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist(), strict=False)), strict=True))
                for k in np.unique(row[numbers < 0]).tolist():  # characters that are no piece
                    self._keep(part[k], [part[k][a : a + n] for a, n in enumerate(lengths[k].tolist()) if n])
        return [b"".join(map(self.cache.__getitem__, words)) for words in cut]

    def decode(self, numbers: Iterable[int]) -> str:
        """The text of a list of piece numbers; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.texts.__getitem__, numbers))
        return (text[1:] if self.prefix and text[:1] == b" " else text).decode(errors="replace")


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).reshape(len(words), length).astype(np.uint64)


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are each one character longer."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) + codes + np.uint64(1)


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode(documents: DataFrame, model: bytes, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """All rows and columns of documents, and the piece numbers of each text as the last column.

    decoded may name one more column, for the text that those numbers stand for; it then costs no
    second pass. A NULL or empty text has no pieces. Columns that already have these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    added = [StructField(ids, ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]
    kept = documents.drop(*(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for part in text_slices(batches, text):
            packed = pieces.encode(t or "" for t in part.batch.column(text).to_pylist())
            ends = np.append(0, np.cumsum([len(p) // 4 for p in packed])).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            texts = [pa.array([pieces.decode(np.frombuffer(p, dtype=np.int32).tolist()) for p in packed], pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays([*part.batch.columns, lists, *texts], [*part.batch.schema.names, *(f.name for f in added)])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, *added]))


def decode(documents: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """All rows and columns of documents, and the text of each list of piece numbers as the last column.

    A NULL list gives an empty text. A column that already has the name of text is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else []) for x in part.column(ids)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text])

    return documents.mapInArrow(run, StructType([*documents.schema.fields, StructField(text, StringType())]))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: doc_id, n_pieces, ids and decoded (the text that the ids stand for)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return encode(documents, read_model(), decoded="decoded").selectExpr("doc_id", "size(ids) as n_pieces", "ids", "decoded")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their piece numbers (ids) and the text that those stand for (decoded)."""
    return encode(docs, read_model(), decoded="decoded")
