"""Token ids in compressed files that answer questions without being unpacked.

A file holds the documents of one range of ``doc_id``, cut into shards.  Each
shard is a wavelet matrix: one plane for each bit of the ids, with the tokens
sorted stably by that bit from plane to plane.  Counts of ones at regular steps
let a reader follow a token, or all places of a token, through the planes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.tokens import encoder
from jobpulse.llm.words import blocks

#: Bits between two stored counts of ones.
RANK_STEP = 512

_SHARDS = "shard_id long, doc_ids array<long>, ends array<long>, n_tokens long, zeros array<long>, planes binary, ranks binary"
_DOCUMENTS = "doc_id long, shard_id long, start_in_shard long, token_ids binary"


class WaveletMatrix:
    """Random access, counting and search in a sequence of unsigned integers."""

    def __init__(self, n: int, zeros: list[int], planes: np.ndarray, ranks: np.ndarray):
        self.n, self.zeros = n, zeros
        self.planes = planes.reshape(len(zeros), -1)
        self.ranks = ranks.reshape(len(zeros), -1)

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if len(values) else 1
        values = values.astype(_narrow(bits))
        steps = len(values) // RANK_STEP + 1
        planes, ranks, zeros = np.zeros((bits, steps * RANK_STEP // 8), np.uint8), np.zeros((bits, steps), np.uint32), []
        for level in range(bits):
            ones = values & values.dtype.type(1 << (bits - 1 - level)) != 0
            packed = np.packbits(ones)
            planes[level, : len(packed)] = packed
            counts = np.bitwise_count(planes[level].reshape(steps, -1).view(np.uint64)).sum(1, dtype=np.uint32)
            ranks[level, 1:] = np.cumsum(counts)[:-1]
            zeros.append(int(len(values) - ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), zeros, planes, ranks)

    def _ones_before(self, level: int, at: int) -> int:
        """How many of the first ``at`` bits of a plane are set."""
        step, rest = divmod(at, RANK_STEP)
        if not rest:
            return int(self.ranks[level, step]) if step < self.ranks.shape[1] else self.n - self.zeros[level]
        part = self.planes[level, step * RANK_STEP // 8 : (at + 7) // 8]
        return int(self.ranks[level, step]) + int(np.unpackbits(part)[:rest].sum())

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, at)
            bit = self.planes[level, at // 8] >> (7 - at % 8) & 1
            value = value << 1 | int(bit)
            at = zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the tokens ``begin`` to ``end`` lie below the last plane."""
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, begin), self._ones_before(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                begin, end = zeros + ones[0], zeros + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs among the tokens ``begin`` to ``end``."""
        found = self._range(value, begin, self.n if end is None else end)
        return found[1] - found[0]

    def occurrences(self, value: int) -> np.ndarray:
        """All places of ``value``, in order."""
        places = np.arange(*self._range(value, 0, self.n))
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level])[: self.n]
            if value >> (len(self.zeros) - 1 - level) & 1:
                places = np.flatnonzero(bits)[places - self.zeros[level]]
            else:
                places = np.flatnonzero(bits == 0)[places]
        return places

    def values(self) -> np.ndarray:
        """The whole sequence."""
        kind = _narrow(len(self.zeros))
        below = np.zeros(self.n, kind)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level])[: self.n].view(bool)
            values = np.empty(self.n, kind)
            values[~ones] = below[: self.zeros[level]]
            values[ones] = below[self.zeros[level] :] | kind(1 << (len(self.zeros) - 1 - level))
            below = values
        return below


def _narrow(bits: int) -> type[np.unsignedinteger]:
    return np.uint16 if bits <= 16 else np.uint32


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode whole texts and write them to the new folder ``path`` in ascending order of ``doc_id``.

    ``end_id`` follows each document.  A null text counts as empty.  Rows without
    ``doc_id`` come first, and rows that repeat one stand side by side.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_build_shards(tokenizer, end_id), _SHARDS).write.option("compression", "zstd").parquet(path)


def _build_shards(tokenizer: str, end_id: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_id = TaskContext.get().partitionId() << 32
        for block in blocks(batches):
            encoded = encoder(tokenizer).encode(block["text"])
            matrix = WaveletMatrix.build(np.insert(encoded.ids, encoded.offsets[1:], end_id))
            ends = encoded.offsets[1:] + np.arange(1, block.num_rows + 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "shard_id": pa.array([shard_id], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), block["doc_id"]),
                    "ends": pa.ListArray.from_arrays(pa.array([0, block.num_rows], pa.int32()), pa.array(ends, pa.int64())),
                    "n_tokens": pa.array([matrix.n], pa.int64()),
                    "zeros": pa.array([matrix.zeros], pa.list_(pa.int64())),
                    "planes": pa.array([matrix.planes.tobytes()], pa.binary()),
                    "ranks": pa.array([matrix.ranks.tobytes()], pa.binary()),
                }
            )
            shard_id += 1

    return build


def open_shard(row) -> WaveletMatrix:
    """The wavelet matrix of one row of a shard file."""
    return WaveletMatrix(row["n_tokens"], list(row["zeros"]), np.frombuffer(row["planes"], np.uint8), np.frombuffer(row["ranks"], np.uint32))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a folder of shards: ``doc_id``, ``start`` and ``token_ids``.

    ``start`` counts the tokens of all documents before it in the folder.
    ``token_ids`` are little-endian unsigned 32-bit integers with the end id.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)
    # One number for each shard, so this order over all of them stays small.
    before = Window.orderBy("shard_id").rowsBetween(Window.unboundedPreceding, -1)
    begins = shards.select("shard_id", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("_begin"))
    documents = shards.mapInArrow(_decode_shards, _DOCUMENTS)
    return documents.join(begins, "shard_id").select("doc_id", (F.col("_begin") + F.col("start_in_shard")).alias("start"), "token_ids")


def _decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = batch.slice(row, 1)
            ends = shard["ends"].flatten().to_numpy()
            matrix = open_shard({c: shard[c][0].as_py() for c in ("n_tokens", "zeros", "planes", "ranks")})
            starts = np.append(0, ends[:-1])
            offsets = pa.py_buffer((4 * np.append(0, ends)).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(matrix.values().astype("<u4").tobytes())])
            same = pa.array(np.full(len(ends), shard["shard_id"][0].as_py()), pa.int64())
            yield pa.RecordBatch.from_arrays([shard["doc_ids"].flatten(), same, pa.array(starts, pa.int64()), ids], ["doc_id", "shard_id", "start_in_shard", "token_ids"])
