"""Pack documents into training windows next to documents on the same subject."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.storage import store
from jobpulse.llm.subject_groups import group_by_subject, telling_words
from jobpulse.llm.tokens import encoder
from jobpulse.llm.words import blocks, mixed, text_bytes

#: Bytes of token ids that one shard of the retrieval index covers.
SHARD_BYTES = 4_000_000

_ENCODED = "doc_id long, token_ids binary, words array<long>, size long"
_PIECES = "doc_id long, start long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def pack_with_neighbours(docs: DataFrame, tokenizer: str, end_id: int = 1, window: int = 2048) -> DataFrame:
    """Cut the documents' tokens into pieces and fill windows of ``window`` tokens with them.

    Every document gets ``end_id`` after its last token.  Documents on the same
    subject are first brought together from the whole corpus.  Each task indexes
    its documents shard by shard for BM25 retrieval.  A window begins with a seed
    document; the seed's best unused neighbours follow until the window is full.
    What doesn't fit of the last neighbour is the next window's seed, so only the
    last window of a task is left open.  That one is cut into sequences whose
    lengths are powers of two, which need no padding.

    Returns a row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``token_ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A null or
    empty text still has its end token; a null ``doc_id`` stays null; rows that
    repeat a document are packed like others.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = store(rows.mapInArrow(_encode(tokenizer, end_id), _ENCODED), "encoded")
    return group_by_subject(encoded, "words", "size", SHARD_BYTES).drop("words").mapInArrow(_pack(tokenizer, end_id, window), _PIECES)


def _encode(tokenizer: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, most=2_000_000):
            encoded = encoder(tokenizer).encode(block["text"])
            kind = _kind(encoder(tokenizer).begins_word, end_id)
            ids = np.insert(encoded.ids, encoded.offsets[1:], end_id).astype(kind)
            ends = pa.py_buffer((kind.itemsize * (encoded.offsets + np.arange(block.num_rows + 1))).astype(np.int64))
            token_ids = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, ends, pa.py_buffer(ids)]).cast(pa.binary())
            words = telling_words(encoded.words, encoded.word_offsets, encoded.hashes)
            # A row takes some room even without text.
            size = pa.array(kind.itemsize * np.diff(encoded.offsets) + 64, pa.int64())
            yield pa.RecordBatch.from_arrays([block["doc_id"], token_ids, words, size], ["doc_id", "token_ids", "words", "size"])

    return encode


def _kind(vocabulary: np.ndarray, end_id: int) -> np.dtype:
    """The narrowest type that holds all ids."""
    return np.dtype("<u2" if max(len(vocabulary) - 1, end_id) < 2**16 else "<u4")


def _pack(tokenizer: str, end_id: int, window: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(window, TaskContext.get().partitionId() << 36)
        begins_word = encoder(tokenizer).begins_word
        kind = _kind(begins_word, end_id)
        for block in blocks(_merged(batches), "token_ids", SHARD_BYTES):
            data, offsets = text_bytes(block["token_ids"])
            ids, offsets = data.view(kind), offsets // kind.itemsize
            index = Bm25Index(*_token_words(ids, offsets, begins_word))
            doc_ids = block["doc_id"].to_pylist()
            documents = [(doc_ids[d], ids[offsets[d] : offsets[d + 1]]) for d in range(block.num_rows)]
            for d, start, length in fill(np.diff(offsets).tolist(), index, window, windows.used):
                windows.add(*documents[d], start, length)
            yield windows.batch()
        windows.close()
        yield windows.batch()

    return pack


def _token_words(ids: np.ndarray, offsets: np.ndarray, begins_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the words that the tokens spell, and where those of each document begin."""
    begins = begins_word[ids]
    begins[offsets[:-1]] = True
    begins = np.flatnonzero(begins)
    # Tokens count by their place in the word.
    place = np.arange(len(ids)) - np.repeat(begins, np.diff(np.append(begins, len(ids))))
    hashes = np.add.reduceat(mixed(ids.astype(np.uint64) + (place.astype(np.uint64) << np.uint64(32))), begins) if len(ids) else begins
    return pd.factorize(hashes)[0], np.searchsorted(begins, offsets)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches, so a shard isn't cut off where a batch happens to end."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= SHARD_BYTES:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


class Bm25Index:
    """Inverted index of a shard: for each word, the documents that hold it and its BM25 weight there."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, query_words: int = 16, k1: float = 1.2, b: float = 0.75):
        n = len(offsets) - 1
        lengths = np.diff(offsets)
        n_words = int(words.max()) + 1 if len(words) else 0
        pairs, counts = np.unique(np.repeat(np.arange(n), lengths) + words.astype(np.int64) * n, return_counts=True)
        self.docs, word = pairs % max(n, 1), pairs // max(n, 1)
        holding = np.bincount(word, minlength=n_words)
        self.begin = np.append(0, np.cumsum(holding))
        idf = np.log(1 + (n - holding + 0.5) / (holding + 0.5))
        norm = k1 * (1 - b + b * lengths / max(lengths.mean(), 1)) if n else lengths
        self.weights = idf[word] * counts * (k1 + 1) / (counts + norm[self.docs])
        # A document asks for its heaviest words among those that others share.
        shared = np.flatnonzero(holding[word] > 1)
        shared = shared[np.lexsort((-self.weights[shared], self.docs[shared]))]
        self.first = np.searchsorted(self.docs[shared], np.arange(n + 1))
        self.words, self.query_words, self.n = word[shared], query_words, n

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share words with ``doc``, best first."""
        asked = self.words[self.first[doc] : min(self.first[doc] + self.query_words, self.first[doc + 1])]
        if not len(asked):
            return np.empty(0, np.int64)
        spans = [slice(self.begin[w], self.begin[w + 1]) for w in asked]
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]), np.concatenate([self.weights[s] for s in spans]), self.n)
        scores *= unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def fill(lengths: list[int], index: Bm25Index, window: int, used: int = 0) -> Iterator[tuple[int, int, int]]:
    """Place every document; yields (document, start, tokens) in the order of the windows.

    ``used`` tokens of the first window are taken already.
    """
    unused = np.ones(len(lengths), bool)
    queue: list[int] = []
    seed = 0
    room = window - used
    for _ in range(len(lengths)):
        while queue and not unused[queue[-1]]:
            queue.pop()
        if queue:
            doc = queue.pop()
        else:
            while not unused[seed]:
                seed += 1
            doc = seed
        unused[doc] = False
        at, left = 0, lengths[doc]
        begins = room == window
        while left:
            part = min(left, room)
            yield doc, at, part
            at, left, room = at + part, left - part, room - part
            if not room:
                room, begins = window, True
        if room == window:
            queue = []
        elif begins or not queue:
            queue = index.neighbours(doc, unused)[::-1].tolist()


class _Windows:
    """Collects pieces as rows; the pieces of the open window wait until it is full."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id, self.used = window, first_id, 0
        self.open: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray, start: int, length: int) -> None:
        self.open.append((doc_id, start, ids[start : start + length], len(ids)))
        self.used += length
        if self.used == self.window:
            self._emit(self.open)
            self.open, self.used = [], 0

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, ids.astype("<u4").tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def close(self) -> None:
        """Cut the open window into sequences as long as powers of two, the longest first."""
        pieces = self.open[::-1]
        for bit in range(self.window.bit_length(), -1, -1):
            room = self.used & (1 << bit)
            sequence = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                sequence.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            if sequence:
                self._emit(sequence)
        self.open, self.used = [], 0

    def batch(self) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = list(zip(*self.rows, strict=True)) or [()] * 6
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "token_ids", "doc_tokens", "sequence_id", "offset"])
