"""Words of many texts at once: byte ranges and 64-bit hashes in numpy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes that stand between words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8))

#: All ASCII bytes but digits and letters; bytes of other characters belong to words.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MULTIPLIER, _STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)

#: Longer words are hashed one by one.
LONG_WORD = 64

#: Bytes of text handled at a time; a longer text is handled alone.
BLOCK_BYTES = 4_000_000


@dataclass
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrase(self, at: int, length: int) -> bytes:
        """The words from ``at`` on, joined by single spaces."""
        spans = zip(self.starts[at : at + length], self.ends[at : at + length], strict=True)
        return b" ".join(self.data[a:b].tobytes() for a, b in spans)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        ends = np.cumsum(_lengths(batch[column]))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def _lengths(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    return np.diff(offsets)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and where each begins; null counts as empty."""
    binary = pa.types.is_binary(texts.type)
    texts = texts.cast(pa.large_binary() if binary else pa.large_string()).fill_null(b"" if binary else "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if not len(texts) or data is None or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, between: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Cut texts into words; ``between`` says which bytes don't belong to words."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[offsets] = inside[offsets]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[offsets[1:] - 1] = inside[offsets[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), word_hashes(data, starts, ends))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range, eight bytes at a time."""
    lengths = ends - starts
    hashes = lengths.astype(np.uint64) * _STEP
    # The eight bytes from each byte on, as one number.
    eights = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    todo = np.flatnonzero(lengths <= LONG_WORD)
    at = 0
    while len(todo):
        part = eights[starts[todo] + at] & _MASKS[np.minimum(lengths[todo] - at, 8)]
        hashes[todo] = mixed(hashes[todo] ^ part)
        at += 8
        todo = todo[lengths[todo] > at]
    for i in np.flatnonzero(lengths > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]].tobytes())
    return hashes


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each bit over all bits; different values stay different."""
    values = values * _MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _STEP
    values ^= values >> np.uint64(29)
    return values


def phrase_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each word on, also across texts."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out *= _MULTIPLIER
        out += hashes[k : k + n]
    return mixed(out)


def phrase_starts(first: np.ndarray, length: int) -> np.ndarray:
    """The words from which ``length`` words stand in one text, given each text's first word."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first[:-1] - before, counts)


def covered(n: int, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Which of ``n`` words lie in a phrase of ``length`` words from one of ``starts``."""
    steps = np.bincount(starts, minlength=n + 1).astype(np.int64)
    steps -= np.bincount(starts + length, minlength=n + 1)[: n + 1]
    return np.cumsum(steps)[:n] > 0
