"""Token ids of many texts at once, with repeated words encoded once."""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from jobpulse.llm.words import text_bytes, word_hashes

_GROUP = 256


class Encoded(NamedTuple):
    """Token ids and word numbers of all texts end to end, and where each text's begin.

    Equal words of one call have the same number, at which ``hashes`` has their hash.
    """

    ids: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    word_offsets: np.ndarray
    hashes: np.ndarray


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, word by word.

    Byte-level BPE never joins a character to white space that follows it, so a
    text may be cut before each space or line feed that follows something else.
    ``encode`` gives what the tokenizer gives for the whole text.  Ids of words
    seen before come from a table of about ``most_words`` words.  When it is
    full, only those stay that were met again since they were learnt.
    """

    def __init__(self, path: str, most_words: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.most_words = most_words
        vocabulary = self.tokenizer.get_vocab()
        # In this vocabulary's alphabet a space is written Ġ and a line feed Ċ.
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.rows = HashRows(2 * most_words)
        self.begin, self.size = np.empty(0, np.int32), np.empty(0, np.int32)
        self.met_again = np.empty(0, bool)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> Encoded:
        """The ids of each text; null counts as empty."""
        data, offsets = text_bytes(texts)
        starts = _cuts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        which, words = pd.factorize(word_hashes(data, starts, ends), sort=False)
        row = self.rows.find(words)
        self.met_again[row[row >= 0]] = True
        if (row < 0).any():
            if len(self.size) and len(self.size) + np.count_nonzero(row < 0) > self.most_words:
                self._forget()
                row = self.rows.find(words)
            first = np.empty(len(words), np.int64)
            first[which[::-1]] = np.arange(len(which))[::-1]
            new = np.flatnonzero(row < 0)
            row[new] = self._learn(words[new], data, starts[first[new]], ends[first[new]])
        begin, size = self.begin[row][which], self.size[row][which]
        after = np.cumsum(size)
        ids = self.ids[spans(begin, size)]
        word_offsets = np.searchsorted(starts, offsets)
        return Encoded(ids, np.append(0, after)[word_offsets], which, word_offsets, words)

    def _forget(self) -> None:
        """Keep the words that were met again, if they leave half of the table free."""
        kept = np.flatnonzero(self.met_again)
        if len(kept) > self.most_words / 2:
            kept = kept[:0]
        size, hashes = self.size[kept], self.rows.hashes[kept]
        self.ids = self.ids[spans(self.begin[kept], size)]
        self.begin, self.size = (np.cumsum(size) - size).astype(np.int32), size
        self.met_again = np.zeros(len(kept), bool)
        self.rows = HashRows(2 * self.most_words)
        self.rows.add(hashes)

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Add words to the table; returns their rows."""
        plain = _is_plain(data, starts, ends)
        kinds = np.flatnonzero(plain), np.flatnonzero(~plain)
        groups = [kinds[0][at : at + _GROUP] for at in range(0, len(kinds[0]), _GROUP)]
        together = [data[spans(starts[group], ends[group] - starts[group])].tobytes().decode() for group in groups]
        alone = [data[starts[i] : ends[i]].tobytes().decode() for i in kinds[1]]
        ids, ids_alone = ([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)] for texts in (together, alone))
        flat = np.concatenate([np.empty(0, np.uint32), *ids])
        begin = np.flatnonzero(self.begins_word[flat])
        size = np.concatenate([np.diff(np.append(begin, len(flat))), np.array([len(x) for x in ids_alone], np.int64)])
        begin = np.cumsum(size) - size + len(self.ids)
        self.ids = np.concatenate([self.ids, flat, *ids_alone])
        learnt = np.concatenate(kinds)
        row = np.empty(len(hashes), np.int64)
        row[learnt] = len(self.size) + np.arange(len(hashes))
        self.begin = np.append(self.begin, begin.astype(np.int32))
        self.size = np.append(self.size, size.astype(np.int32))
        self.met_again = np.append(self.met_again, np.zeros(len(hashes), bool))
        self.rows.add(hashes[learnt])
        return row


class HashRows:
    """Numbers hashes in the order in which they were added, for many at once.

    A hash lies in the first free slot from the one that its last bits name.
    """

    def __init__(self, slots: int):
        self.hashes = np.empty(0, np.uint64)
        self._make_room(slots)

    def _make_room(self, slots: int) -> None:
        size = 1 << max(int(slots - 1).bit_length(), 4)
        self.last, self.slots = np.uint64(size - 1), np.full(size, -1, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        found, slot, todo = np.full(len(hashes), -1, np.int64), hashes & self.last, np.arange(len(hashes))
        while len(todo):
            number = self.slots[slot[todo]]
            todo, number = todo[number >= 0], number[number >= 0]
            same = self.hashes[number] == hashes[todo]
            found[todo[same]] = number[same]
            todo = todo[~same]
            slot[todo] = (slot[todo] + np.uint64(1)) & self.last
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Number hashes that are new and differ."""
        first = len(self.hashes)
        self.hashes = np.append(self.hashes, hashes)
        if 2 * len(self.hashes) > len(self.slots):
            self._make_room(4 * len(self.hashes))
            first = 0
        numbers = np.arange(first, len(self.hashes), dtype=np.int32)
        slot, todo = self.hashes[first:] & self.last, np.arange(len(numbers))
        while len(todo):
            # Of several that want one free slot, the last gets it, and the others look further.
            free = todo[self.slots[slot[todo]] < 0]
            self.slots[slot[free]] = numbers[free]
            todo = todo[self.slots[slot[todo]] != numbers[todo]]
            slot[todo] = (slot[todo] + np.uint64(1)) & self.last


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the spans that begin at ``starts``, one span after the other."""
    after = np.cumsum(lengths)
    return np.arange(int(lengths.sum())) + np.repeat(starts - after + lengths, lengths)


#: Bytes of white space, and those with which white space beyond ASCII begins.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(33), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3])


def _is_plain(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each word is a space or line feed and then surely no more white space."""
    inner = ends - starts - 1
    odd = np.append(0, np.cumsum(_MAYBE_SPACE[data[spans(starts + 1, inner)]]))
    after = np.cumsum(inner)
    return np.isin(data[starts], [10, 32]) & (inner > 0) & (odd[after] == odd[after - inner])


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts begin, and each space or line feed that surely doesn't follow white space."""
    before = np.concatenate([np.zeros(3, np.uint8), data])
    one, two, three = before[2:-1], before[1:-2], before[:-3]
    cut = ((data == 32) | (data == 10)) & (one > 32)
    # White space beyond ASCII ends like other characters; their first bytes tell.
    cut &= ~((two == 0xC2) & ((one == 0x85) | (one == 0xA0))) & ~((three >= 0xE1) & (three <= 0xE3) & (one < 0xC0) & (one >= 0x80))
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
