"""Sorting of word hashes, against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jobpulse.llm.jaccard_join import _shingles
from jobpulse.llm.substring_dedup import _first_equal
from jobpulse.llm.words import phrase_hashes, split_words
from tests.llm.conftest import prose


def test_first_equal_finds_the_earliest_place():
    values = np.random.default_rng(1).integers(0, 50, 1000).astype(np.uint64)
    assert _first_equal(values).tolist() == [values.tolist().index(v) for v in values.tolist()]


def test_shingles_are_the_distinct_phrases_of_each_text():
    texts = ["", "one two", prose(1, 300), None, "a b c " * 20, "one", prose(2, 7)]
    shingles, first = _shingles(split_words(pa.array(texts)), 5)
    for i, text in enumerate(texts):
        hashes = split_words(pa.array([text], pa.string())).hashes
        phrases = phrase_hashes(hashes, min(5, len(hashes))) if len(hashes) else []
        assert shingles[first[i] : first[i + 1]].tolist() == sorted({int(h) for h in phrases})
