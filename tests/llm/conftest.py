"""Documents made up for the tests, with the oddities that real corpora have."""

from __future__ import annotations

import random

import pytest

FUNCTION_WORDS = "the of and to in a is that for it".split()


def prose(seed: int, n: int) -> str:
    """Invented sentences of ``n`` words."""
    rng = random.Random(seed)
    words = [rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else "".join(rng.choices("aeinorst", k=6)) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", ".\n", ", "]) for w in words)


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple[int, str | None]]:
    """Null, empty and blank texts, copies, shared passages, odd white space and one very long text."""
    passage = prose(1, 60)
    texts = [None, "", " \n\t ", "one", "Under the MIT License.", prose(2, 300), prose(2, 300), prose(2, 300) + " changed"]
    texts += [prose(3, 80) + passage + prose(4, 40), passage, prose(5, 30) + passage.upper(), "a b c " * 60, "x" * 5000]
    texts += ["tab\tfeed\x0c\x0breturn\r\n\u00a0no\u2003break \u00e9t\u00e9 \U0001f600 end", prose(6, 30_000), passage + passage]
    texts += ["same line\nsame line\n\nother | line # <b>\nsame line", "Apache License, Version 2.0 CC BY-NC 4.0 cc by nc"]
    return list(enumerate(texts))


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with columns that clash with those the operators add."""
    rows = [(i, text, None if i % 5 == 0 else f"host{i % 3}", -1, "old") for i, text in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int, hits string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
