"""Find passages of benchmark items in training documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.llm.storage import store
from jobpulse.llm.words import NOT_ALPHANUMERIC, blocks, covered, phrase_hashes, phrase_starts, split_words

#: Bytes of benchmark text whose phrases are sent to every task at once.
PART_BYTES = 16_000_000

HITS = "array<struct<start:int, length:int, item_id:string>>"
_HITS = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("item_id", pa.string())]))


class Phrases:
    """The distinct phrases of some benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        words = split_words(pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC, lower=True)
        self.names = [name for name, _ in items]
        counts = np.diff(words.first)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self.texts: dict[tuple[int, int], bytes] = {}
        self.items: dict[tuple[int, int], list[int]] = {}
        for size in sorted({int(min(n, length)) for n in counts if n}):
            hashes = phrase_hashes(words.hashes, size)
            for item in np.flatnonzero((counts == size) | (counts > size if size == length else False)):
                for at in range(words.first[item], words.first[item + 1] - size + 1):
                    key = size, int(hashes[at])
                    self.texts.setdefault(key, words.phrase(at, size))
                    holders = self.items.setdefault(key, [])
                    if item not in holders:
                        holders.append(int(item))
            self.by_length[size] = self._filter(np.array(sorted(h for s, h in self.items if s == size), np.uint64))

    @staticmethod
    def _filter(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes in order, and a bit map that rules out most others fast."""
        maybe = np.zeros(1 << 22, bool)
        maybe[hashes >> np.uint64(42)] = True
        return hashes, maybe

    def find(self, words, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Verified occurrences: first word, number of words, item."""
        for size, (known, maybe) in self.by_length.items():
            hashes = phrase_hashes(words.hashes, size)
            at = np.flatnonzero(maybe[hashes >> np.uint64(42)])
            at = at[known[np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)] == hashes[at]]
            text = np.searchsorted(first, at, "right") - 1
            for place in at[at + size <= first[text + 1]].tolist():
                key = size, int(hashes[place])
                if words.phrase(place, size) == self.texts[key]:
                    for item in self.items[key]:
                        yield place, size, item


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with the words that also stand in a benchmark item.

    Words are runs of ASCII letters and digits and all characters beyond ASCII,
    with A-Z in lower case.  An item occurs where ``length`` of its consecutive
    words do; an item of fewer words must occur whole.  New columns replace any of
    the same name: ``n_words`` and ``n_hit`` (long), ``hits`` (first word, words
    and item for every occurrence) and ``items`` (the items found, as text in
    order).

    The items' phrases are sent to all tasks in parts of limited size; documents
    pass once for each part.  Null texts have no words.  An item without
    ``item_id`` counts for ``n_hit`` but isn't named in ``items``.
    """
    spark = docs.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PART_BYTES
    items = items.withColumn("_part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    new = ["n_words", "n_hit", "hits"]
    found = docs.select(*[c for c in docs.columns if c not in (*new, "items")])
    found = found.withColumn("hits", F.lit(None).cast(HITS))
    for part in range(parts):
        rows = [tuple(r) for r in items.where(F.col("_part") == part).select("item_id", "text").collect()]
        phrases = spark.sparkContext.broadcast(Phrases(rows, length))
        base = StructType([f for f in found.schema.fields if f.name not in new])
        schema = base.add("n_words", "long").add("n_hit", "long").add("hits", StructType.fromDDL(f"f {HITS}")["f"].dataType)
        found = found.mapInArrow(_scan(phrases), schema)
        if part < parts - 1:
            found = store(found, "hits")
    return found.withColumn("items", F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda h: h["item_id"]), lambda i: i.isNotNull()))))


def _scan(broadcast):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = broadcast.value
        for block in blocks(batches):
            words = split_words(block["text"], NOT_ALPHANUMERIC, lower=True)
            lists = [list(x or ()) for x in block["hits"].to_pylist()]
            for place, size, item in phrases.find(words, words.first):
                text = int(np.searchsorted(words.first, place, "right")) - 1
                lists[text].append({"start": place - int(words.first[text]), "length": size, "item_id": phrases.names[item]})
            text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
            starts = np.array([h["start"] for x in lists for h in x], np.int64) + words.first[text]
            hit = np.append(0, np.cumsum(covered(len(words.starts), starts, np.array([h["length"] for x in lists for h in x], np.int64))))
            rest = [c for c in block.schema.names if c not in ("n_words", "n_hit", "hits")]
            columns = [pa.array(np.diff(words.first), pa.int64()), pa.array(np.diff(hit[words.first]), pa.int64()), pa.array(lists, _HITS)]
            yield pa.RecordBatch.from_arrays([*(block[c] for c in rest), *columns], [*rest, "n_words", "n_hit", "hits"])

    return scan
