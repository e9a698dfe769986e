"""Remove passages that already occurred earlier in the corpus.

Documents are parsed in the manner of relative Lempel-Ziv coding.  The corpus is
cut into blocks, and every block's phrases of ``length`` words are indexed by
hash.  The index is dealt into shards by hash, so each phrase meets its
occurrences in all blocks, and those after the first learn where the first
stands.  A document's factors are its longest runs of phrases that continue one
earlier passage.  A phrase that straddles the boundary of two factors has an
index entry of its own, so repeats hidden there are found as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.llm.storage import store
from jobpulse.llm.words import blocks, covered, phrase_hashes, phrase_starts, split_words, text_bytes

#: Bytes of text whose phrases one index shard holds.
SHARD_BYTES = 12_000_000

_ENTRIES = "shard int, ids binary, counts binary, starts binary, hashes binary, known binary"
_REPEATS = "part int, repeats binary"
_SOURCES = "_id long, _found array<struct<start:int, source_id:long, source_start:int>>"

#: A phrase that occurred before: its document and first word, and those of the earlier one.
_REPEAT = np.dtype([("id", "<i8"), ("start", "<i4"), ("source_id", "<i8"), ("source_start", "<i4")])
_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("source_id", pa.int64()), ("source_start", pa.int32())]))
FACTORS = "array<struct<start:int, length:int, source_id:long, source_start:int>>"


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` without the words of passages that occurred before.

    A word goes if it lies in ``length`` consecutive words that also start
    earlier: in a document of smaller ``doc_id``, or earlier in the same one.
    What counts is the text as given, not what is left of it.  ``text`` keeps its
    layout elsewhere.  New columns: ``n_words`` and ``n_removed`` (long) and
    ``factors`` (first word, words, and the earlier passage's document and first
    word); columns of those names are replaced.

    A null text has no words and stays null.  Rows without ``doc_id`` have no
    place in the order: they stay whole and are no source.  Rows that repeat a
    ``doc_id`` count as one document, so none is a repeat of the other.
    """
    known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_BYTES
    index = known.mapInArrow(_index_blocks(length, shards), _ENTRIES)
    repeats = store(index.groupBy("shard").applyInArrow(_first_occurrences(shards), _REPEATS), "repeats")
    by_doc = repeats.groupBy("part").applyInArrow(_by_document, _SOURCES)
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed", "factors")]
    joined = docs.select(*rest, "text").join(by_doc, F.col("doc_id") == F.col("_id"), "left").drop("_id")
    schema = joined.drop("_found").schema.add("n_words", "long").add("n_removed", "long")
    cleaned = joined.mapInArrow(_remove(length), _with_factors(schema))
    return cleaned.select(*[c for c in docs.columns if c in rest or c == "text"], "n_words", "n_removed", "factors")


def _with_factors(schema: StructType) -> StructType:
    return schema.add("factors", StructType.fromDDL(f"f {FACTORS}")["f"].dataType)


def _planes(values: np.ndarray) -> bytes:
    """The first byte of every value, then every second one, and so on, which compresses better."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _values(planes: bytes, kind: np.dtype | type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _repeats(later: np.ndarray, source: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Entries for phrases ``later``, given each phrase's first occurrence, document and first word."""
    out = np.empty(len(later), _REPEAT)
    out["id"], out["start"] = ids[later], starts[later]
    out["source_id"], out["source_start"] = ids[source[later]], starts[source[later]]
    return out


def _first_equal(values: np.ndarray) -> np.ndarray:
    """For each value, the place where it first stands."""
    order = np.argsort(values)
    new = np.ones(len(values), bool)
    new[1:] = values[order[1:]] != values[order[:-1]]
    groups = np.flatnonzero(new)
    first = np.empty(len(values), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, groups), np.diff(np.append(groups, len(values))))
    return first


def _index_blocks(length: int, shards: int):
    """Index each block's phrases by their first occurrence in it; later ones know their source at once."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n_block, block in enumerate(blocks(batches)):
            block = block.sort_by("doc_id")
            ids = block["doc_id"].to_numpy()
            words = split_words(block["text"])
            at = phrase_starts(words.first, length)
            if not len(at):
                continue
            hashes = phrase_hashes(words.hashes, length)[at]
            text = np.searchsorted(words.first, at, "right") - 1
            start = (at - words.first[text]).astype(np.uint32)
            source = _first_equal(hashes)
            new = source == np.arange(len(at))
            later = np.flatnonzero(~new & ((ids[text] != ids[text[source]]) | (start != start[source])))
            new = np.flatnonzero(new)
            shard = (hashes[new] % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            bounds = np.searchsorted(shard[order], np.arange(shards + 1))
            rows = []
            for k in range(shards):
                own = new[order[bounds[k] : bounds[k + 1]]]
                if len(own):
                    texts, counts = np.unique(text[own], return_counts=True)
                    rows.append({"shard": k, "ids": ids[texts].tobytes(), "counts": counts.astype(np.uint32).tobytes(), "starts": _planes(start[own]), "hashes": hashes[own].tobytes()})
            if len(later):
                known = _planes(_repeats(later, source, ids[text], start))
                rows.append({"shard": int(ids[0] + n_block) % shards, "known": known})
            yield from pa.Table.from_pylist(rows, _entry_schema()).to_batches(max_chunksize=64)
        pa.default_memory_pool().release_unused()

    return index


def _entry_schema() -> pa.Schema:
    return pa.schema([("shard", pa.int32()), *((c, pa.binary()) for c in ("ids", "counts", "starts", "hashes", "known"))])


def _first_occurrences(parts: int):
    """For each phrase of a shard that occurs again, where it first stood; dealt into parts by document."""

    def find(shard: pa.Table) -> pa.Table:
        columns = {c: [x for x in shard[c].to_pylist() if x is not None] for c in ("ids", "counts", "starts", "hashes", "known")}
        known = [_values(x, _REPEAT) for x in columns["known"]]
        ids = [np.repeat(np.frombuffer(i, np.int64), np.frombuffer(n, np.uint32)) for i, n in zip(columns["ids"], columns["counts"], strict=True)]
        id_ = np.concatenate([np.empty(0, np.int64), *ids])
        start = np.concatenate([np.empty(0, np.uint32), *(_values(x, np.uint32) for x in columns["starts"])])
        hash_ = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in columns["hashes"])])
        del columns, ids
        order = np.argsort(hash_)
        same = hash_[order][1:] == hash_[order][:-1]
        order = order[(np.append(same, False) | np.append(False, same))[: len(order)]]
        order = order[np.lexsort((start[order], id_[order], hash_[order]))]
        id_, start, hash_ = id_[order], start[order], hash_[order]
        first = np.ones(len(hash_), bool)
        first[1:] = hash_[1:] != hash_[:-1]
        source = np.flatnonzero(first)[np.cumsum(first) - 1]
        later = np.flatnonzero((id_ != id_[source]) | (start != start[source]))
        repeats = np.concatenate([_repeats(later, source, id_, start), *known])
        part = repeats["id"] % parts
        repeats = repeats[np.lexsort((repeats["id"], part))]
        bounds = np.searchsorted(np.sort(part), np.arange(parts + 1))
        full = np.flatnonzero(np.diff(bounds))
        dealt = [_planes(repeats[bounds[k] : bounds[k + 1]]) for k in full]
        return pa.table([pa.array(full, pa.int32()), pa.array(dealt, pa.binary())], names=["part", "repeats"])

    return find


def _by_document(part: pa.Table) -> pa.Table:
    repeats = np.concatenate([_values(x, _REPEAT) for x in part["repeats"].to_pylist()])
    repeats = repeats[np.argsort(repeats["id"], kind="stable")]
    ids, offsets = np.unique(repeats["id"], return_index=True)
    fields = [pa.array(np.ascontiguousarray(repeats[f.name]), f.type) for f in _FOUND.value_type]
    found = pa.ListArray.from_arrays(pa.array(np.append(offsets, len(repeats)), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_FOUND.value_type)))
    return pa.table([pa.array(ids), found.cast(_FOUND)], names=["_id", "_found"])


def _remove(length: int):
    """Join each document's found phrases into factors and drop the words they cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            texts = block["text"]
            words = split_words(texts)
            data, offsets = text_bytes(texts)
            n_words = np.diff(words.first)
            found = block["_found"]
            entries = found.flatten()
            text = np.repeat(np.arange(len(found)), found.value_lengths().fill_null(0).to_numpy().astype(np.int64))
            start, source_id, source_start = (entries.field(k).to_numpy().astype(np.int64) for k in range(3))
            order = np.lexsort((start, text))
            text, start, source_id, source_start = text[order], start[order], source_id[order], source_start[order]
            gone = covered(len(words.starts), words.first[text] + start, length)
            runs = np.ones(len(text), bool)
            runs[1:] = (np.diff(text) != 0) | (np.diff(start) != 1) | (np.diff(source_id) != 0) | (np.diff(source_start) != 1)
            begin = np.flatnonzero(runs)
            sizes = np.diff(np.append(begin, len(text))) + length - 1
            fields = [pa.array(x, t) for x, t in ((start[begin], pa.int32()), (sizes, pa.int32()), (source_id[begin], pa.int64()), (source_start[begin], pa.int32()))]
            factors = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[begin], np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, names=["start", "length", "source_id", "source_start"]))
            removed = np.add.reduceat(np.append(gone, False).astype(np.int64), words.first[:-1]) * (n_words > 0)
            kept = _without(texts, data, offsets, words, gone)
            rest = [n for n in block.schema.names if n != "_found"]
            arrays = [kept if n == "text" else block[n] for n in rest]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), factors], [*rest, "n_words", "n_removed", "factors"])

    return remove


def _without(texts: pa.Array, data: np.ndarray, offsets: np.ndarray, words, gone: np.ndarray) -> pa.Array:
    """The texts without the words that are ``gone``, each with the space up to the next word of its text."""
    if not gone.any():
        return texts
    text_ends = offsets[np.searchsorted(words.first, np.arange(len(gone)), "right")]
    to = np.minimum(np.append(words.starts[1:], len(data)), text_ends)
    steps = np.zeros(len(data) + 1, np.int8)
    steps[words.starts[gone]] += 1
    np.subtract.at(steps, to[gone], 1)
    kept = np.cumsum(steps[:-1], dtype=np.int8) == 0
    ends = np.append(0, np.cumsum(kept))[offsets]
    new = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[kept].tobytes())])
    return pc.if_else(texts.is_null(), None, new).cast(texts.type)
