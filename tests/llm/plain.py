"""Brute-force versions of the corpus operators on plain Python rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable
from math import log10

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def keep_first_passages(rows: list[tuple[int, str | None]], length: int) -> dict[int, tuple[int, list[str]]]:
    """For each document, its number of words and those left."""
    seen: set[tuple[str, ...]] = set()
    out = {}
    for doc_id, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at : at + length])
            if window in seen:
                gone.update(range(at, at + length))
            seen.add(window)
        out[doc_id] = len(words), [w for i, w in enumerate(words) if i not in gone]
    return out


def text_facts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def benchmark_hits(text: str | None, items: list[tuple[int, str | None]], length: int) -> tuple[int, int, list[str]]:
    """Words, hit words, and the items found."""
    words = ALPHANUMERIC.findall(lower(text or ""))
    hit, found = set(), set()
    for item_id, item in items:
        own = ALPHANUMERIC.findall(lower(item or ""))
        size = min(length, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def phrase_places(text: str | None, phrases: dict[str, str]) -> tuple[int, list[tuple[int, str]]]:
    words = ALPHANUMERIC.findall(lower(text or ""))
    places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places)


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = ALPHANUMERIC.findall(lower(text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar(rows: list[tuple[int, str | None]], similarity: float, size: int) -> dict[int, tuple[int, int]]:
    """For each document, the smallest one that links lead to, and its number of links."""
    sets = {doc_id: shingles(text, size) for doc_id, text in rows}
    holding: dict[tuple, list[int]] = {}
    for doc_id, own in sets.items():
        for shingle in own:
            holding.setdefault(shingle, []).append(doc_id)
    links: dict[int, set[int]] = {}
    for a, own in sets.items():
        common = Counter(b for shingle in own for b in holding[shingle] if b != a)
        links[a] = {b for b, n in common.items() if n >= similarity * (len(own) + len(sets[b]) - n) - 1e-9}
    out = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            doc_id = todo.pop()
            if doc_id not in out:
                out[doc_id] = start, len(links[doc_id])
                todo += links[doc_id]
    return out


def unigram_scores(rows: list[tuple[int, str | None]]) -> dict[int, tuple[bool, int, int, int, float]]:
    """Held out, tokens, known tokens, tokens learnt from, and the score of each document."""
    tokens = {i: [*WORD.findall(lower(text or "")), None] for i, text in rows}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in tokens}
    counts = Counter(t for i, own in tokens.items() if not held[i] for t in own)
    total, distinct = sum(counts.values()), len(counts)
    score = lambda own: sum(log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
    return {i: (held[i], len(own), sum(counts[t] > 0 for t in own), total, score(own)) for i, own in tokens.items()}


def trie(turns: list[tuple], more: Iterable[int] = ()) -> dict[tuple[int, int], tuple]:
    """Nodes of the conversation trie by smallest member and depth, in the order of the operator's columns."""
    conversations: dict[int, list] = {conv: [] for conv in more}
    for conv, turn, role, text in turns:
        if conv is not None:
            conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    said = {conv: tuple(turn[2:] for turn in sorted(rows)) for conv, rows in conversations.items()}
    members: dict[tuple, list[int]] = {}
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            members.setdefault(said[conv][:depth], []).append(conv)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * words
    digests = {node: hashlib.sha256(",".join(str(c) for c in convs if said[c] == node).encode()).hexdigest() for node, convs in members.items()}
    return {
        (convs[0], len(node)): (members[node[:-1]][0] if node else None, len(convs), children[node], leaves[node], saved[node], digests[node])
        for node, convs in members.items()
    }
