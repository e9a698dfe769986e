"""Find licence statements in texts through the rare words of licence templates."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobpulse.llm.words import NOT_ALPHANUMERIC, blocks, phrase_hashes, split_words


class Template(NamedTuple):
    """A licence's wording.  ``key_phrases`` must stand in a text for the label to count."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


#: Sentences by which well-known licences are stated or begin, then their titles and standard notices.
TEMPLATES = (
    Template("mit", "released under the mit license", ("mit license",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ("permission is hereby granted free of charge",)),
    Template("apache-2", "licensed under the apache license version 2 0", ("apache license version 2",)),
    Template("gpl-3", "this work is licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template("gpl-2", "this work is licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", ("gnu lesser general public license version 3",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ("redistribution and use in source and binary forms",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Template("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Template("cc-by", "licensed under cc by 4 0", ("cc by 4",)),
    Template("mit", "mit license copyright c", ("mit license copyright",)),
    Template("mit", "the mit license mit copyright c", ("the mit license mit",)),
    Template("apache-2", "apache license version 2 0 january 2004", ("apache license version 2",)),
    Template("gpl-3", "gnu general public license version 3 29 june 2007", ("gnu general public license version 3",)),
    Template("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version", ("gnu general public license as published by the free software foundation", "either version 3")),
    Template("gpl-3", "under the terms of the gnu general public license as published by the free software foundation version 3 of the license", ("gnu general public license as published by the free software foundation version 3",)),
    Template("gpl-3", "under the terms of the gnu general public license version 3 as published by the free software foundation", ("gnu general public license version 3",)),
    Template("gpl-2", "gnu general public license version 2 june 1991", ("gnu general public license version 2",)),
    Template("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version", ("gnu general public license as published by the free software foundation", "either version 2")),
    Template("gpl-2", "under the terms of the gnu general public license as published by the free software foundation version 2 of the license", ("gnu general public license as published by the free software foundation version 2",)),
    Template("gpl-2", "under the terms of the gnu general public license version 2 as published by the free software foundation", ("gnu general public license version 2",)),
    Template("lgpl-3", "gnu lesser general public license version 3 29 june 2007", ("gnu lesser general public license version 3",)),
    Template("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version", ("gnu lesser general public license as published by the free software foundation", "either version 3")),
    Template("lgpl-3", "under the terms of the gnu lesser general public license as published by the free software foundation version 3 of the license", ("gnu lesser general public license as published by the free software foundation version 3",)),
    Template("lgpl-3", "under the terms of the gnu lesser general public license version 3 as published by the free software foundation", ("gnu lesser general public license version 3",)),
    Template("bsd", "bsd 3 clause license", ("bsd 3 clause license",)),
    Template("bsd", "bsd 2 clause license", ("bsd 2 clause license",)),
    Template("mpl-2", "mozilla public license version 2 0", ("mozilla public license version 2",)),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial",)),
    Template("cc-by-nc", "creative commons attribution noncommercial 4 0 international public license", ("creative commons attribution noncommercial",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    Template("cc-by-sa", "creative commons attribution sharealike 4 0 international public license", ("creative commons attribution sharealike",)),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    Template("cc-by", "licensed under a creative commons attribution 3 0 unported license", ("creative commons attribution 3",)),
    Template("cc-by", "creative commons attribution 4 0 international public license", ("creative commons attribution 4",)),
)

_FOUND = "array<struct<label:string, first_word:int, score:double, wording:string>>"
_FOUND_ARROW = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("score", pa.float64()), ("wording", pa.string())]))


def _hashes(text: str) -> np.ndarray:
    return split_words(pa.array([text]), NOT_ALPHANUMERIC, lower=True).hashes


class TemplateIndex:
    """For each of the templates' rarest words, the templates and places that hold it."""

    def __init__(self, templates: tuple[Template, ...], rare_words: int):
        self.templates = templates
        self.words = [_hashes(t.text) for t in templates]
        self.keys = [[_hashes(phrase) for phrase in t.key_phrases] for t in templates]
        held, holding = np.unique(np.concatenate([np.unique(w) for w in self.words]), return_counts=True)
        rarity = np.log((1 + len(templates)) / holding)
        postings = []
        for number, words in enumerate(self.words):
            idf = rarity[np.searchsorted(held, words)]
            postings += [(int(words[at]), number, int(at)) for at in np.lexsort((np.arange(len(words)), -idf))[:rare_words]]
        postings.sort()
        self.hashes = np.array([p[0] for p in postings], np.uint64)
        self.template = np.array([p[1] for p in postings], np.int64)
        self.at = np.array([p[2] for p in postings], np.int64)
        self.needed = np.bincount(self.template, minlength=len(templates))

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where a template may begin, which one, and how many of its rare words stand in place."""
        word = np.flatnonzero(np.isin(hashes, self.hashes))
        low, high = np.searchsorted(self.hashes, hashes[word]), np.searchsorted(self.hashes, hashes[word], "right")
        posting = np.repeat(low - np.append(0, np.cumsum(high - low)[:-1]), high - low) + np.arange(int((high - low).sum()))
        begin = np.repeat(word, high - low) - self.at[posting]
        # A template may begin before the text does; the shift keeps keys positive.
        shift = max((len(w) for w in self.words), default=0)
        keys, votes = np.unique((begin + shift) * len(self.templates) + self.template[posting], return_counts=True)
        return keys // len(self.templates) - shift, keys % len(self.templates), votes


def find_licences(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, rare_words: int = 4, least_score: float = 0.6) -> DataFrame:
    """``docs`` with ``n_words`` and ``licences`` (each statement's label, first
    word, score and template text).

    A text's words are looked up in an index of each template's ``rare_words``
    rarest words.  Words that stand as far apart as in the template vote for one
    place.  Where at least half of them agree, the score is the share of the
    template's words found in place; ``least_score`` is needed, and every key phrase
    must stand within the place.  ``first_word`` may be negative where a text begins
    within a template.  Words are runs of letters, digits and characters beyond
    ASCII, A-Z in lower case.  Null texts have no words and no licence.  Columns of
    the new names are replaced.
    """
    rest = docs.drop("n_words", "licences")
    schema = StructType(list(rest.schema.fields)).add("n_words", "long").add("licences", StructType.fromDDL(f"f {_FOUND}")["f"].dataType)
    return rest.mapInArrow(_scan(templates, rare_words, least_score), schema)


def _scan(templates: tuple[Template, ...], rare_words: int, least_score: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, rare_words)
        for block in blocks(batches):
            words = split_words(block["text"], NOT_ALPHANUMERIC, lower=True)
            found: list[list[dict]] = [[] for _ in range(block.num_rows)]
            begins, numbers, votes = index.places(words.hashes)
            likely = 2 * votes >= index.needed[numbers]
            for begin, number in zip(begins[likely].tolist(), numbers[likely].tolist(), strict=True):
                size = len(index.words[number])
                # The text that holds most of the place; words of its neighbours don't count.
                text = int(np.searchsorted(words.first, min(max(begin + size // 2, 0), len(words.hashes) - 1), "right")) - 1
                low, high = max(begin, int(words.first[text])), min(begin + size, int(words.first[text + 1]))
                part = words.hashes[low:high]
                score = float(np.mean(np.append(part == index.words[number][low - begin : high - begin], np.zeros(size - len(part), bool))))
                if score >= least_score and all(_holds(part, key) for key in index.keys[number]):
                    found[text].append({"label": templates[number].label, "first_word": begin - int(words.first[text]), "score": score, "wording": templates[number].text})
            columns = [pa.array(np.diff(words.first), pa.int64()), pa.array(found, _FOUND_ARROW)]
            yield pa.RecordBatch.from_arrays([*block.columns, *columns], [*block.schema.names, "n_words", "licences"])

    return scan


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool((phrase_hashes(words, len(phrase)) == phrase_hashes(phrase, len(phrase))[0]).any())


def licence_labels(found: str = "licences"):
    """The distinct labels of a ``licences`` column in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda f: f["label"]))), ",")
