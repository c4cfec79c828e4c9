"""Finding licence notices with a positional index of rare template words.

Templates are the opening or key sentences of common licences; full names and
their usual short forms count wherever they stand.  The index maps
each template word to its places.  In a text, only words that some template
holds are looked at; those that the corpus uses least (highest IDF) propose an
alignment of a template, the other template words vote by relative position,
and an alignment counts once its mandatory phrases stand in the text.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.wordscan import ALNUM, find_words, hash_text, slices

# Phrases that settle a label wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, wording and mandatory phrases of common licence notices.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license", ["apache license"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license"]),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["hereby granted free of charge"]),
    ("mit", "released under the mit license", ["mit license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ["source and binary forms"]),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", ["gnu general public license", "version 3"]),
    ("gpl-2.0", "this work is licensed under the gnu general public license version 2", ["gnu general public license", "version 2"]),
    ("lgpl", "licensed under the gnu lesser general public license", ["lesser general public license"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc0", "to the extent possible under law the author has waived all copyright and related rights", ["waived all copyright"]),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights", ["dedicated the work to the public domain"]),
    *(
        (f"{label}-{version}.0", f"under the terms of the gnu {name} public license as published by the free software foundation either version {version} of the license or at your option any later version", [f"gnu {name} public license", f"version {version}"])
        for label, name, version in [("gpl", "general", 2), ("gpl", "general", 3), ("agpl", "affero general", 3)]
    ),
    *(
        ("isc", f"permission to use copy modify {joined} distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", ["distribute this software for any purpose", "granted provided that the above copyright notice"])
        for joined in ("and", "and or")
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", ["free and unencumbered software"]),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", ["in no event will the authors be held liable"]),
    ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", ["any person or organization obtaining a copy"]),
]


def licence_names() -> dict[str, str]:
    """Names of licences, each with its label; where one begins another, the longer counts."""
    names = {
        "apache-2.0": ["apache license 2 0", "apache license version 2 0", "apache license v2 0", "apache 2 0 license", "apache 2 0"],
        "mit": ["mit license", "mit licensed", "expat license"],
        "bsd": ["bsd license", "bsd style license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
        "lgpl": ["gnu lesser general public license", "gnu library general public license", "gnu lgpl", "lgplv2", "lgplv3", "lgpl 2 1", "lgpl 3"],
        "agpl-3.0": ["gnu affero general public license", "gnu agpl", "agplv3", "agpl 3"],
        "gfdl": ["gnu free documentation license"],
        "isc": ["isc license"],
        "unlicense": ["the unlicense", "unlicense org"],
        "zlib": ["zlib license"],
        "bsl-1.0": ["boost software license"],
        "artistic-2.0": ["artistic license 2 0"],
        "ofl-1.1": ["sil open font license"],
        "cddl-1.0": ["common development and distribution license"],
        "cc0": ["cc0", "creative commons zero"],
    }
    for version in (2, 3):
        written = [f"{version}", f"v{version}", f"v {version}", f"version {version}"]
        names[f"gpl-{version}.0"] = [f"{name} {v}" for name in ("gnu general public license", "gnu gpl", "gpl") for v in written] + [f"gplv{version}", f"version {version} of the gnu general public license"]
    for label, name, short, versions in [("mpl", "mozilla public license", "mpl", ("1 1", "2 0")), ("epl", "eclipse public license", "epl", ("1 0", "2 0"))]:
        for version in versions:
            names[f"{label}-{version.replace(' ', '.')}"] = [f"{n} {v}{version}" for n in (name, short) for v in ("", "v", "v ", "version ")]
    terms = {"nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}
    for kind in ([], ["sa"], ["nc"], ["nd"], ["nc", "sa"], ["nc", "nd"]):
        full = [" ".join(words) for words in product(["creative commons attribution"], *(terms[t] for t in kind))]
        names["-".join(["cc-by", *kind])] = [*full, " ".join(["cc by", *kind])]
    identifiers = {"mit": "mit", "bsd": "bsd", "isc": "isc", "unlicense": "unlicense", "zlib": "zlib", "bsl-1.0": "bsl 1 0"}
    for label, identifier in identifiers.items():
        names[label].append(f"spdx license identifier {identifier}")
    return {name: label for label, all_names in names.items() for name in all_names}


NAMES = licence_names()
RARE_WORDS = 4
COVERAGE = 0.6


@dataclass
class LicenceIndex:
    """Template postings, word weights and phrases, all keyed by word hash."""

    known: np.ndarray
    weight: dict[int, float]
    postings: dict[int, list[tuple[int, int]]]
    templates: list[tuple[str, list[int], list[list[int]]]]
    phrases: list[tuple[str, list[int]]]
    names: dict[int, list[tuple[str, list[int]]]]

    @classmethod
    def build(cls, used_by: dict[str, int], total: int) -> LicenceIndex:
        """``used_by`` counts the texts that hold each template word, out of ``total`` texts."""
        hashed = {w: hash_text(w) for w in template_words()}
        postings: dict[int, list[tuple[int, int]]] = defaultdict(list)
        templates = []
        for number, (label, wording, mandatory) in enumerate(TEMPLATES):
            words = [hashed[w] for w in wording.split()]
            for place, word in enumerate(words):
                postings[word].append((number, place))
            templates.append((label, words, [[hashed[w] for w in p.split()] for p in mandatory]))
        names: dict[int, list[tuple[str, list[int]]]] = defaultdict(list)
        for name in sorted(NAMES, key=lambda n: -len(n.split())):
            words = [hashed[w] for w in name.split()]
            names[words[0]].append((NAMES[name], words))
        return cls(
            known=np.array(sorted(hashed.values()), np.uint64),
            weight={h: math.log((total + 1) / (used_by.get(w, 0) + 1)) + 1e-6 for w, h in hashed.items()},
            postings=dict(postings),
            templates=templates,
            phrases=[(label, [hashed[w] for w in phrase.split()]) for phrase, label in PHRASES.items()],
            names=dict(names),
        )

    def anchors(self) -> set[int]:
        """Words of which every text with a notice holds one: the rarest that each template or name requires."""
        required = [[w for phrase in mandatory for w in phrase] for _, _, mandatory in self.templates]
        required += [words for same_start in self.names.values() for _, words in same_start]
        return {min(words, key=lambda w: (-self.weight[w], w)) for words in required}

    def notices(self, places: list[int], words: list[int]) -> dict[str, float]:
        """Labels found among the template words of one text, each with its best coverage."""
        at = dict(zip(places, words))
        by_word = defaultdict(list)
        for place, word in at.items():
            by_word[word].append(place)
        found: dict[str, float] = {}
        for first in self.names.keys() & by_word.keys():
            for place in by_word[first]:
                named = next((label for label, name in self.names[first] if all(at.get(place + k) == w for k, w in enumerate(name))), None)
                if named:
                    found[named] = 1.0
        tried = set()
        # A template's own rarest words that the text holds propose where it starts.
        for number, (label, wording, mandatory) in enumerate(self.templates):
            if any(w not in by_word for phrase in mandatory for w in phrase):
                continue
            present = sorted({w for w in wording if w in by_word}, key=lambda w: (-self.weight[w], w))[:RARE_WORDS]
            whole = sum(self.weight[w] for w in wording)
            for word in present:
                for owner, offset in self.postings[word]:
                    if owner != number:
                        continue
                    for place in by_word[word]:
                        start = place - offset
                        if (number, start) in tried:
                            continue
                        tried.add((number, start))
                        share = sum(self.weight[w] for k, w in enumerate(wording) if at.get(start + k) == w) / whole
                        if share >= COVERAGE and share > found.get(label, 0) and all(
                            any(all(at.get(p + k) == w for k, w in enumerate(phrase)) for p in range(start, start + len(wording))) for phrase in mandatory
                        ):
                            found[label] = share
        return found


def template_words() -> list[str]:
    """Every word of the templates, names and phrases."""
    return sorted({w for _, wording, mandatory in TEMPLATES for t in (wording, *mandatory) for w in t.split()} | {w for p in (*PHRASES, *NAMES) for w in p.split()})


def build_index(docs: DataFrame, text_col: str = "text") -> LicenceIndex:
    """The index with word rarity counted over all texts."""
    names = {hash_text(w): w for w in template_words()}
    known = np.array(sorted(names), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, data, at in slices(batch.column(0)):
                words = find_words(data, at, ALNUM)
                hashes = words.hashes()
                spot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[spot] == hashes
                pairs = np.unique(words.row[hit] * len(known) + spot[hit])
                for k, n in enumerate(np.bincount(pairs % len(known), minlength=len(known)).tolist()):
                    used[names[int(known[k])]] += n
        used[""] = rows
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.string()), pa.array(used.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    used = {r["word"]: r["n"] for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return LicenceIndex.build(used, used.get("", 0))


def licence_scan(text: str | Column, index: LicenceIndex) -> Column:
    """Licence findings of a text column, over whole texts.

    A struct of ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels``, ``labels`` (with those of matched templates and names;
    both distinct, sorted and comma-joined) and ``score`` (1 for a fixed
    phrase, else the best template coverage, else 0).  Null and empty texts
    have no words.
    """
    kind = "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: string, labels: string, score: double>"
    # Texts without any of these words need no closer look.
    rare = np.array(sorted(index.anchors()), np.uint64)

    @F.arrow_udf(kind)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows: list[dict] = []
            for low, high, data, at in slices(texts):
                words = find_words(data, at, ALNUM)
                hashes = words.hashes()
                spot = np.minimum(np.searchsorted(index.known, hashes), len(index.known) - 1)
                hit = index.known[spot] == hashes
                starts: dict[int, list[tuple[int, str]]] = defaultdict(list)
                for label, phrase in index.phrases:
                    n = len(hashes) - len(phrase) + 1
                    if n <= 0:
                        continue
                    same = words.row[:n] == words.row[len(phrase) - 1 :]
                    for k, word in enumerate(phrase):
                        same &= hashes[k : k + n] == np.uint64(word)
                    for i in np.flatnonzero(same).tolist():
                        row = int(words.row[i])
                        starts[row].append((i - int(words.first[row]), label))
                hits = np.flatnonzero(hit)
                bounds = np.searchsorted(hits, words.first)
                worth = {*words.row[hits[np.isin(hashes[hits], rare)]].tolist()}
                for row in range(high - low):
                    places = sorted(starts.get(row, ()))
                    base = {label for _, label in places}
                    found: dict[str, float] = {}
                    if row in worth:
                        own = hits[bounds[row] : bounds[row + 1]]
                        found = index.notices((own - words.first[row]).tolist(), hashes[own].tolist())
                    rows.append(
                        {
                            "n_words": int(words.first[row + 1] - words.first[row]),
                            "n_base": len(places),
                            "first_word": places[0][0] if places else None,
                            "last_word": places[-1][0] if places else None,
                            "base_labels": ",".join(sorted(base)),
                            "labels": ",".join(sorted(base | found.keys())),
                            "score": 1.0 if places else min(1.0, max(found.values(), default=0.0)),
                        }
                    )
            yield pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]))

    return scan(text)
