"""Find the licence of every file: by its own notice, else by the nearest directory that states one."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.common import stored, texts_of


def _gnu(kind: str, version: str, date: str) -> tuple[str, ...]:
    name = f"GNU {kind}General Public License"
    return (
        f"This work is licensed under the {name}, version {version}",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation, either version {version} of the License",
        f"{name} Version {version}, {date}",
    )


def _commons(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0",
        f"This work is licensed under a Creative Commons {name} 4.0 International License",
    )


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met"
)
BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
)

# The notices by which common licences are stated in file headers and licence files. Close
# relatives are all listed, since a notice goes to the nearest.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without restriction, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions",
    ),
    "GPL-3.0": _gnu("", "3", "29 June 2007"),
    "GPL-2.0": _gnu("", "2", "June 1991"),
    "LGPL-3.0": _gnu("Lesser ", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "February 1999"),
    "AGPL-3.0": _gnu("Affero ", "3", "19 November 2007"),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        BSD,
        " ".join((BSD, *BSD_CLAUSES)),
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", " ".join((BSD, *BSD_CLAUSES[:2]))),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": (
        "Creative Commons CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights "
        "to this work",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "CC-BY-4.0": _commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)([.-][^/]*)?$"
TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
SENTENCE = re.compile(r"\n|(?<=[.!?;])\s")
# Comment marks made of letters; all others hold no terms.
COMMENT = re.compile(r"(?im)^[ \t]*(?:dnl|rem|c)[ \t]+")
# Terms are counted in this many hashed slots, which bounds the weights that tasks share.
SLOTS = 1 << 18
LEAST_COSINE = 0.75
# A notice that goes on where another ends is preferred to it unless it is further off than this.
NEARLY = 0.05


def terms_of(text: str) -> list[str]:
    return TERM.findall(text.lower())


def slot(term: str) -> int:
    return zlib.crc32(term.encode("utf-8", "surrogatepass")) % SLOTS


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequencies of all terms over the whole corpus, one for each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, known = np.zeros(SLOTS, np.int64), {}
        texts = 0
        for batch in batches:
            for text in batch["text"]:
                slots = set()
                for term in set(terms_of(text)):
                    if (at := known.get(term)) is None:
                        if len(known) >= SLOTS:
                            known.clear()
                        at = known[term] = slot(term)
                    slots.add(at)
                seen[list(slots)] += 1
                texts += 1
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": np.append(used, -1), "n": np.append(seen[used], texts)})

    totals = docs.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = dict(totals.toLocalIterator())
    n = found.pop(-1, 0)
    weights = np.full(SLOTS, math.log(1 + n) + 1, np.float32)
    if found:
        at = np.fromiter(found, np.int64, len(found))
        weights[at] = np.log((1 + n) / (1 + np.fromiter(found.values(), np.float64, len(found)))) + 1
    return weights


class Templates:
    """Licence notices as sparse TF-IDF vectors."""

    def __init__(self, weights: np.ndarray, least: float):
        self.weights, self.least = weights, least
        self.vectors = [(name, self.vector(terms_of(s))) for name, notices in NOTICES.items() for s in notices]
        self.longest = 2 * max(len(terms_of(s)) for notices in NOTICES.values() for s in notices)
        # Notices that begin with all of another notice, such as three clauses after two.
        terms = [terms_of(s) for notices in NOTICES.values() for s in notices]
        self.longer = [[k for k, b in enumerate(terms) if len(b) > len(a) and b[: len(a)] == a] for a in terms]
        # The notices that hold a term, each with the term's part in its vector.
        self.shares: dict[str, list[tuple[int, float]]] = {}
        for k, (_, vector) in enumerate(self.vectors):
            for term, weight in vector.items():
                self.shares.setdefault(term, []).append((k, weight))
        # A passage that is near enough to a notice shares one of its heavier terms: the
        # lighter ones together are shorter than the least cosine.
        self.telling: set[str] = set()
        for _, vector in self.vectors:
            light = 0.0
            for term, weight in sorted(vector.items(), key=lambda x: x[1]):
                light += weight * weight
                if light >= least * least:
                    self.telling.add(term)

    def vector(self, terms: Iterable[str]) -> dict[str, float]:
        raw = {t: n * float(self.weights[slot(t)]) for t, n in Counter(terms).items()}
        norm = math.sqrt(sum(w * w for w in raw.values())) or 1.0
        return {t: w / norm for t, w in raw.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        """The licence whose notice is nearest to any passage of ``text``, and their cosine.

        A passage is a line or sentence, or several in a row, since notices are wrapped. One of
        several has at most twice as many terms as the longest notice.
        """
        tops = [0.0] * len(self.vectors)
        if self.telling.isdisjoint(terms_of(text)):
            return None, 0.0
        pieces = [terms for piece in SENTENCE.split(COMMENT.sub("", text)) if (terms := terms_of(piece))]
        # A passage that begins or ends with a piece foreign to all notices is further from them than without it.
        akin = [not self.shares.keys().isdisjoint(terms) for terms in pieces]
        known: dict[str, float] = {}
        for first in (i for i, near in enumerate(akin) if near):
            counts, square, size, told = Counter(), 0.0, 0, False
            dots = [0.0] * len(self.vectors)
            for at in range(first, len(pieces)):
                size += len(pieces[at])
                if at > first and size > self.longest:
                    break
                for term in pieces[at]:
                    if (weight := known.get(term)) is None:
                        weight = known[term] = float(self.weights[slot(term)])
                    square += (2 * counts[term] + 1) * weight * weight
                    counts[term] += 1
                    for k, share in self.shares.get(term, ()):
                        dots[k] += weight * share
                    told = told or term in self.telling
                if not (told and akin[at]):
                    continue
                norm = math.sqrt(square)
                tops = [max(top, dot / norm) for top, dot in zip(tops, dots)]
        top = max(tops)
        if top < self.least:
            return None, 0.0
        best = next(k for k, cosine in enumerate(tops) if cosine >= top - 1e-9)
        while further := [k for k in self.longer[best] if tops[k] >= top - NEARLY]:
            best = max(further, key=lambda k: tops[k])
        return self.vectors[best][0], top


def own_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``doc_id``, ``path``, and the ``licence`` that the file's own text states, with the ``cosine``."""
    docs = texts_of(files, "path")
    weights = files.sparkSession.sparkContext.broadcast(term_weights(docs))

    @F.pandas_udf("licence string, cosine double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        templates = Templates(weights.value, least)
        for texts in batches:
            yield pd.DataFrame([templates.best(t) for t in texts], columns=["licence", "cosine"])

    return docs.select("doc_id", "path", match("text").alias("_own")).select("doc_id", "path", "_own.*")


def licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """The licence of every file of ``files`` (``doc_id``, ``text``, ``path`` with ``/``).

    Returns ``doc_id``, ``path``, ``licence``, ``cosine``, and ``stated_in``: the file's own
    path, or the directory whose licence file it inherits from. That is the nearest
    directory above the file with a recognised licence file. If such a directory has
    several, the smallest licence name wins. ``licence`` is null if nothing applies, as for
    a null path without a notice of its own. Every input row gives one row.
    """
    own = stored(own_licences(files, least), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    own = own.withColumn("folder", folder)
    stated = (
        own.where(F.col("licence").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("above")).agg(F.min("licence").alias("inherited"))
    )
    # Inheritance is settled once for each directory, however many files it holds.
    parts = F.split("folder", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = own.where("folder is not null").select("folder").distinct().select(
        "folder", F.explode(F.array_distinct(ancestors)).alias("above")
    )
    nearest = above.join(stated, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("from")
    )
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("licence", "from.inherited").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("cosine")).alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("from.above")).alias("stated_in"),
    )
