"""Which licence each file is under: its own notice, or that of a directory above.

Notices are found by the TF-IDF cosine of a text with standard licence texts
and of its lines, paragraphs and comment blocks with these and the usual
notices, so changed names, years and small edits do not hide them. Files
without a notice inherit the licence of the nearest directory above that has a
licence file; if that file's licence is not known, neither is theirs.
Directories, not files, are joined with the directories above them, so a
directory with very many files is one row there.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard texts, one file per licence.
TEXTS = Path(__file__).with_name("licence_texts")


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """Notices of a GNU licence; ``kind`` is empty, Lesser or Affero."""
    name = " ".join(f"GNU {kind} General Public License".split())
    terms = "you can redistribute it and/or modify it under the terms of the"
    later = f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    return (
        f"This work is licensed under the {name}, version {version}",
        f"This program is free software: {terms} {name} {later}",
        f"This program is free software; {terms} {name} version {version} as published by the Free Software Foundation.",
    )


_CC = "This work is licensed under a Creative Commons {} 4.0 International License"
_APACHE = 'the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'

#: Notices by which licences are commonly declared.
TEMPLATES = {
    "AGPL-3.0": _gnu("Affero", "3"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        f"Licensed under {_APACHE}",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work "
        f"for additional information regarding copyright ownership. The ASF licenses this file to You under {_APACHE}",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "CC-BY-4.0": (_CC.format("Attribution"), "Licensed under CC BY 4.0"),
    "CC-BY-NC-4.0": (_CC.format("Attribution-NonCommercial"), "Licensed under CC BY-NC 4.0"),
    "CC-BY-SA-4.0": (_CC.format("Attribution-ShareAlike"), "Licensed under CC BY-SA 4.0"),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related rights to this work",),
    "GPL-2.0": _gnu("", "2"),
    "GPL-3.0": _gnu("", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL-2.1": _gnu("Lesser", "2.1"),
    "LGPL-3.0": _gnu("Lesser", "3"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "proprietary": ("All rights reserved",),
}

#: Goes with many licences, so it counts only where nothing else is found.
RESERVED = "proprietary"

#: Least cosine of a notice with its template.
SIMILARITY = 0.75

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-].*)?$"

#: Licence files that say nothing known leave the files below without a licence; notice files do not.
UNKNOWN_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"

#: Licences that differ from their relatives by little text: a start of the name found, words that tell, and the name.
RELATIVES = [
    (start, re.compile(words.replace(" ", r"\W+"), re.IGNORECASE), name)
    for start, words, name in [
        ("BSD", "all advertising materials", "BSD-4-Clause"),
        ("BSD", "endorse or promote", "BSD-3-Clause"),
        ("BSD", "must reproduce the above copyright", "BSD-2-Clause"),
        ("GPL-3", "GNU Affero General Public License version 3", "AGPL-3.0"),
        ("ISC", "provided that the above copyright", "ISC"),
        ("ISC", "with or without fee is hereby granted", "0BSD"),
    ]
]

_CREATIVE = re.compile(
    r"\b(?:Attribution|CC[ -]BY)((?:-NonCommercial|-NC)?)((?:-ShareAlike|-SA|-NoDerivatives|-NoDerivs|-ND)?)[\s-]+(\d\.\d)\b", re.IGNORECASE
)
_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+-]+\)*)*)")
_TERM = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


class Matcher:
    """The nearest template of a piece of text, by cosine of TF-IDF vectors.

    Each template is looked at only for pieces that hold one of its anchors,
    terms without which the cosine cannot reach ``SIMILARITY``.
    """

    def __init__(self, templates: Iterable[tuple[str, list[str]]]):
        counts = [(name, Counter(terms)) for name, terms in templates]
        spread = Counter(term for _, terms in counts for term in terms)
        self.rare = 1 + math.log(1 + len(counts))
        self.idf = {term: 1 + math.log((1 + len(counts)) / (1 + n)) for term, n in spread.items()}
        self.templates = [(name, self._unit(terms)) for name, terms in counts]
        self.anchors: dict[str, list[int]] = {}
        for i, (_, weights) in enumerate(self.templates):
            rest = 1.0
            for term in sorted(weights, key=lambda t: (-len(t), t)):  # long words are rare in other texts
                if rest < SIMILARITY**2 - 1e-9:
                    break
                self.anchors.setdefault(term, []).append(i)
                rest -= weights[term] ** 2
        self.anchor_terms = frozenset(self.anchors)

    def _unit(self, terms: Counter) -> dict[str, float]:
        weights = {t: (1 + math.log(n)) * self.idf.get(t, self.rare) for t, n in terms.items()}
        norm = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / norm for t, w in weights.items()}

    def nearest(self, terms: list[str]) -> tuple[float, str]:
        if self.anchor_terms.isdisjoint(terms):
            return 0.0, ""
        own = self._unit(Counter(terms))
        near = {i for t in self.anchor_terms.intersection(own) for i in self.anchors[t]}
        return max((sum(own[t] * weights[t] for t in own.keys() & weights.keys()), name) for name, weights in (self.templates[i] for i in near))


def _terms(text: str) -> list[list[str]]:
    return [_TERM.findall(line) for line in text.lower().split("\n")]


def _names_owner(terms: list[str]) -> bool:
    """Whether a line says who holds the copyright, which differs from file to file."""
    return terms[:1] in (["copyright"], ["c"]) and (terms[1:2] == ["c"] or terms[-1] == "reserved" or any(t[:4].isdigit() for t in terms))


class Notices:
    """The licence that a text declares."""

    def __init__(self, templates: dict[str, str | tuple[str, ...]] | None = None):
        notices = [(name, text) for name, texts in (templates or TEMPLATES).items() for text in ([texts] if isinstance(texts, str) else texts)]
        self.notices = Matcher((name, _TERM.findall(text.lower())) for name, text in notices)
        texts = [] if templates else sorted(TEXTS.glob("*.txt"))
        self.texts = Matcher((path.stem, self._body(_terms(path.read_text()))) for path in texts)

    @staticmethod
    def _body(lines: Iterable[list[str]]) -> list[str]:
        return list(chain.from_iterable(line for line in lines if not _names_owner(line)))

    def find(self, text: str) -> tuple[float, str]:
        """Similarity and name of the licence; a similarity below ``SIMILARITY`` is no match."""
        if stated := _SPDX.search(text):
            return 1.0, re.sub(r"-only\b|-or-later\b|\+", "", stated[1])
        lines = _terms(text)
        best = self.texts.nearest(self._body(lines))
        if best[0] < SIMILARITY:
            best = max(self._pieces(text, lines), key=lambda x: (x[0] >= SIMILARITY and x[1] != RESERVED, *x), default=(0.0, ""))
        return best[0], self._relative(best[1], text) if best[0] >= SIMILARITY else best[1]

    def _pieces(self, text: str, lines: list[list[str]]) -> Iterator[tuple[float, str]]:
        for line in lines:
            # of a line with an owner's name, only the words around the name count
            yield self.notices.nearest([t for t in line if t in self.notices.idf and t != "copyright"] if _names_owner(line) else line)
        for _, run in groupby(lines, bool):
            if len(paragraph := list(run)) > 1:
                yield self.notices.nearest(self._body(paragraph))
        for _, run in groupby(zip(text.split("\n"), lines, strict=False), lambda x: bool(x[0].strip())):
            if 1 < len(block := [line for _, line in run]) < len(lines):
                yield self.texts.nearest(self._body(block))

    @staticmethod
    def _relative(name: str, text: str) -> str:
        if name.startswith("CC-BY") and (title := _CREATIVE.search(text)):
            trade, change = title[1].lower(), title[2].lower()
            return "CC-BY" + "-NC" * bool(trade) + ("-SA" if change in ("-sharealike", "-sa") else "-ND" * bool(change)) + f"-{title[3]}"
        return next((other for start, words, other in RELATIVES if name.startswith(start) and words.search(text)), name)


def scan_licences(files: DataFrame, path_column: str = "path", text_column: str = "text", templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """Add ``licence``, ``similarity`` and ``declared_in`` to each file.

    ``declared_in`` is the file's own path, or the directory whose licence it
    inherits. Files under no licence have nulls in all three; so has a null
    path or text without a notice above it. Of several licence files in one
    directory the best match counts, ties going to the last licence by name;
    "all rights reserved" counts only if none says more. A directory whose
    licence files name no known licence hides those of the directories above.
    ``templates`` replaces the notices and standard texts known here.
    Other columns stay, except for ones with these names, which are replaced.
    """
    notices = Notices(templates)
    files = files.drop("licence", "similarity", "declared_in")
    names = files.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in files.schema)}, licence string, similarity double"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [notices.find(text or "") for text in batch.column(text_column).to_pylist()]
            found = [(name, score) if score >= SIMILARITY else (None, None) for score, name in found]
            added = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*names, "licence", "similarity"])

    path = F.col(path_column)
    scanned = files.mapInArrow(scan, schema).drop(text_column).withColumn("folder", F.regexp_replace(path, "/?[^/]*$", "")).checkpoint()
    file = F.element_at(F.split(path, "/"), -1)
    known = F.col("licence").isNotNull()
    given = F.when(known, F.struct("licence", "similarity"))
    declared = (
        scanned.where(F.when(known, file.rlike(LICENCE_FILE)).otherwise(file.rlike(UNKNOWN_FILE)))
        .groupBy(F.col("folder").alias("above"))
        .agg(F.max_by(given, F.when(known, F.struct(F.col("licence") != RESERVED, "similarity", "licence"))).alias("given"))
    )
    parts = F.split("folder", "/")
    folders = scanned.select("folder").where("folder is not null").distinct()
    above = folders.withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(parts)))).withColumn(
        "above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/")
    )
    nearest = above.join(declared, "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), "depth").alias("near"))
    return scanned.join(nearest, "folder", "left").select(
        *(F.col(f"`{c}`") for c in names if c != text_column),
        F.coalesce("licence", "near.given.licence").alias("licence"),
        F.coalesce("similarity", "near.given.similarity").alias("similarity"),
        F.when(known, path).when(F.col("near.given").isNotNull(), F.col("near.above")).alias("declared_in"),
    )
