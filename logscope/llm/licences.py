"""Finding licence statements by their likeness to licence templates."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. "
)
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. "
)
BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF "
    "THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _gnu_notice(licence: str, version: str, thing: str = "program") -> str:
    return (
        f"This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {licence} as "
        f"published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
    )


def _full_text(name: str) -> str:
    return files("logscope.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")


#: Usual wordings by licence, from one sentence to the full text; a text needs to match one of them.
TEMPLATES = {
    "AGPL-3.0": [
        "GNU Affero General Public License Version 3, 19 November 2007",
        "Licensed under the GNU Affero General Public License, version 3.",
        _gnu_notice("Affero General Public License", "3"),
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        _full_text("Apache-2.0"),
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", BSD_START, BSD_START + BSD_END],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        BSD_START + BSD_THIRD,
        BSD_START + BSD_THIRD + BSD_END,
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        _gnu_notice("General Public License", "2"),
        _full_text("GPL-2.0"),
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        _full_text("GPL-3.0"),
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        _gnu_notice("Lesser General Public License", "2.1", "library"),
        _full_text("LGPL-2.1"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        _gnu_notice("Lesser General Public License", "3", "library"),
        _full_text("LGPL-3.0"),
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        _full_text("MPL-2.0"),
    ],
}
WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
#: What ends a line, a sentence and a paragraph.
ENDS = [re.compile(end) for end in (r"\n", r"[.!?]\s+", r"\n[^\S\n]*\n")]


def bigrams(text: str) -> set[tuple[str, str]]:
    """Pairs of neighbouring words, without case and punctuation."""
    words = WORDS.findall(text.lower())
    return set(zip(words, words[1:]))


class TemplateIndex:
    """Templates by number of bigrams, so that only those of a possible size are compared."""

    def __init__(self, templates: Mapping[str, list[str]], least: float):
        self.least = least
        self.entries = sorted((len(pairs), name, pairs) for name, texts in templates.items() for t in texts if (pairs := bigrams(t)))
        self.sizes = [size for size, _, _ in self.entries]
        # The Dice coefficient of sets of sizes a <= b is at most 2a / (a + b); rounding may not cost a match.
        self.ratio = least / (2 - least) * (1 - 1e-9)
        self.longest = int(max(self.sizes, default=0) / self.ratio)
        self.having = defaultdict(list)
        for k, (_, _, own) in enumerate(self.entries):
            for pair in own:
                self.having[pair].append(k)

    def best(self, text: str) -> tuple[float, str] | None:
        """The likest template with a coefficient of at least ``least``; ties go to the first name."""
        return self._best(bigrams(text))

    def _best(self, pairs: set[tuple[str, str]]) -> tuple[float, str] | None:
        if not pairs or len(pairs) > self.longest:
            return None
        first, last = bisect_left(self.sizes, len(pairs) * self.ratio), bisect_right(self.sizes, len(pairs) / self.ratio)
        found = [(-2 * len(pairs & own) / (len(pairs) + size), name) for size, name, own in self.entries[first:last]]
        found = [x for x in found if -x[0] >= self.least]
        return (-min(found)[0], min(found)[1]) if found else None

    def _windows(self, pairs: list[tuple[str, str]], k: int) -> Iterator[tuple[float, str, int, int]]:
        """The likest stretch of template ``k``'s size in each run of stretches that are like it."""
        size, name, own = self.entries[k]
        inside, shared, run = Counter(), 0, []
        for end, pair in enumerate(pairs, 1):
            inside[pair] += 1
            shared += inside[pair] == 1 and pair in own
            if end > size:
                gone = pairs[end - size - 1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                    shared -= gone in own
            dice = 2 * shared / (len(inside) + size)
            if dice >= self.least:
                run.append((-dice, name, max(0, end - size), end))
            elif run:
                yield min(run)
                run = []
        if run:
            yield min(run)

    def statements(self, text: str) -> list[tuple[float, str]]:
        """``(coefficient, licence)`` of each statement in ``text``; where several overlap, the likest counts."""
        words = list(WORDS.finditer(text.lower()))
        pairs = [(a[0], b[0]) for a, b in zip(words, words[1:])]
        hits = [i for i, pair in enumerate(pairs) if pair in self.having]
        if not hits:
            return []
        seen = Counter(k for pair in {pairs[i] for i in hits} for k in self.having[pair])
        likely = [k for k, n in seen.items() if n >= self.sizes[k] * self.ratio]
        found = [x for k in likely for x in self._windows(pairs, k)] if likely else []
        starts = [w.start() for w in words]
        for a, b in passages(text.lower()) if likely else ():
            first, last = bisect_left(starts, a), bisect_left(starts, b) - 1
            if bisect_left(hits, first) < bisect_left(hits, last) and (m := self._best(set(pairs[first:last]))):
                found.append((-m[0], m[1], first, last))
        kept: list[tuple[float, str, int, int]] = []
        for x in sorted(set(found)):
            if all(x[3] <= y[2] or y[3] <= x[2] for y in kept):
                kept.append(x)
        return [(-x[0], x[1]) for x in kept]


def passages(text: str) -> Iterator[tuple[int, int]]:
    """Where the lines, sentences and paragraphs of a text lie, and all of it."""
    for end in ENDS:
        cuts = [m.end() for m in end.finditer(text)]
        if cuts:
            yield from zip([0, *cuts], [*cuts, len(text)])
    yield 0, len(text)


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, list[str]] = TEMPLATES,
    least: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs`` its id, ``licences`` (sorted names), and the best ``licence`` with its ``dice``.

    Every line, sentence, paragraph and whole text is compared with the templates,
    and every stretch of words as long as a template. Texts without a licence, and NULL ones, have an empty list and NULLs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates, least)
        for batch in batches:
            found = [index.statements(t or "") for t in batch.column(1).to_pylist()]
            best = [min(((-score, name) for score, name in f), default=(None, None)) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([sorted({name for _, name in f}) for f in found], pa.list_(pa.string())),
                    pa.array([name for _, name in best], pa.string()),
                    pa.array([None if score is None else -score for score, _ in best], pa.float64()),
                ],
                [id_col, "licences", "licence", "dice"],
            )

    source = docs.select(F.col(id_col), F.col(text_col))
    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"`{id_col}` {kind}, licences array<string>, licence string, dice double")
