"""Licence notices and texts in documents, by likeness to templates.

Every run of words, wherever it begins and ends, is compared with licence templates by the Dice
coefficient of their word bigrams in lower case. Line breaks, comment marks and punctuation do not
count. A run that is similar enough lacks only few of a template's bigrams, so it has one
of any larger selection of them: runs are tried only around such a selection of rare ones.

Licences of one family differ in few words. Templates mark those in braces: a run without them, such
as one with another version or with "NonCommercial" before the version, is no match however alike.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aridity.llm.common import documents


def _gnu(kind: str, version: str, work: str = "program") -> tuple[str, ...]:
    """Notices and standard headers of a GNU licence, for one version only or also later ones."""
    name, by = f"{{GNU {kind}}} License", "as published by the Free Software Foundation"
    terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}"
    return (f"This work is licensed under the {name}, {{version {version}}}.",
            f"This work is licensed under the {name} {{v{version}}}.",
            f"{terms} {by}, either {{version {version}}} of the License, or (at your option) any later version.",
            f"{terms} {by}, either {{version {version}}}, or (at your option) any later version.",
            f"{terms} {by}, {{version {version}}} of the License.",
            f"{terms} {{version {version}}} {by}.")


def _creative_commons(short: str, name: str, version: str, edition: str) -> tuple[str, ...]:
    """Notices of a Creative Commons licence."""
    last = name.split("-")[-1]
    return (f"Licensed under {{CC {short} {version}}}.",
            f"This work is licensed under a Creative Commons {name.removesuffix(last)}{{{last} {version}}} {edition} License.")


_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met: 1. Redistributions of source code must retain the "
        "above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in "
        "binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to "
              "endorse or promote products derived from this software without specific prior written permission. ")
_BSD_END = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR '
            "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
            "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")

#: Notices by which documents state their licence, and short licence texts.
TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the {Apache} License, Version {2.0}.",
        'Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    "AGPL-3.0": _gnu("Affero General Public", "3"),
    "BSD-2-Clause": ("Released under the BSD {2-Clause} License.", _BSD + _BSD_END),
    "BSD-3-Clause": ("Released under the BSD {3-Clause} License.", _BSD + _BSD_NAMES + _BSD_END),
    "BSL-1.0": (
        "Distributed under the {Boost} Software License, Version {1.0}.",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and "
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom "
        "the Software is furnished to do so, all subject to the following:",
    ),
    **{f"CC-{short}-{version}": _creative_commons(short, name, version, edition)
       for version, edition in (("3.0", "Unported"), ("4.0", "International"))
       for short, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"))},
    "CC0-1.0": ("Licensed under {CC0 1.0}.",
                "This work is marked with {CC0 1.0} Universal.",
                "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    "EPL-1.0": ("Licensed under the {Eclipse Public} License {1.0}.",
                "This program and the accompanying materials are made available under the terms of the {Eclipse Public} "
                "License {v1.0} which accompanies this distribution, and is available at",
                "This program and the accompanying materials are made available under the terms of the {Eclipse Public} "
                "License {1.0} which is available at"),
    "EPL-2.0": ("Licensed under the {Eclipse Public} License {2.0}.",
                "This program and the accompanying materials are made available under the terms of the {Eclipse Public} "
                "License {v2.0} which accompanies this distribution, and is available at",
                "This program and the accompanying materials are made available under the terms of the {Eclipse Public} "
                "License {2.0} which is available at"),
    # Without a version, any one applies.
    "GPL-1.0-or-later": ("This work is licensed under the {GNU General Public} License.", *_gnu("General Public", "1")),
    "GPL-2.0": _gnu("General Public", "2"),
    "GPL-3.0": _gnu("General Public", "3"),
    "ISC": ("Released under the {ISC} License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission "
            "notice appear in all copies."),
    "LGPL-2.0": _gnu("Library General Public", "2", "library"),
    "LGPL-2.1": _gnu("Lesser General Public", "2.1", "library"),
    "LGPL-3.0": (
        *_gnu("Lesser General Public", "3", "library"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of "
        "version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
    ),
    "MIT": (
        "Released under the {MIT} License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-1.1": (
        'The contents of this file are subject to the Mozilla Public License Version {1.1} (the "License"); you may '
        "not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    "MPL-2.0": (
        "Licensed under the {Mozilla Public} License, version {2.0}.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. {2.0}. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in "
        "source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
}


def bigrams(words: list[str]) -> list[tuple[str, str]]:
    """Pairs of neighbouring words."""
    return list(zip(words, words[1:]))


def apart(found: list[tuple[float, str, int, int]]) -> list[tuple[float, str, int, int]]:
    """Matches (score, name, first and last place) that do not overlap, in order of their place.
    Of overlapping ones the best counts, of equally good ones the longest."""
    chosen: list[tuple] = []
    for score, name, start, end in sorted(found, key=lambda m: (-m[0], m[2] - m[3], m[2], m[1])):
        at = bisect_left(chosen, (start,))
        if (not at or chosen[at - 1][1] < start) and (at == len(chosen) or chosen[at][0] > end):
            chosen.insert(at, (start, end, score, name))
    return [(score, name, start, end) for start, end, score, name in chosen]


class Matcher:
    """Templates as (name, number of bigrams in the longest run compared, set of bigrams, and those
    of them that a match must have)."""

    def __init__(self, templates: dict[str, tuple[str, ...]], least: float) -> None:
        self.word, self.least, self.templates = re.compile(r"\w+"), least, []
        #: For each rare bigram the templates that it may announce.
        self.rare: dict[tuple[str, str], list[int]] = defaultdict(list)
        # The smaller of two similar sets, and what they share, has at least this part of the larger.
        ratio = least / (2 - least)
        for name, texts in sorted(templates.items()):
            for text in texts:
                pairs, needed = self.template(text.lower())
                own = set(pairs)
                lacking = len(own) - ceil(len(own) * ratio - 1e-9)
                for pair in sorted(own, key=lambda p: (-len(p[0] + p[1]), p))[:lacking + 1]:
                    self.rare[pair].append(len(self.templates))
                self.templates.append((name, int(len(pairs) / ratio + 1e-9), own, needed))

    def template(self, text: str) -> tuple[list[tuple[str, str]], set[tuple[str, str]]]:
        """Bigrams of a template, and those within braces; a single word counts with the one before."""
        words, needed = [], set()
        for i, part in enumerate(re.split(r"[{}]", text)):
            own = self.word.findall(part)
            if i % 2:
                needed |= set(bigrams(own if len(own) > 1 else words[-1:] + own))
            words += own
        return bigrams(words), needed

    def runs(self, pairs: list[tuple[str, str]], places: list[int], template: int) -> Iterator[tuple]:
        """The best match from each place on, for runs that hold one of ``places``."""
        name, longest, own, needed = self.templates[template]
        strange = 2 * len(own) * (1 / self.least - 1) + 1e-9  # more other bigrams always are too many
        start = 0
        for place in places:
            start = max(start, place - longest + 1)
            while start <= place:
                best, end, seen, shared, lacking = 0.0, start, set(), 0, len(needed)
                for i in range(start, min(start + longest, len(pairs)) if pairs[start] in own else start):
                    if pairs[i] in seen:
                        continue
                    seen.add(pairs[i])
                    if pairs[i] in own:
                        shared += 1
                        lacking -= pairs[i] in needed
                        if not lacking and (score := 2 * shared / (len(own) + len(seen))) > best:
                            best, end = score, i
                    elif len(seen) - shared > strange:
                        break
                if best >= self.least:
                    yield best, name, start, end + 1
                start = end + 1 if best == 1 else start + 1

    def spans(self, text: str) -> list[dict]:
        """Matches in order of their place, none overlapping."""
        words = self.word.findall(text.lower())
        if self.rare.keys().isdisjoint(zip(words, words[1:])):
            return []
        # Lower case can be longer, so places come from the text itself.
        words = list(self.word.finditer(text))
        pairs, places = bigrams([w.group().lower() for w in words]), defaultdict(list)
        for i, pair in enumerate(pairs):
            for template in self.rare.get(pair, ()):
                places[template].append(i)
        found = [m for template, at in places.items() for m in apart(list(self.runs(pairs, at, template)))]
        return [{"license": name, "score": score, "start": words[start].start(), "end": words[end].end()}
                for score, name, start, end in apart(found)]


def license_spans(text: Column, templates: dict[str, tuple[str, ...]] | None = None,
                  least: float = 0.8) -> Column:
    """Passages of each whole text that are like a licence template: its name, the Dice
    coefficient, and start and end in characters. Empty for null and empty texts."""
    templates = templates or TEMPLATES

    @F.arrow_udf("array<struct<license: string, score: double, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        matcher = Matcher(templates, least)
        kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()),
                                   ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([matcher.spans(t.as_py() or "") for t in texts], kind)

    return scan(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licences it states, null and 0 for none: the one matched best,
    its score, and all names in alphabetical order."""
    spans = documents(spark, root).select("doc_id", license_spans(F.col("text")).alias("spans"))
    best = F.array_min(F.transform("spans", lambda s: F.struct((-s["score"]).alias("score"), s["license"].alias("license"))))
    return spans.select("doc_id", best["license"].alias("license"),
                        F.coalesce(-best["score"], F.lit(0.0)).alias("score"),
                        F.array_sort(F.array_distinct(F.col("spans.license"))).alias("licenses"), "spans")
