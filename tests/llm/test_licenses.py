"""Licence statements inside longer passages."""

from __future__ import annotations

import random

import pytest

from aridity.llm.licenses import TEMPLATES, Matcher, apart, bigrams

GPL = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
       "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
       "option) any later version.")


def found(text: str) -> list[tuple[str, str]]:
    return [(s["license"], text[s["start"]:s["end"]]) for s in Matcher(TEMPLATES, 0.8).spans(text)]


@pytest.mark.parametrize(("text", "name", "passage"), [
    ("Released under the MIT License. See LICENSE for details.", "MIT", "Released under the MIT License"),
    ("2021 Jane Doe, licensed under CC BY 4.0.", "CC-BY-4.0", "licensed under CC BY 4.0"),
    ("İİ " * 50 + "it is released under the MIT License, " + "as said " * 500, "MIT", "released under the MIT License"),
])
def test_statements_within_a_line(text, name, passage):
    assert found(text) == [(name, passage)]


@pytest.mark.parametrize(("begin", "end"), [("# ", "\n"), (" * ", "\n"), ("", "\r\n"), ("// ", "\r\n")])
def test_wrapped_headers_between_other_paragraphs(begin, end):
    words = GPL.split()
    lines = ["tool - does one thing well, and then another", "", *(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)),
             "", "It is distributed in the hope that it will be useful, but without any warranty."]
    text = "".join(begin + line + end for line in lines)
    assert [name for name, _ in found(text)] == ["GPL-3.0"]


def test_every_repetition_counts():
    assert len(found("Released under the MIT License.\n" * 2000)) == 2000


@pytest.mark.parametrize("name", TEMPLATES)
def test_every_template_is_closest_to_itself(name):
    for text in TEMPLATES[name]:
        text = text.replace("{", "").replace("}", "")
        assert [n for n, _ in found(f"Copyright 2021 Jane Doe. {text} See the file for details.")] == [name]


GNU = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as "
       "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")


@pytest.mark.parametrize(("text", "name"), [
    (GNU.format("program", "General Public", "2"), "GPL-2.0"),
    (GNU.format("program", "General Public", "3"), "GPL-3.0"),
    (GNU.format("program", "Affero General Public", "3"), "AGPL-3.0"),
    (GNU.format("program", "Lesser General Public", "3"), "LGPL-3.0"),
    (GNU.format("program", "Lesser General Public", "2.1"), "LGPL-2.1"),
    (GNU.format("library", "Lesser General Public", "2.1"), "LGPL-2.1"),
    (GNU.format("library", "Library General Public", "2"), "LGPL-2.0"),
    (GNU.format("library", "General Public", "2"), "GPL-2.0"),
    (GNU.format("program", "General Public", "2").replace("2 of the License", "2"), "GPL-2.0"),
    (GNU.format("program", "General Public", "1").replace("1 of the License", "1"), "GPL-1.0-or-later"),
    ("This software is licensed under the GNU General Public License v3.", "GPL-3.0"),
    ("This software is licensed under the GNU General Public License.", "GPL-1.0-or-later"),
    (TEMPLATES["BSD-3-Clause"][1].replace("copyright holder nor", "Jane Doe Institute nor"), "BSD-3-Clause"),
    (TEMPLATES["BSD-2-Clause"][1].replace("1.", "*").replace("2.", "*"), "BSD-2-Clause"),
    (TEMPLATES["BSD-3-Clause"][1].replace("1.", "*").replace("2.", "*").replace("3.", "*"), "BSD-3-Clause"),
])
def test_similar_licences_are_told_apart(text, name):
    assert [n for n, _ in found(text)] == [name]


CC = "This work is licensed under a Creative Commons {} License."


@pytest.mark.parametrize(("text", "name"), [
    (CC.format("Attribution-NoDerivatives 4.0 International"), "CC-BY-ND-4.0"),
    (CC.format("Attribution-NonCommercial-ShareAlike 4.0 International"), "CC-BY-NC-SA-4.0"),
    (CC.format("Attribution-NonCommercial-NoDerivatives 4.0 International"), "CC-BY-NC-ND-4.0"),
    (CC.format("Attribution 3.0 Unported"), "CC-BY-3.0"),
    (CC.format("Attribution 2.5 Generic"), None),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"), ("Licensed under CC BY 2.0.", None),
    ("The text is licensed under CC0 1.0.", "CC0-1.0"),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
     "which accompanies this distribution, and is available at http://example.invalid", "EPL-1.0"),
    ("Distributed under the Boost Software License, Version 1.0.", "BSL-1.0"),
    ("Licensed under the Mozilla Public License, version 1.0.", None),
])
def test_variants_and_versions_are_never_mixed_up(text, name):
    assert [n for n, _ in found(text)] == ([name] if name else [])


def test_equals_a_search_over_all_runs():
    """Every run of words against every template, on made-up mixtures of notices and other words."""
    rng, matcher = random.Random(5), Matcher(TEMPLATES, 0.8)
    short = [t.replace("{", "").replace("}", "") for texts in TEMPLATES.values() for t in texts if len(t) < 90]
    for _ in range(60):
        words = " ".join(rng.choice(short) for _ in range(2)).split()
        for _ in range(rng.randrange(4)):
            words.insert(rng.randrange(len(words)), rng.choice(["the", "license", "4.0", "nc", "and"]))
        text = " ".join(words)
        pairs, matches = bigrams(matcher.word.findall(text.lower())), []
        for name, _, own, needed in matcher.templates:
            runs = [(2 * len(own & run) / (len(own) + len(run)), name, i, j) for i in range(len(pairs))
                    for j in range(i + 1, len(pairs) + 1) if needed <= (run := set(pairs[i:j]))]
            matches += apart([r for r in runs if r[0] >= 0.8])
        want = [(name, pytest.approx(score)) for score, name, _, _ in apart(matches)]
        assert [(s["license"], s["score"]) for s in matcher.spans(text)] == want
