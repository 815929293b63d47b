"""Licence notices in texts, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]
CREATIVE_COMMONS_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# Wordings of common notices by licence: names that stand for a notice, short notices, file
# headers and the openings of full texts. What stands between asterisks tells licences and
# versions apart, so it has to be in the text word for word.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the *Apache License, Version 2.0*",
        "*Apache License 2.0*",
        "*Apache License Version 2.0*, January 2004 http://www.apache.org/licenses/ "
        "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met"
    ],
    "BSL-1.0": [
        "Distributed under the *Boost Software License, Version 1.0*",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and *accompanying documentation covered by this license*",
    ],
    "CC0-1.0": [
        "Licensed under *CC0 1.0*",
        "*CC0 1.0 Universal*",
        "To the extent possible under law, the author has dedicated all copyright and related and "
        "*neighboring rights* to this software to the public domain worldwide",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "MIT": [
        "Released under the *MIT* License",
        "Licensed under the *MIT License*",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the *Mozilla Public License, v. 2.0*",
        "*Mozilla Public License Version 2.0* 1. Definitions 1.1. Contributor means each individual or legal entity "
        "that creates, contributes to the creation of, or owns Covered Software",
    ],
    "Unlicense": ["This is free and *unencumbered software* released into the public domain"],
    "Zlib": [
        "This software is provided as-is, without any express or implied warranty. In no event will the authors be "
        "held liable for any damages arising from the use of this software"
    ],
}
TEMPLATES |= {
    name: [
        f"This work is licensed under the *GNU {kind} Public License, version {version}*",
        f"This work is licensed under the *GNU {kind} Public License v{version}*",
        f"redistribute it and/or modify it under the terms of the *GNU {kind} Public License* "
        f"as published by the Free Software Foundation, either *version {version}* of the License",
        f"redistribute it and/or modify it under the terms of the *GNU {kind} Public License version {version}* "
        "as published by the Free Software Foundation",
        f"*GNU {kind} Public License Version {version}* Copyright (C) Free Software Foundation, Inc. Everyone is permitted "
        "to copy and distribute verbatim copies of this license document, but changing it is not allowed",
        *[f"*GNU {name.split('-')[0]}{form}{version}*" for form in ("v", " v", " version ")],
    ]
    for name, kind, version in GNU
}
TEMPLATES |= {
    f"CC-{short}-{version}": [
        f"Licensed under *CC {short} {version}*",
        f"*CC {short} {version}*",
        f"This work is licensed under a Creative Commons *{long} {version}* International License",
    ]
    for short, long in CREATIVE_COMMONS
    for version in CREATIVE_COMMONS_VERSIONS
}
# Source files name their licence by its identifier in one fixed line.
for name, wordings in TEMPLATES.items():
    wordings.append(f"*SPDX-License-Identifier: {name}*")
WORDS = re.compile(r"[^\W_]+(?:\.\d+)*")
# Words too frequent anywhere to point at a notice.
COMMON = {"a", "and", "any", "are", "by", "in", "is", "of", "or", "that", "the", "this", "to", "with"}
FOUND = "array<struct<license:string,coverage:double,start:int,stop:int>>"


def plain(word: str) -> str:
    """A word as it is compared: version 3.0 is version 3."""
    return word.lower().removesuffix(".0")


def words(text: str) -> list[str]:
    return [plain(word) for word in WORDS.findall(text)]


def aligned(text: Sequence[str], template: Sequence[str]) -> list[tuple[int, int]]:
    """Matching word positions (in text, in template), ascending in both.

    Words that occur once on both sides are the anchors. The longest run of
    anchors in the same order is kept, and the gaps between them are aligned in
    the same way. A gap without anchors matches from both of its ends.
    """
    found: list[tuple[int, int]] = []
    open_gaps = [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        left, right = Counter(text[a:b]), Counter(template[c:d])
        places = {text[i]: i for i in range(a, b) if left[text[i]] == 1}
        anchors = [(places[template[j]], j) for j in range(c, d) if right[template[j]] == 1 and template[j] in places]
        chain = _longest_ascending(anchors)
        found += chain
        for (i, j), (m, n) in zip([(a - 1, c - 1), *chain], [*chain, (b, d)]) if chain else ():
            open_gaps.append((i + 1, m, j + 1, n))
    return sorted(found)


def _longest_ascending(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs that ascends in the first value, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for number, (value, _) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [number]
    chain, number = [], piles[-1] if piles else -1
    while number >= 0:
        chain.append(pairs[number])
        number = before[number]
    return chain[::-1]


class Wording:
    """The words of one template, and the bounds of the phrases that have to be there word for word."""

    def __init__(self, license: str, text: str):
        self.license, self.words = license, []
        self.phrases: list[tuple[int, int]] = []
        for number, part in enumerate(text.split("*")):
            first = len(self.words)
            self.words += words(part)
            if number % 2:
                self.phrases.append((first, len(self.words)))

    def match(self, text: list[str], place: int, word: str) -> list[tuple[int, int]]:
        """Matching positions (in text, in template) around a place where the text has the given word."""
        size = len(self.words)
        c, d = self.phrases[0] if self.phrases else (0, 0)
        a = place - self.words.index(word, c) + c if self.phrases else max(place - size, 0)
        b = a + d - c
        if a < 0 or text[a:b] != self.words[c:d]:
            return []
        first = max(a - size, 0)
        found = [(first + i, j) for i, j in aligned(text[first:a], self.words[:c])] if c else []
        found += zip(range(a, b), range(c, d))
        found += [(b + i, d + j) for i, j in aligned(text[b : (b if self.phrases else place + 1) + size], self.words[d:])]
        where = {j: i for i, j in found}
        whole = all(where.get(j, -1) - j == where.get(c, -1) - c and j in where for c, d in self.phrases for j in range(c, d))
        return found if whole else []


class Notices:
    """Finds the notices of a set of templates in a text."""

    def __init__(self, templates: dict[str, str | list[str]], coverage: float):
        self.coverage = coverage
        texts = [(name, text) for name, found in templates.items() for text in ([found] if isinstance(found, str) else found)]
        wordings = [Wording(name, text) for name, text in texts]
        uses = Counter(word for wording in wordings for word in wording.words)
        # A word of the first phrase, or the rarest words, enough that a covered notice holds at least one.
        self.signs: dict[str, list[Wording]] = {}
        for wording in wordings:
            template = wording.words
            missing = int(len(template) * (1 - coverage) + 1e-9)
            known = template[slice(*wording.phrases[0])] if wording.phrases else template
            rare = sorted(set(known), key=lambda word: (word in COMMON or word.isdigit(), uses[word], -len(word), word))
            chosen = rare[:1]
            while not wording.phrases and sum(template.count(word) for word in chosen) <= missing:
                chosen.append(rare[len(chosen)])
            for word in chosen:
                self.signs.setdefault(word, []).append(wording)

    def find(self, text: str) -> list[dict]:
        """Each licence with its best covered place: share of template words, character offsets."""
        lowered = text.lower()
        if not any(sign in lowered for sign in self.signs):
            return []
        spans = [match.span() for match in WORDS.finditer(text)]
        tokens = [plain(text[a:b]) for a, b in spans]
        best: dict[str, tuple[float, int, int]] = {}
        for place, token in enumerate(tokens):
            for wording in self.signs.get(token, ()):
                match = wording.match(tokens, place, token)
                share = len(match) / len(wording.words)
                if share >= self.coverage and match and share > best.get(wording.license, (0.0,))[0]:
                    best[wording.license] = share, spans[match[0][0]][0], spans[match[-1][0]][1]
        return [{"license": name, "coverage": x, "start": a, "stop": b} for name, (x, a, b) in sorted(best.items())]


def license_notices(
    docs: DataFrame,
    templates: dict[str, str | list[str]] = TEMPLATES,
    coverage: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(doc_id, notices) of every row of docs.

    notices lists each licence of which at least the given share of the
    words of one of its templates aligns with one place of the text, with that
    share and the character offsets of the best place. It is empty for texts without any
    notice, for empty and for null texts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(templates, coverage)
        item = [("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("stop", pa.int32())]
        for batch in batches:
            found = [notices.find(text.as_py() or "") for text in batch.column("text")]
            columns = [batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(item)))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "notices"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, notices {FOUND}")
