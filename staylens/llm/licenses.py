"""License notices found by conditional compression.

A text compresses better when the compressor already knows similar wording.
Every sentence or line that speaks of a license is compressed alone and again
with each license's wording as a raw dictionary; licenses are ranked by the
bytes saved.  For the ones that save enough, best first, the neighbouring lines
and sentences that complete a notice are added, as notices are often wrapped
over several lines or hold full stops of their own.  The license counts only if
the wording confirms it: nearly all words must match one of its notices, and
names and version numbers must match exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession

from staylens.llm.text import read_documents

# Usual notices of each license.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}
# Names under which short statements refer to a license, and how they are put.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "GPL-2.0": ("GNU General Public License v2", "GNU General Public License v2.0", "GPL-2.0", "GPLv2"),
    "GPL-3.0": ("GNU General Public License v3", "GNU General Public License v3.0", "GPL-3.0", "GPLv3"),
    "ISC": ("ISC License", "ISC"),
    "MIT": ("MIT License", "MIT"),
    "MPL-2.0": ("Mozilla Public License 2.0", "MPL-2.0"),
}
STATEMENTS = ("Licensed under the {}.", "Released under the {}.", "This project is licensed under the {}.",
              "Distributed under the terms of the {}.", "SPDX-License-Identifier: {}")
CANDIDATE = re.compile(r"licen[sc]e|public domain|permission|redistribut|warrant(?:y|ies)", re.IGNORECASE)
SENTENCE = re.compile(r"[^\n]+?(?:[.:;](?=\s|$)|(?=\n|$))|\n")
LINE_START = re.compile(r"\s*\n[^\w\n]*")  # a line break with the next line's indent or comment marks
WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
# Words that can differ without changing which license a notice names.
LOOSE = frozenset("a an and as by code content distributed document file identifier in is it license licensed of or page program project released "
                  "software source spdx terms text the this under v version work you".split())
LEVEL = 3
LEAST_SAVING = 0.25      # share of the compressed size that the right dictionary saves
MOST_DIFFERENT = 0.34    # words missing or added, against the notice's words


class LicenseMatcher:
    """Ranks and confirms licenses for one block of text at a time."""

    def __init__(self) -> None:
        wordings = {name: [*notices, *[s.format(n) for n in NAMES[name] for s in STATEMENTS]] for name, notices in NOTICES.items()}
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.known = {name: zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(
            "\n".join(notices).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)) for name, notices in wordings.items()}
        self.words = {name: [WORD.findall(n.lower()) for n in notices] for name, notices in wordings.items()}
        self.telling = {name: sorted({tuple(telling_words(w)) for w in own}, key=lambda t: (-len(t), t))
                        for name, own in self.words.items()}
        self.ranked: dict[str, list[tuple[float, str]]] = {}
        self.seen: dict[str, tuple[str, float, list[str]] | None] = {}

    def rank(self, block: str) -> list[tuple[float, str]]:
        """(share of bytes saved, license), most first; ties by name."""
        data = block.encode()
        alone = len(self.plain.compress(data))
        return sorted(((1 - len(c.compress(data)) / alone, name) for name, c in self.known.items()),
                      key=lambda x: (-x[0], x[1]))

    def differences(self, block: str, name: str) -> tuple[float, list[str]]:
        """Share and list of differing words against the license's closest notice."""
        words, found = WORD.findall(block.lower()), []
        for notice in self.words[name]:
            steps = SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
            changed = [w for kind, a, b, c, d in steps if kind != "equal" for w in notice[a:b] + words[c:d]]
            found.append((len(changed) / len(notice), changed))
        return min(found)

    def match(self, block: str) -> tuple[str, float, list[str]] | None:
        """The confirmed license of a block, the share of bytes it saves and its wording differences."""
        for saving, name in self.rank(block):
            if saving < LEAST_SAVING:
                return None
            share, changed = self.differences(block, name)
            if share <= MOST_DIFFERENT and LOOSE.issuperset(changed):
                return name, saving, changed
        return None

    def match_once(self, block: str) -> tuple[str, float, list[str]] | None:
        """:meth:`match` of a block with its lines joined; recent answers are kept."""
        block = LINE_START.sub(" ", block)
        if block not in self.seen:
            if len(self.seen) > 10_000:
                self.seen = {}
            self.seen[block] = self.match(block)
        return self.seen[block]

    def likely(self, blocks: list[str]) -> list[str]:
        """Licenses whose wording saves enough of one of the blocks, the best first; recent answers are kept."""
        best = dict.fromkeys(NOTICES, 0.0)
        for block in blocks:
            if block not in self.ranked:
                if len(self.ranked) > 10_000:
                    self.ranked = {}
                self.ranked[block] = self.rank(block)
            for saving, name in self.ranked[block]:
                best[name] = max(best[name], saving)
        return sorted((name for name, saving in best.items() if saving >= LEAST_SAVING), key=lambda n: (-best[n], n))

    def notices(self, text: str) -> Iterator[tuple[int, int, tuple[str, float, list[str]]]]:
        """(start, end, match) of every notice in a text, in order and not overlapping."""
        parts = []
        for sentence in SENTENCE.finditer(text):
            if words := WORD.findall(sentence[0].lower()):
                start = sentence.start() + len(sentence[0]) - len(sentence[0].lstrip())
                parts.append((start, start + len(sentence[0].strip()), telling_words(words)))
        free = 0
        for at, (start, end, _) in enumerate(parts):
            if at < free or not CANDIDATE.search(text, start, end):
                continue
            # A line can be too short to tell, so it is also tried with the one before and the one after it.
            wider = (parts[max(at - 1, free)][0], end), (start, parts[min(at + 1, len(parts) - 1)][1])
            for name in self.likely([text[start:end], *[text[a:b] for a, b in wider if b - a > end - start]]):
                if (run := self.run_around(text, parts, free, at, name)) and (
                        found := self.match_once(text[parts[run[0]][0]:parts[run[1]][1]])):
                    yield parts[run[0]][0], parts[run[1]][1], found
                    free = run[1] + 1
                    break

    def run_around(self, text: str, parts: list[tuple[int, int, list[str]]], free: int, at: int,
                   name: str) -> tuple[int, int] | None:
        """First and last part of the license's longest notice that part ``at`` belongs to."""
        anchors = [at]
        if not parts[at][2]:  # such as "License:" before a name, or "License." after it
            near = [i for i in range(max(free, at - 2), min(at + 3, len(parts))) if parts[i][2]]
            anchors = sorted(near, key=lambda i: abs(i - at))
        for telling in self.telling[name]:
            for anchor in anchors:
                first = anchor
                while first >= free and set(parts[first][2]) <= set(telling):
                    if parts[first][2] and (run := self.closest_run(text, parts, free, first, telling, name)) and run[1] >= anchor:
                        return run
                    first -= 1
        return None

    def closest_run(self, text: str, parts: list[tuple[int, int, list[str]]], free: int, first: int,
                    telling: tuple[str, ...], name: str) -> tuple[int, int] | None:
        """First and last part of the run from ``first`` that has exactly these telling words.

        Neighbouring parts without telling words, such as a line "you may", belong to the
        run when they bring it closer to the notice's wording; "License." after a name too.
        """
        last, got = first, 0
        while True:
            own = parts[last][2]
            if telling[got:got + len(own)] != tuple(own):
                return None
            got += len(own)
            if got == len(telling):
                break
            last += 1
            if last == len(parts):
                return None

        def distance(a: int, b: int) -> float:
            return self.differences(text[parts[a][0]:parts[b][1]], name)[0]

        best = distance(first, last)
        while first > free and not parts[first - 1][2] and (nearer := distance(first - 1, last)) < best:
            first, best = first - 1, nearer
        while last + 1 < len(parts) and not parts[last + 1][2] and (nearer := distance(first, last + 1)) <= best:
            last, best = last + 1, nearer
        return first, last


def telling_words(words: list[str]) -> list[str]:
    """The words that decide which license is named."""
    return [w for w in words if w not in LOOSE]


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses) for every document, from its whole text.

    Each entry has the license's ``name``, the notice's ``start`` and ``end`` in the text,
    the share of bytes ``saved`` and the differing ``words``.  Texts without a
    confirmed notice, null and empty ones included, have an empty list.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = LicenseMatcher()
        for batch in batches:
            found = [[{"name": name, "start": start, "end": end, "saved": saving, "words": words}
                      for start, end, (name, saving, words) in matcher.notices(text)]
                     if text and CANDIDATE.search(text) else [] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": found})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id long, licenses array<struct<name string, start int, end int, saved double, words array<string>>>")


def run_license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read_documents(spark, sf_dir))
