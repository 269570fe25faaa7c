"""Recognise licence notices sentence by sentence.

Each whole sentence that a licence is known to contain gets an identifier where it
stands in a text, whatever punctuation and line breaks part its words. Rules are
ordered sequences of identifiers: where a document's identifiers follow a rule, its
licence is found.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from snapsync.llm.tables import documents_of

#: Sentences of common licence notices, by identifier; ``<name>`` stands for a few words of any kind.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
                     "except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License "
                    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
                    "or implied.",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                "portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                 "all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                     "the License, or (at your option) any later version.",
    "gpl2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                     "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                     "the License, or (at your option) any later version.",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License version 2 as published by the Free Software Foundation.",
    "agpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                      "GNU Affero General Public License as published by the Free Software Foundation, either version "
                      "3 of the License, or (at your option) any later version.",
    "lgpl3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                      "GNU Lesser General Public License as published by the Free Software Foundation, either version "
                      "3 of the License, or (at your option) any later version.",
    "lgpl2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of "
                        "the GNU Lesser General Public License as published by the Free Software Foundation; either "
                        "version 2.1 of the License, or (at your option) any later version.",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc0-notice": "Licensed under CC0 1.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License.",
}
#: Licences by the ordered sentences that state them. Where several rules begin alike, the longest that fits counts.
RULES = [
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-header", "apache-copy", "apache-as-is"]),
    ("MIT", ["mit-notice"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-grant", "mit-keep"]), ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("GPL-3.0-only", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl3-or-later"]),
    ("GPL-3.0-or-later", ["gpl3-or-later", "gpl-hope"]), ("GPL-2.0-or-later", ["gpl2-or-later"]),
    ("GPL-2.0-or-later", ["gpl2-or-later", "gpl-hope"]), ("MPL-2.0", ["mpl2-notice"]),
    ("Unlicense", ["unlicense-grant"]), ("CC-BY-NC-4.0", ["cc-by-nc-notice"]), ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-4.0", ["cc-by-notice"]), ("CC-BY-4.0", ["cc-by-long"]), ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]), ("CC0-1.0", ["cc0-notice"]), ("GPL-2.0-only", ["gpl2-only"]),
    ("AGPL-3.0-or-later", ["agpl3-or-later"]), ("LGPL-3.0-or-later", ["lgpl3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-or-later"]), ("BSL-1.0", ["boost-notice"]), ("Zlib", ["zlib-grant"]),
]
#: Licences that a file may also name by its identifier alone, in a line like "SPDX-License-Identifier: MIT".
TAGGED = sorted({licence for licence, _ in RULES} | {"AGPL-3.0-only", "LGPL-3.0-only", "LGPL-2.1-only", "EPL-2.0"})
SENTENCES |= {f"tag-{licence}": f"SPDX-License-Identifier: {licence}" for licence in TAGGED}
RULES += [(licence, [f"tag-{licence}"]) for licence in TAGGED]
#: Most words that stand for a name in a sentence.
MOST_IN_NAME = 12
#: Other sentences that may stand between two sentences of a rule.
MOST_BETWEEN = 3

#: A sentence ends with its punctuation before white space, or at an empty line.
ENDS = re.compile(r"[.!?:;]+(?=\s)|\n[ \t\r]*\n")
NOT_WORD = re.compile(r"[^a-z0-9]+")
#: After a sentence's last word, its sentence or line must end before another word.
CLOSED = r"(?![a-z0-9])(?=[^a-z0-9\n]*(?:[.!?:;]\s|\n|\Z))"
#: List marks and comment signs before a sentence.
MARKS = re.compile(r"(?:\(?(?:[0-9]{1,2}|[a-z])[.)]\s+)?")


def normal(sentence: str) -> str:
    """Lower-cased letters and digits, with one space between words and no list mark in front."""
    return NOT_WORD.sub(" ", MARKS.sub("", sentence.lower().lstrip(" \t\r\n*#/-"), count=1)).strip()


def pattern_of(sentence: str, gap: str) -> str:
    """What matches a sentence in lower case, with ``gap`` between words."""
    name = f"{gap}(?:[a-z0-9]+{gap}){{1,{MOST_IN_NAME}}}?"
    return name.join(normal(part).replace(" ", gap) for part in sentence.split("<name>"))


class LicenceRules:
    """Known sentences by normalised text, and rules by their first sentence, longest first."""

    def __init__(self, sentences: dict[str, str], rules: list[tuple[str, list[str]]]):
        texts = {name: text for name, text in sentences.items() if normal(text)}
        self.sentences = {normal(text): name for name, text in texts.items() if "<name>" not in text}
        self.named = [(re.compile(pattern_of(text, " ")), name) for name, text in texts.items() if "<name>" in text]
        longest_first = sorted(texts.values(), key=lambda text: len(normal(text)), reverse=True)
        self.pattern = re.compile("(?:" + "|".join(pattern_of(t, "[^a-z0-9]+") for t in longest_first) + ")" + CLOSED
                                  if longest_first else r"(?!)")
        self.rules: dict[str, list[tuple[str, list[str]]]] = {}
        for licence, names in sorted(rules, key=lambda r: -len(r[1])):
            self.rules.setdefault(names[0], []).append((licence, names))

    def identifier(self, words: str) -> str:
        """The identifier of a normalised sentence that is known."""
        return self.sentences.get(words) or next(name for sentence, name in self.named if sentence.fullmatch(words))

    def known(self, text: str) -> Iterator[tuple[int, str, int, int, int]]:
        """Each known sentence that begins and ends with a sentence or line of the text.

        Gives the number of the text's sentence where it begins, its identifier, start
        and end, and the number of the text's sentence where it ends.
        """
        lower = text.replace("\u0130", "i").lower()  # the one letter that gets longer in lower case
        ends, at = None, 0
        while found := self.pattern.search(lower, at):
            first, last = found.span()
            ends = ends or [0, *(m.end() for m in ENDS.finditer(text)), len(text)]
            n, m = bisect_right(ends, first) - 1, bisect_left(ends, last)
            start, end = ends[n], ends[m]
            if normal(text[start:first]):
                start = max(start, text.rfind("\n", 0, first) + 1)
            if normal(text[last:end]):
                end = text.find("\n", last, end)
            if normal(text[start:first]):
                at = first + 1
            else:
                yield n, self.identifier(NOT_WORD.sub(" ", found[0])), start, end, m - 1
                at = last

    def find(self, text: str) -> list[tuple[str, int, int]]:
        """The licences stated in a text, with the characters where each notice starts and ends."""
        seen, out, at = list(self.known(text)), [], 0
        while at < len(seen):
            took = 1
            for licence, names in self.rules.get(seen[at][1], []):
                if (last := self._follow(seen, at, names)) is not None:
                    out.append((licence, seen[at][2], seen[last][3]))
                    took = last - at + 1
                    break
            at += took
        return out

    @staticmethod
    def _follow(seen: list[tuple[int, str, int, int, int]], at: int, names: list[str]) -> int | None:
        """Where the rule's last sentence stands if the sentences from ``at`` follow it."""
        for name in names[1:]:
            before = seen[at][4]
            at += 1
            while at < len(seen) and seen[at][1] == seen[at - 1][1] and seen[at][1] != name:
                at += 1
            if at >= len(seen) or seen[at][1] != name or seen[at][0] - before > MOST_BETWEEN + 1:
                return None
        return at


def find_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES,
                  rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """The licences that each document states: ``doc_id``, ``licences`` and ``notices``.

    ``licences`` are distinct and sorted; ``notices`` has each licence with its first
    character and end in the text, in order. Null, empty and licence-free texts have
    empty lists; every row of ``docs`` gives one, repeated rows too. Other columns are
    left out.
    """
    known = LicenceRules(sentences, rules)
    schema = pa.schema([("doc_id", pa.int64()), ("notices", pa.list_(pa.struct([
        ("licence", pa.string()), ("first", pa.int32()), ("end", pa.int32())])))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = ("licence", "first", "end")
        for b in batches:
            found = [[dict(zip(keys, n, strict=True)) for n in known.find(t.as_py() or "")] for t in b["text"]]
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(found, schema.field("notices").type)], schema=schema)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, notices array<struct<licence: string, first: int, end: int>>")
            .select("doc_id", F.array_sort(F.array_distinct("notices.licence")).alias("licences"), "notices"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(documents_of(spark, tables_dir))
