"""Licence scan by sentences: known sentences become identifiers, and ordered rules name the licence.

A text is cut at line breaks and sentence ends, each sentence is normalised to
lower-case words, and sentences of the table below get their identifier.  A
rule is a sequence of identifiers that must follow each other, with no other
licence sentence between them.  Everything is built-in column functions on one
scan, without a shuffle.

Defined results: a null or empty text, and one without a known sentence, has
no licences; a repeated notice counts once per licence; repeated rows are
scanned one by one; other columns are ignored.
"""

from __future__ import annotations

import re
from itertools import pairwise

from pyspark.sql import Column, DataFrame, functions as F

SENTENCES = {
    # Short notices.
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "mit-short": "Released under the MIT License.",
    "mit-short-licensed": "Licensed under the MIT License.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-short": "This work is licensed under the GNU General Public License, version 2.",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0-1-short": "Licensed under CC0 1.0.",
    "cc0-1-released": "Released under CC0 1.0.",
    "cc0-1-marked": "This work is marked with CC0 1.0.",
    "rights-reserved": "All rights reserved.",
    # Notice of the Apache License 2.0.
    "apache-2-licensed": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-2-compliance": "you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    # Text of the MIT License.
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                 'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                 'furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    # Text of the BSD licences.
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials provided "
                  "with the distribution.",
    "bsd-name": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                "or promote products derived from this software without specific prior written permission.",
    # Notice of the GNU General Public License.
    "gpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                  "the License, or (at your option) any later version.",
    "gpl-2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                  "the License, or (at your option) any later version.",
    # Notices of the GNU Lesser and the GNU Affero General Public License.
    "lgpl-2.1-free": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                     "GNU Lesser General Public License as published by the Free Software Foundation; either "
                     "version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-free": "This library is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU Lesser General Public License as published by the Free Software Foundation, either "
                   "version 3 of the License, or (at your option) any later version.",
    "agpl-3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU Affero General Public License as published by the Free Software Foundation, either "
                   "version 3 of the License, or (at your option) any later version.",
    # Notice of the Mozilla Public License.
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    # Text of the ISC License.
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
}
"""Known licence sentences by identifier."""

RULES = [
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-licensed", "apache-2-compliance"]),
    ("Apache-2.0", ["apache-2-licensed", "apache-2-copy"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-short-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("GPL-3.0-or-later", ["gpl-3-free"]),
    ("GPL-2.0-or-later", ["gpl-2-free"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-short"]),
    ("CC-BY-4.0", ["cc-by-4-short"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-short"]),
    ("CC0-1.0", ["cc0-1-short"]),
    ("CC0-1.0", ["cc0-1-released"]),
    ("CC0-1.0", ["cc0-1-marked"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-free"]),
    ("LGPL-3.0-or-later", ["lgpl-3-free"]),
    ("AGPL-3.0-or-later", ["agpl-3-free"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("ISC", ["isc-grant"]),
    # The line above a BSD licence reserves no more than the licence then leaves.
    ("BSD-3-Clause", ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-name"]),
    ("BSD-2-Clause", ["rights-reserved", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("all rights reserved", ["rights-reserved"]),
]
"""Licence names with the sentence identifiers that must follow each other; a longer sequence wins over its parts."""

_ENDS = r"(?<=[.!?])\s+|;\s|:\s|;$|:$"
_NOT_WORD = r"[^\p{L}\p{N}]+"


def sentence_parts(text: str) -> list[str]:
    """Normalised parts of a known sentence, cut like the scanned texts are."""
    parts = (re.sub(r"[\W_]+", " ", part).strip().lower() for part in re.split(_ENDS, text))
    return [part for part in parts if part]


def _identifiers(sentences: dict[str, str]) -> tuple[dict[str, int], dict[str, list[int]]]:
    """A number for each distinct normalised part, and each sentence as numbers."""
    numbers: dict[str, int] = {}
    return numbers, {name: [numbers.setdefault(part, len(numbers)) for part in sentence_parts(text)]
                     for name, text in sentences.items()}


def _paragraphs(text: Column, sentences: dict[str, str]) -> Column:
    """The text with single line breaks inside a wrapped sentence taken as blanks.

    Before a small letter, a bracket or a quote a sentence goes on.  Before a capital it
    does if the words on both sides stand before and after such a gap in known sentences.
    """
    before, after = set(), set()
    for sentence in sentences.values():
        for one, other in pairwise(re.findall(r"[^\W_]+[,.]?", sentence)):
            if other[0].isupper():
                before.add(one)
                after.add(other.strip(",."))
    wrapped = F.regexp_replace(text, r"(?<=[\p{L}\p{N},(\"])[ \t]*\r?\n[ \t*#/]*(?=[\p{Ll}(\"])", " ")
    ends, begins = ("|".join(map(re.escape, sorted(w))) for w in (before, after))
    # The line break stands first, so that only there the words around it are looked at.
    return F.regexp_replace(
        wrapped, rf"\n(?=[ \t*#/]*(?:{begins})\b)(?<=\b(?:{ends})[ \t]{{0,8}}\r?\n)[ \t*#/]*", " ")


def known_sentences(text: Column, sentences: dict[str, str]) -> Column:
    """Numbers of the known sentence parts of a text, in order."""
    numbers, _ = _identifiers(sentences)
    table = F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair))
    parts = F.split(_paragraphs(text, sentences), r"[\r\n]+|" + _ENDS)
    plain = F.transform(parts, lambda s: F.trim(F.lower(F.regexp_replace(s, _NOT_WORD, " "))))
    return F.filter(F.transform(plain, lambda s: F.try_element_at(table, s)), lambda n: n.isNotNull())


def license_scan(documents: DataFrame, sentences: dict[str, str] | None = None,
                 rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per document: its licences by name and the number of known licence sentences."""
    sentences, rules = sentences or SENTENCES, rules or RULES
    _, coded = _identifiers(sentences)
    code = lambda names: "," + "".join(f"{n}," for name in names for n in coded[name])
    found = documents.select(
        documents["doc_id"].cast("long").alias("doc_id"),
        known_sentences(F.coalesce(documents["text"].cast("string"), F.lit("")), sentences).alias("known"))
    sequence = F.concat(F.lit(","), F.array_join(F.transform("known", lambda n: n.cast("string")), ","), F.lit(","))
    licenses, names = [], dict.fromkeys(name for name, _ in rules)
    for name in names:
        own = [code(steps) for other, steps in rules if other == name]
        larger = [code(steps) for other, steps in rules if other != name and any(o in code(steps) for o in own)]
        rest = F.col("sequence")
        for steps in larger:
            rest = F.replace(rest, F.lit(steps), F.lit(",|,"))
        matched = F.lit(False)
        for steps in own:
            matched |= F.contains(rest, F.lit(steps))
        licenses.append(F.when(matched, F.lit(name)))
    return (found.select("doc_id", "known", sequence.alias("sequence"))
            .select("doc_id", F.when(F.size("known") > 0, F.array_compact(F.array(*licenses)))
                    .otherwise(F.array().cast("array<string>")).alias("licenses"),
                    F.size("known").alias("n_sentences")))
