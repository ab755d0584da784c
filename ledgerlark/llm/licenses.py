"""Find license notices in documents by patience alignment with known templates.

Words that occur once in both the text and a template anchor the alignment: the
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way.  The share of the template that is aligned is its coverage.
Related licenses share most of their words, so the phrases that tell them apart
must stand in the text unbroken.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlark.llm.decontamination import split_words

_BSD_END = "provided with the distribution."
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission")
#: Public license notices by SPDX identifier, with the phrases that decide; a license may have several wordings.
#: ``LicenseRef-BSD`` is any BSD license; it may be found beside the exact one.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache License", "2.0")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", ("Apache License", "2.0")),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1.", ("Apache License", "1.1")),
    ("MIT", "Released under the MIT License.", ("MIT License",)),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
     ("associated documentation files", "deal in the Software")),
    ("ISC", "Released under the ISC License.", ("ISC License",)),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", ("with or without fee",)),
    ("LicenseRef-BSD", "Released under the BSD License.", ("BSD License",)),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met", ("source and binary forms",)),
    ("BSD-2-Clause", f"{_BSD_END} This software is provided by the copyright holders and contributors \"as is\"",
     ("distribution. This software",)),
    ("BSD-3-Clause", f"{_BSD_END} {_BSD_NAMES}", ("distribution. Neither the name",)),
    ("BSD-3-Clause", f"{_BSD_END} 3. {_BSD_NAMES}", ("distribution. 3. Neither the name",)),
    *((f"BSD-{n}-Clause", f"Released under the {name} License.", (name,))
      for n in (2, 3) for name in (f"BSD {n}-Clause", f"{n}-Clause BSD")),
]
for _name, _kind, _version in (("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"),
                               ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
    _title = f"GNU {_kind}General Public License"
    TEMPLATES += [
        (_name, f"This work is licensed under the {_title}, version {_version}.", (_title, f"version {_version}")),
        (_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as "
                f"published by the Free Software Foundation, either version {_version} of the License",
         (_title, f"version {_version}"))]
for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
    _fixed = "NoDerivatives" if _version == "4.0" else "NoDerivs"
    for _code, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", f"Attribution-{_fixed}"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", f"Attribution-NonCommercial-{_fixed}")):
        TEMPLATES += [
            (f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}.", (f"CC {_code} {_version}",)),
            (f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} International License",
             (f"Commons {_title} {_version}",))]


def _anchors(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Longest rising run of words unique on both sides, as (text place, template place)."""
    once = {w for w, n in Counter(template).items() if n == 1}
    counts = Counter(w for w in text if w in once)
    place = {w: i for i, w in enumerate(template) if counts.get(w) == 1}
    pairs = [(i, place[w]) for i, w in enumerate(text) if w in place]
    ends: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for number, (_, at) in enumerate(pairs):
        pile = bisect_left(ends, at)
        before.append(piles[pile - 1] if pile else -1)
        ends[pile:pile + 1] = [at]
        piles[pile:pile + 1] = [number]
    run, at = [], piles[-1] if piles else -1
    while at >= 0:
        run.append(pairs[at])
        at = before[at]
    return run[::-1]


def patience_align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Aligned words as (text place, template place), both rising.

    Equal words at both ends of a gap are aligned first; a gap without words
    that are unique on both sides stays open.
    """
    aligned = []
    open_ = [(0, len(text), 0, len(template))]
    while open_:
        start, end, low, high = open_.pop()
        while start < end and low < high and text[start] == template[low]:
            aligned.append((start, low))
            start, low = start + 1, low + 1
        while start < end and low < high and text[end - 1] == template[high - 1]:
            end, high = end - 1, high - 1
            aligned.append((end, high))
        anchors = _anchors(text[start:end], template[low:high]) if start < end and low < high else []
        if anchors:
            bounds = [(start - 1, low - 1), *((start + i, low + j) for i, j in anchors), (end, high)]
            aligned += bounds[1:-1]
            open_ += [(a + 1, b, c + 1, d) for (a, c), (b, d) in zip(bounds, bounds[1:])]
    return sorted(aligned)


def _windows(words: list[bytes], template: list[bytes], least: float) -> Iterator[tuple[int, int]]:
    """Stretches of the text, at most twice as long as the template, that hold enough of its words."""
    vocabulary = set(template)
    places = [i for i, w in enumerate(words) if w in vocabulary]
    needed = least * len(template)
    first = 0
    while first < len(places):
        last = first
        limit = places[first] + 2 * len(template)
        while last + 1 < len(places) and places[last + 1] < limit:
            last += 1
        if last - first + 1 >= needed and len({words[i] for i in places[first:last + 1]}) >= least * len(vocabulary):
            yield places[first], places[last] + 1
        first += 1


def _phrase_places(template: list[bytes], phrase: list[bytes]) -> range:
    """Where the phrase stands in the template."""
    first = next(i for i in range(len(template)) if template[i:i + len(phrase)] == phrase)
    return range(first, first + len(phrase))


def _decided(aligned: list[tuple[int, int]], phrases: list[range]) -> bool:
    """True if every deciding phrase is aligned with adjacent words of the text."""
    shift = {place: at - place for at, place in aligned}
    return all(len({shift.get(place) for place in phrase}) == 1 and phrase[0] in shift for phrase in phrases)


def license_notices(text: str | None, least: float = 0.8) -> list[tuple[str, float, int, int]]:
    """(license, coverage, first word, end word) of each license found, at its best place."""
    words = split_words(text)
    present = set(words)
    best: dict[str, tuple[float, int, int]] = {}
    for name, template, phrases, deciding in _TEMPLATE_WORDS:
        if not deciding <= present:
            continue
        for start, end in _windows(words, template, least):
            aligned = patience_align(words[start:end], template)
            coverage = len(aligned) / len(template)
            if coverage >= least and _decided(aligned, phrases):
                found = (coverage, -start - aligned[0][0], start + aligned[-1][0] + 1)
                best[name] = max(best.get(name, found), found)
                if coverage == 1:
                    break
    return [(name, coverage, -start, end) for name, (coverage, start, end) in sorted(best.items())]


def _prepared(name: str, text: str, phrases: tuple[str, ...]) -> tuple[str, list[bytes], list[range], set[bytes]]:
    template = split_words(text)
    places = [_phrase_places(template, split_words(phrase)) for phrase in phrases]
    return name, template, places, {template[i] for phrase in places for i in phrase}


_TEMPLATE_WORDS = [_prepared(*entry) for entry in TEMPLATES]


def find_licenses(docs: DataFrame, least: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices of every document: one row per document and license found.

    Columns are ``doc_id, license, coverage`` (0 to 1, at least ``least``),
    ``first_word`` and ``end_word`` (word numbers, end exclusive).  Documents
    without a notice, null and empty texts give no row; repeated rows repeat
    theirs; other columns are ignored.  Whole texts are searched.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(key, *notice) for key, value in zip(batch["doc_id"], batch["text"])
                    for notice in license_notices(value, least)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "end_word"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        each, "doc_id long, license string, coverage double, first_word long, end_word long")
