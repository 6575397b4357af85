"""Finding license notices in text by MinHash over sliding windows.

For each template, every window of the text with as many words is a possible
match. Windows and templates are sets of word pairs; their MinHash values are
compared in bands, so a window that differs in a few words still agrees with
its template in some band. What agrees is verified exactly: the share of the
template's word pairs that the window contains. Texts in which no window has
enough word pairs of any template are passed over before that.

Templates are the usual headers and opening passages of common licenses, and
short notices built from their names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from postpulse.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Words of a text that are compared at a time; bounds memory on very long texts.
SEGMENT = 50_000

#: Short notices by which common licenses are declared.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, "
           "are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 "
                 "International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT (full text)": "Permission is hereby granted, free of charge, to any person obtaining "
                       "a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Headers and opening passages, besides the notices above.
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version")
PASSAGES = (
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain "
                   "a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no "
             "event will the authors be held liable for any damages arising from the use of this "
             "software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization "
                "obtaining a copy of the software and accompanying documentation covered by this "
                "license"),
)

#: What licenses are called in short notices.
TITLES = {
    "MIT": ("MIT License", "Expat License"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License",
                   "Apache-2.0 License", "Apache License"),
    "BSD": ("BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "2-clause BSD License",
            "3-clause BSD License", "BSD-style License", "New BSD License", "Simplified BSD License"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL License"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0",
                "GNU GPL v2", "GPLv2 License", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0",
                "GNU GPL v3", "GPLv3 License", "GPL v3"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL",
             "LGPL License"),
    "AGPL-3.0": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3 License"),
    "MPL-2.0": ("Mozilla Public License", "Mozilla Public License 2.0", "MPL 2.0"),
    "EPL-2.0": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0",
                "Eclipse Public License v. 2.0"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License", "Boost Software License, Version 1.0"),
}
SPDX_IDS = (
    "MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "Zlib", "Unlicense", "BSL-1.0",
    "MPL-2.0", "EPL-2.0", "CC0-1.0", *(f"{kind}{end}" for kind in (
        "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0") for end in ("", "-only", "-or-later")))
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def common_templates() -> tuple[tuple[str, str], ...]:
    """(license, text) of all templates; a license can have many."""
    found = [*NOTICES.items(), *PASSAGES]
    for name, titles in TITLES.items():
        for title in titles:
            found += [(name, f"{start} the {title}") for start in (
                "under", "licensed under", "released under", "distributed under", "terms of",
                "under the terms of", "this work is licensed under")]
    found += [(name, f"SPDX-License-Identifier: {name}") for name in SPDX_IDS]
    for short, title in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            name = f"CC-{short}-{version}"
            found += [(name, f"under a Creative Commons {title} {version} {scope} License"),
                      (name, f"This work is licensed under a Creative Commons {title} {version} "
                             f"{scope} License"),
                      (name, f"under the Creative Commons {title} {version} License"),
                      (name, f"under CC {short} {version}"), (name, f"under CC-{short}-{version}"),
                      (name, f"SPDX-License-Identifier: {name}")]
    return tuple(dict.fromkeys(found))


@dataclass(frozen=True)
class WindowPlan:
    """A window with Jaccard similarity s to its template is found with
    probability 1 - (1 - s ** rows) ** bands: 0.9999 at 0.8."""

    bands: int = 9
    rows: int = 2
    containment: float = 0.8
    seed: int = 42
    templates: tuple[tuple[str, str], ...] = common_templates()


def plain(word: bytes) -> bytes:
    """A word in lower case without punctuation at its ends."""
    return word.lower().strip(b".,;:!?()[]\"'`*#/<>-")


def pair_hashes(words: list[bytes], known: dict[bytes, int]) -> np.ndarray:
    """One number for each pair of neighbouring words."""
    for word in set(words).difference(known):
        known[word] = xxh3_64_intdigest(plain(word))
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return pairs ^ (pairs >> np.uint64(31))


def window_bands(pairs: np.ndarray, size: int, plan: WindowPlan) -> np.ndarray:
    """Band values, one column for each window of ``size`` pairs."""
    factors = np.random.default_rng(plan.seed).integers(
        1, 1 << 63, plan.bands * plan.rows, np.uint64) * np.uint64(2) + np.uint64(1)
    smallest, width = factors[:, None] * pairs, 1
    while 2 * width <= size:  # minima of windows twice as wide
        smallest = np.minimum(smallest[:, :-width], smallest[:, width:])
        width *= 2
    last = len(pairs) - size + 1
    smallest = np.minimum(smallest[:, :last], smallest[:, size - width:size - width + last])
    bands = smallest[::plan.rows].copy()
    for row in range(1, plan.rows):
        bands = bands * np.uint64(0xC2B2AE3D27D4EB4F) + smallest[row::plan.rows]
    return bands


class NoticeFinder:
    def __init__(self, plan: WindowPlan):
        self.plan, self.known = plan, {}
        self.by_size: dict[int, list] = {}
        for name, text in plan.templates:
            pairs = pair_hashes(text.encode().split(), self.known)
            self.by_size.setdefault(len(pairs), []).append(
                (name, set(pairs.tolist()), window_bands(pairs, len(pairs), plan)))
        self.longest = max(self.by_size, default=0) + 1
        #: Least word pairs of a template in a window, by size, and where their hashes lie.
        self.needed = {size: plan.containment * min(len(wanted) for _, wanted, _ in templates)
                       for size, templates in self.by_size.items()}
        self.in_templates = np.zeros(1 << 16, bool)
        for templates in self.by_size.values():
            for _, wanted, _ in templates:
                self.in_templates[np.array(list(wanted), np.uint64) >> np.uint64(48)] = True

    def find(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(name, start, end, containment) of each notice, in code points, by start.

        Of overlapping windows the one with the most word pairs of its template
        counts, then the one that contains more of it, then the first.
        """
        words = (text or "").encode().split()
        if len(self.known) > 200_000:
            self.known = {}
        matches = set()
        for start in range(0, len(words), SEGMENT):
            pairs = pair_hashes(words[start:start + SEGMENT + self.longest], self.known) \
                if len(words) - start > 1 else np.empty(0, np.uint64)
            hits = np.concatenate([[0], np.cumsum(self.in_templates[pairs >> np.uint64(48)])])
            for size, templates in self.by_size.items():
                if size > len(pairs) or (hits[size:] - hits[:-size]).max() < self.needed[size]:
                    continue
                bands = window_bands(pairs, size, self.plan)
                for name, wanted, own in templates:
                    for at in np.flatnonzero((bands == own).any(0)).tolist():
                        shared = len(wanted.intersection(pairs[at:at + size].tolist()))
                        share = shared / len(wanted)
                        if share >= self.plan.containment:
                            matches.add((-shared, -share, start + at, start + at + size, name))
        found, taken = [], set()
        for match in sorted(matches):  # best first
            covered = set(range(match[2], match[3] + 1))
            if not covered & taken:
                found.append(match)
                taken |= covered
        if not found:
            return []
        spans = [word.span() for word in WORD.finditer(text)]
        return sorted(((name, spans[first][0], spans[last][1], -share)
                       for _, share, first, last, name in found), key=lambda m: (m[1], m[0]))


_FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32()), ("containment", pa.float64())]))
FOUND = "array<struct<license:string,start:int,end:int,containment:double>>"


def find_licenses(docs: DataFrame, text: str = "text", into: str = "licenses",
                  plan: WindowPlan = WindowPlan()) -> DataFrame:
    """``docs`` with the array column ``into``: every license notice in the text.

    Every row and column stays; an existing column named ``into`` is replaced.
    Null and empty texts have none. Works row by row, over whole texts.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = NoticeFinder(plan)
        for texts in batches:
            yield pa.array(
                ([dict(zip(("license", "start", "end", "containment"), match))
                  for match in finder.find(t.as_py())] for t in texts),
                _FOUND_ARROW, size=len(texts))

    return docs.withColumn(into, F.arrow_udf(scan, FOUND).asNondeterministic()(F.col(text)))


def run_license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select(
        "doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")
