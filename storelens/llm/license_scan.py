"""Finding license notices in texts by patience alignment.

A license has several templates: its full text, its usual file header and a short notice.
Text and template are compared as lower-case words without punctuation.  Words that occur
once in both are anchors; the longest run of anchors in the same order is kept, and the
gaps between them are aligned in the same way, with equal words next to an anchor joined
to it.  The share of the template's words that are aligned is its coverage.

A text is aligned around each occurrence of the template's rarer words, so a notice is
covered alike wherever it stands.  Only windows that hold enough of the template's words
are aligned.  A notice may hold as many added words as the template has; for templates of
more than 66 words, 50 and a quarter of their number.

Every covered place of every license is looked at; where licenses share words, the one
that explains them best gets the place, and each license is reported at its best one.

Defined results for odd input: null and empty texts have no license; repeated rows are
scanned alike; of equally covered places the first counts; an empty table gives an empty
result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

MIN_COVERAGE = 0.8

# Short notices by which texts name their license.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This program is
distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details. You should have received a copy of the {name} along with this
program. If not, see <https://www.gnu.org/licenses/>."""
CC_HEADER = "This work is licensed under a Creative Commons {name} 4.0 International License"

# Near relatives have their own templates, or they would pass for each other.
GNU_LICENSES = {
    "GPL-3.0": ("GNU General Public License", "3"), "GPL-2.0": ("GNU General Public License", "2"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
}
CC_LICENSES = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_PUNCTUATION = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.lower().translate(_PUNCTUATION).split()


def _longest_run(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` (sorted by their first number) in which the second grows too."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, at) in enumerate(pairs):
        pile = bisect_left(ends, at)
        before.append(last[pile - 1] if pile else -1)
        ends[pile : pile + 1] = [at]
        last[pile : pile + 1] = [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of equal words' places in text and template, in order."""
    aligned: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            aligned.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            aligned.append((b, d))
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(template[c:d], c) if there[word] == 1}
        anchors = _longest_run([(i, place[w]) for i, w in enumerate(text[a:b], a) if here[w] == 1 and w in place])
        if not anchors and not here.keys().isdisjoint(there):
            # Every shared word is repeated: join the longest equal stretches instead.
            blocks = SequenceMatcher(None, text[a:b], template[c:d], False).get_matching_blocks()
            aligned += [(a + i + n, c + j + n) for i, j, size in blocks for n in range(size)]
        if anchors:
            aligned += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(x + 1, y, u + 1, v) for (x, u), (y, v) in zip(edges, edges[1:]) if y > x + 1 and v > u + 1]
    return sorted(aligned)


def _densest(pairs: list[tuple[int, int]], span: int) -> list[tuple[int, int]]:
    """The most of ``pairs`` whose text lies within ``span`` words."""
    best, first = (0, 0), 0
    for last, (i, _) in enumerate(pairs):
        while i - pairs[first][0] >= span:
            first += 1
        best = max(best, (last + 1 - first, -first))
    return pairs[-best[1] : best[0] - best[1]]


def find_notices(words: list[bytes], template: list[bytes], min_coverage: float = MIN_COVERAGE) -> list[tuple[float, int, int]]:
    """Coverage, first word and end of every place that covers enough of the template."""
    size = len(template)
    needed = max(math.ceil(min_coverage * size - 1e-9), 1)
    spare = min(size, 50 + size // 4)
    have, wanted = Counter(words), Counter(template)
    # So few words may be missing that any choice of one more has a word in the notice: the rarest make the fewest windows.
    seeds = defaultdict(list)
    for c in sorted(range(size), key=lambda c: have[template[c]])[: size - needed + 1]:
        seeds[template[c]].append(c)
    places = [(a, c) for a, word in enumerate(words) if word in seeds for c in seeds[word]]
    found, settled, explained = {}, set(), set()
    for a, c in sorted(places, key=lambda place: wanted[words[place[0]]]):
        start, end = max(a - c - spare, 0), min(a - c + size + spare, len(words))
        if a in explained or (a, c) in settled or (Counter(words[start:end]) & wanted).total() < needed:
            continue
        before = align(words[start:a], template[:c])
        after = align(words[a:end], template[c:])
        # Of repeated words, those nearest to the seed belong to the notice.
        pairs, edge = [], a
        for i, j in reversed(before):
            edge = next(k for k in range(edge - 1, -1, -1) if words[k] == template[j])
            pairs.append((edge, j))
        pairs, edge = pairs[::-1], a - 1
        for _, j in after:
            edge = words.index(template[c + j], edge + 1)
            pairs.append((edge, c + j))
        pairs = _densest(pairs, size + spare)
        first, last = pairs[0][0], pairs[-1][0] + 1
        close = last - first <= 1.25 * len(pairs)  # with hardly any other words between, their own windows would show the same
        if close:
            settled.update(pairs)
        if len(pairs) >= needed:
            explained.update(range(first, last) if close else ())
            found[first, last] = max(len(pairs) / size, found.get((first, last), 0))
    return [(coverage, *place) for place, coverage in sorted(found.items())]


def _apart(places: list[tuple[str, int, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Of notices found in the same words, the one that explains the most of them; then each license's best place.

    A place has its license, the template's length, the coverage, and the first word and end.
    Words between the aligned ones count against it.
    """
    kept: list[tuple[str, float, int, int]] = []
    for license, size, coverage, first, end in sorted(places, key=lambda p: (p[4] - p[3] - 2 * round(p[1] * p[2]), -p[2], p[3])):
        if all(end <= other[2] or first >= other[3] for other in kept):
            kept.append((license, coverage, first, end))
    best: dict[str, tuple[str, float, int, int]] = {}
    for place in sorted(kept, key=lambda p: (-p[1], p[2])):
        best.setdefault(place[0], place)
    return sorted(best.values(), key=lambda p: p[2])


def license_templates() -> list[tuple[str, str]]:
    """Licenses with their short notices, file headers and full texts."""
    folder = files("storelens.llm") / "licenses"
    full = {name: (folder / f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "BSD-3-Clause", "CC-BY-4.0", "GPL-2.0", "GPL-3.0", "MIT")}
    templates = [*NOTICES.items(), *full.items(), ("Apache-2.0", APACHE_HEADER)]
    for license, (name, version) in GNU_LICENSES.items():
        templates.append((license, GNU_HEADER.format(name=name, version=version)))
        if license not in NOTICES:
            templates.append((license, f"This work is licensed under the {name}, version {version}"))
    # The full texts of these differ little but in their names.
    templates.append(("AGPL-3.0", re.sub(r"(?i)GNU(\s+)General", r"GNU\1Affero General", full["GPL-3.0"])))
    for code, name in CC_LICENSES.items():
        license = f"CC-{code}-4.0"
        templates.append((license, CC_HEADER.format(name=name)))
        if license not in NOTICES:
            templates.append((license, f"Licensed under CC {code} 4.0"))
        if license not in full:
            templates.append((license, re.sub(r"Attribution(?=\s+4\.0)", name, full["CC-BY-4.0"])))
    return templates


def license_notices(docs: DataFrame, templates: Iterable[tuple[str, str]] | None = None, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Every document with the licenses found: license, coverage, first word and end.

    ``templates`` are pairs of a license and a text that stands for it, ``license_templates()`` if not given.
    """
    prepared = []
    for name, text in license_templates() if templates is None else templates:
        template = plain_words(text.encode())
        spare = (1 - min_coverage) * len(template) + 1e-9  # words that may be missing
        prepared.append((name, template, frozenset(template), len(template) - spare, len(set(template)) - spare))
    found_type = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = plain_words(text.as_py() or b"")
                present = set(words)
                places = [
                    (name, len(template), *place) for name, template, distinct, least, least_distinct in prepared
                    if len(words) >= least and len(present & distinct) >= least_distinct
                    for place in find_notices(words, template, min_coverage)
                ]
                rows.append([dict(zip(("license", "coverage", "first_word", "end_word"), place)) for place in _apart(places)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, found_type)], ["doc_id", "notices"])

    schema = "doc_id bigint, notices array<struct<license string, coverage double, first_word bigint, end_word bigint>>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)


def run_license_scan(spark: SparkSession, location: str) -> DataFrame:
    """The licenses that each document of the corpus names, with their best alignment."""
    found = license_notices(read_table(spark, location, "documents"))
    return found.select("doc_id", F.transform("notices", lambda n: n["license"]).alias("licenses"), "notices")
