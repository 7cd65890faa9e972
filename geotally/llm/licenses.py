"""Find licence notices and texts, and report how much of which template they hold.

Templates are notices that name a licence, standard headers and whole licence
texts; the latter are cut into passages, so that any part of them is found.
Runs of words, winnowed to the smallest hash of each window, are kept in an
inverted index.  Fingerprints that a text shares pick the candidates; a banded
alignment of words around them measures coverage and the span in the text.  Of
templates that overlap in a text, the one with most matched words is reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotally.llm.staging import read_table
from geotally.llm.words import PUNCTUATION, runs_hash, text_bytes, word_hashes

RUN_WORDS = 3
WINDOW = 3
BAND = 6
MIN_COVERAGE = 0.8
#: words of a passage, and of the runs that find it
PASSAGE = 20
PASSAGE_RUN = 5
#: words between two passages of one finding
GAP = 100

#: names of licences in notices
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD License", "New BSD License"],
    "BSD": ["BSD License"], "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"], "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
for _code, _name, _versions in (("GPL", "GNU General Public License", "123"), ("AGPL", "GNU Affero General Public License", "3"),
                                ("LGPL", "GNU Lesser General Public License", ["2.1", "3"]),
                                ("LGPL", "GNU Library General Public License", "2")):
    for _v in _versions:
        _full = _v if "." in _v else f"{_v}.0"
        NAMES[f"{_code}-{_full}"] = [f"{n}{between}{v}" for n in (_name, _name[4:], f"GNU {_code}", _code) for between in (
            " version ", " v", " ") for v in {_v, _full}] + [f"{_code}v{_v}"]
for _terms, _words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                       ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                       ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v in ("2.0", "3.0", "4.0"):
        NAMES[f"CC-{_terms}-{_v}"] = [f"CC {_terms} {_v}", f"Creative Commons {_words} {_v}"]
LEADS = ["Licensed under", "Licensed under the", "Released under the", "Distributed under the", "under the terms of the",
         "This work is licensed under the", "This work is licensed under a", "available under the"]
GNU_HEADER = ("{} is free software: you can redistribute it and/or modify it under the terms of the {{{}}} as published by "
              "the Free Software Foundation, either {{version {}}} of the License, or (at your option) any later version.")

#: whole texts and headers; words in braces must be in the text as they are
TEMPLATES = {f"{path.stem} text": path.read_text(encoding="utf-8")
             for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))} | {
    "MIT": "Released under the MIT License.",
    "Apache-2.0 header": "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file "
                         "except in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}.",
} | {f"{code} header": GNU_HEADER.format("This program", name, version) for code, name, version in (
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"))}
FOUND = "doc_id long, license string, coverage double, start int, end int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def winnowed(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash in each window (all places of shorter sequences)."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def aligned(template: np.ndarray, text: np.ndarray, band: int = BAND) -> tuple[int, int, int]:
    """Longest common subsequence of two word sequences within ``band`` of the diagonal.

    Returns the number of matched words and the first and last matched place
    in ``text``.
    """
    best = {j: (0, -1, -1) for j in range(-band - 1, len(text) + band + 2)}
    for i, word in enumerate(template.tolist()):
        row = {}
        for j in range(max(0, i - band), min(len(text), i + 2 * band + 1)):
            left = row.get(j - 1, best.get(j - 1, (0, -1, -1)))
            top = best[j]
            row[j] = max(left, top, key=lambda cell: cell[0])
            if text[j] == word:
                count, first, _ = best[j - 1]
                if count + 1 > row[j][0]:
                    row[j] = (count + 1, j if first < 0 else first, j)
        best.update(row)
    return max(best.values(), key=lambda cell: cell[0])


def _words(text: str) -> np.ndarray:
    return word_hashes(*text_bytes(pa.array([text])), PUNCTUATION)[0]


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    return len(words) >= len(phrase) and bool(
        (np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


class TemplateIndex:
    """Inverted index from fingerprints to short templates and to passages of long ones."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names, self.words, self.needed = [], [], []
        #: by length of the runs: fingerprint to (template, first word of the passage, place in it)
        self.places: dict[int, dict[int, list]] = {RUN_WORDS: {}, PASSAGE_RUN: {}}
        for number, (name, text) in enumerate(templates):
            short = len(words := _words(text)) < 3 * PASSAGE
            self.names.append(name)
            self.words.append(words)
            self.needed.append([_words(x) for x in re.findall(r"\{(.*?)\}", text)] if short else [])
            size, length = (RUN_WORDS, len(words)) if short else (PASSAGE_RUN, PASSAGE)
            for offset in range(0, len(words) if short else len(words) - length + 1, length):
                runs = runs_hash(words[offset:offset + length], size)
                # a notice is looked up by its last words, which name the licence
                chosen = [len(runs) - 1] if self.needed[-1] and len(words) < PASSAGE else winnowed(runs).tolist()
                for place in chosen:
                    self.places[size].setdefault(int(runs[place]), []).append((number, offset, place))
        self.prints = {size: np.array(sorted(places), dtype=np.uint64) for size, places in self.places.items()}

    def find(self, words: np.ndarray, first: np.ndarray, min_coverage: float) -> Iterator[tuple]:
        """``(row, name, coverage, first word, last word)``, words counted from the row's first."""
        matches: dict[int, dict[int, list]] = {}
        for size, prints in self.prints.items():
            runs = runs_hash(words, size)
            if not len(prints) or not len(runs):
                continue
            at = np.minimum(np.searchsorted(prints, runs), len(prints) - 1)
            hits = np.flatnonzero(prints[at] == runs)
            rows = np.searchsorted(first, hits, side="right") - 1
            done: dict[tuple[int, int, int], int] = {}
            for hit, row in zip(hits.tolist(), rows.tolist()):
                for number, offset, place in self.places[size][int(runs[hit])]:
                    if hit < done.get((row, number, offset), 0):
                        continue
                    template = self.words[number] if size == RUN_WORDS else self.words[number][offset:offset + PASSAGE]
                    begin, end = max(int(first[row]), hit - place), min(int(first[row + 1]), hit - place + len(template))
                    if end - begin == len(template) and (words[begin:end] == template).all():
                        count, low, high = len(template), begin, end - 1
                    else:
                        begin = max(int(first[row]), begin - BAND)
                        count, low, high = aligned(template, words[begin:min(int(first[row + 1]), end + BAND)])
                        low, high = begin + low, begin + high
                    if count >= min_coverage * len(template) and all(
                            _holds(words[low:high + 1], x) for x in self.needed[number]):
                        done[row, number, offset] = high + 1
                        matches.setdefault(row, {}).setdefault(number, []).append((low, high, offset, count))
        for row in sorted(matches):
            begin, end = int(first[row]), int(first[row + 1])
            found = [x for number, parts in matches[row].items() for x in self._joined(words, begin, end, number, sorted(parts))]
            for name, coverage, low, high in self._best(found, min_coverage):
                yield row, name, coverage, low - begin, high - begin

    def _joined(self, words: np.ndarray, begin: int, end: int, number: int, parts: list) -> Iterator[tuple]:
        """Findings ``(score, coverage, name, first, last)``: passages that follow each other, and equal words beside them."""
        template, groups = self.words[number], []
        for part in parts:
            if groups and part[2] > groups[-1][-1][2] and part[0] - groups[-1][-1][1] <= GAP:
                groups[-1].append(part)
            else:
                groups.append([part])
        for group in groups:
            low, high, count = group[0][0], group[-1][1], sum(x[3] for x in group)
            if len(template) >= 3 * PASSAGE:
                before, after = group[0][2], group[-1][2] + PASSAGE
                while before > 0 and low > begin and words[low - 1] == template[before - 1]:
                    before, low, count = before - 1, low - 1, count + 1
                while after < len(template) and high + 1 < end and words[high + 1] == template[after]:
                    after, high, count = after + 1, high + 1, count + 1
            # a longer notice must not win by words that only happen to stand before a shorter one
            missing = len(template) - count if len(template) < 3 * PASSAGE else 0
            yield count - missing, count / len(template), self.names[number], low, high

    @staticmethod
    def _best(found: list, min_coverage: float) -> list[tuple]:
        """Of overlapping findings the one with most words; part of a text that licences share names them all."""
        chosen = []
        for count, coverage, name, low, high in sorted(found, key=lambda x: (-x[0], -x[1], x[2])):
            if all(high < c[2] or low > c[3] for c in chosen):
                names = [name] if coverage >= min_coverage else sorted(
                    {x[2] for x in found if x[0] == count and x[3] <= high and x[4] >= low})
                chosen.append((" or ".join(names), coverage, low, high))
        return sorted(chosen, key=lambda x: x[2])


def license_notices(docs: DataFrame, templates: dict[str, str] | None = None,
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``doc_id, license, coverage, start, end`` of each notice found.

    ``coverage`` is the share of the template's words, ``start`` and ``end``
    are code points.  A template has at least three words; of one with 60 or
    more, parts are reported too, with the share they hold.  Case and ASCII
    punctuation don't count.  Null and empty texts have no notices; repeated
    rows give repeated rows.
    """
    notices_ = [(name, f"{lead} {{{words}}}") for name, all_names in NAMES.items() for words in all_names for lead in LEADS]
    index = TemplateIndex(list(templates.items()) if templates else [*TEMPLATES.items(), *notices_])

    def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = word_hashes(*text_bytes(batch.column(1)), PUNCTUATION)
            found, row_of_spans, spans = [], None, []
            for row, name, coverage, low, high in index.find(words, first, min_coverage):
                if row != row_of_spans:
                    row_of_spans, spans = row, [m.span() for m in WORD.finditer(batch.column(1)[row].as_py())]
                found.append((batch.column(0)[row].as_py(), name, coverage, spans[low][0], spans[high][1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate(
                    (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int32()))],
                names=["doc_id", "license", "coverage", "start", "end"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(notices, FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return license_notices(read_table(spark, tables_dir, "documents"))
