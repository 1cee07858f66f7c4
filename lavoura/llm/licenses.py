"""License scans: passages of documents compared to license notices and whole license texts by their word bigrams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import batches

_WORK = "This work is licensed under {}"
_PROGRAM = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
_COMMONS = "This work is licensed under a Creative Commons {} 4.0 International License."
#: Notices by which texts name their license.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    "GPL-2.0": (_WORK.format("the GNU General Public License, version 2."), _PROGRAM.format("program", ";", "General Public License", ";", 2)),
    "GPL-3.0": (
        _WORK.format("the GNU General Public License, version 3."), _PROGRAM.format("program", ":", "General Public License", ",", 3),
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3.",
    ),
    "LGPL-2.1": (_WORK.format("the GNU Lesser General Public License, version 2.1."), _PROGRAM.format("library", ";", "Lesser General Public License", ";", 2.1)),
    "LGPL-3.0": (_WORK.format("the GNU Lesser General Public License, version 3."), _PROGRAM.format("program", ":", "Lesser General Public License", ",", 3)),
    "AGPL-3.0": (_WORK.format("the GNU Affero General Public License, version 3."), _PROGRAM.format("program", ":", "Affero General Public License", ",", 3)),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.",),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", _COMMONS.format("Attribution")),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", _COMMONS.format("Attribution-ShareAlike")),
    "CC-BY-ND-4.0": ("Licensed under CC BY-ND 4.0.", _COMMONS.format("Attribution-NoDerivatives")),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", _COMMONS.format("Attribution-NonCommercial")),
    "CC-BY-NC-SA-4.0": ("Licensed under CC BY-NC-SA 4.0.", _COMMONS.format("Attribution-NonCommercial-ShareAlike")),
    "CC-BY-NC-ND-4.0": ("Licensed under CC BY-NC-ND 4.0.", _COMMONS.format("Attribution-NonCommercial-NoDerivatives")),
    "all-rights-reserved": ("All rights reserved.",),
}


def known_notices() -> dict[str, tuple[str, ...]]:
    """NOTICES, and the whole license texts in the folder license_texts."""
    whole = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    return {name: (*NOTICES.get(name, ()), *([whole[name]] if name in whole else [])) for name in NOTICES.keys() | whole.keys()}


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _pairs(ids: np.ndarray) -> np.ndarray:
    """One number for each two neighbouring words."""
    return ids[:-1] << 32 | ids[1:]


class _Scanner:
    """Finds the passages of a text that are like a notice."""

    def __init__(self, notices: dict[str, tuple[str, ...]], least: float):
        known = [(name, w) for name, texts in sorted(notices.items()) for w in map(_words, texts) if w]
        self.least, self.names = least, [name for name, _ in known]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in known for w in words), 1)}
        ids = [np.array([self.ids[w] for w in words], np.int64) for _, words in known]
        self.ends, self.spans, self.sets = [(i[0], i[-1]) for i in ids], [len(i) - 1 for i in ids], [np.unique(_pairs(i)) for i in ids]
        # Of b bigrams a passage must share this part; the two bounds of a line count as bigrams too.
        self.part = least / (2 - least)
        self.need = np.array([np.ceil(self.part * (len(s) + 2) - 2 - 1e-9) for s in self.sets])
        self.pairs, place = np.unique(np.concatenate(self.sets), return_inverse=True)
        of = np.repeat(np.arange(len(known)), [len(s) for s in self.sets])[np.argsort(place, kind="stable")]
        self.of, self.at = of, np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(self.pairs)))])

    def likely(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
        """Texts that hold enough bigrams of a notice, wherever they stand, and these notices."""
        words = [_words(t or "") for t in texts]
        size = np.array([len(w) + 1 for w in words])
        ids = np.fromiter((i for w in words for i in (*map(self.ids.get, w, [0] * len(w)), 0)), np.int64, size.sum())
        at = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pairs = ids[at] << 32 | ids[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        hit = self.pairs[place] == pairs
        place, text = place[hit], np.repeat(np.arange(len(texts)), size)[at[hit]]
        n = self.at[place + 1] - self.at[place]
        notice = self.of[np.arange(n.sum()) + np.repeat(self.at[place] - np.cumsum(n) + n, n)]
        found = np.bincount(np.repeat(text, n) * len(self.names) + notice, minlength=len(texts) * len(self.names)).reshape(len(texts), -1)
        enough = (found >= self.need) & (size > 1)[:, None]
        for i in np.flatnonzero(enough.any(axis=1)):
            yield int(i), np.flatnonzero(enough[i])

    def licenses(self, text: str, notices: np.ndarray) -> dict[str, tuple[float, int]]:
        """Dice and line of the best passage for each license."""
        lines = [_words(line) for line in text.split("\n")]
        more: dict[str, int] = {}
        ids = np.array([self.ids.get(w) or more.setdefault(w, len(self.ids) + 1 + len(more)) for line in lines for w in line], np.int64)
        line_of, first = np.repeat(np.arange(len(lines)), [len(x) for x in lines]), np.concatenate([[0], np.cumsum([len(x) for x in lines])])
        pairs = _pairs(ids)
        order = np.argsort(pairs, kind="stable")
        again = pairs[order[1:]] == pairs[order[:-1]]
        before = np.full(len(pairs), -1)
        before[order[1:][again]] = order[:-1][again]

        def distinct(at: np.ndarray, span: int, last: int) -> np.ndarray:
            """How many different bigrams of those at the given places each window of span bigrams has."""
            lo, hi = np.maximum(np.maximum(before[at] + 1, at - span + 1), 0), np.minimum(at, last)
            some = lo <= hi
            return np.cumsum(np.bincount(lo[some], minlength=last + 2) - np.bincount(hi[some] + 1, minlength=last + 2))[: last + 1]

        found = []
        for k in notices:
            own, span = self.sets[k], self.spans[k]
            at = np.flatnonzero(np.isin(pairs, own))
            if span and len(at):
                last = max(0, len(pairs) - span)
                shared = distinct(at, span, last)
                if shared.max() >= self.part * len(own) - 1e-9:
                    dice = 2 * shared / (distinct(np.arange(len(pairs)), span, last) + len(own))
                    good = np.flatnonzero(dice >= self.least)
                    for run in np.split(good, np.flatnonzero(np.diff(good) > 1) + 1) if len(good) else ():
                        start = run[np.argmax(dice[run])]
                        found.append((k, dice[start], at[np.searchsorted(at, start) : np.searchsorted(at, start + span)]))
            inside = at[line_of[at] == line_of[at + 1]]
            for n in np.flatnonzero(np.bincount(line_of[inside], minlength=len(lines)) >= self.need[k]):
                a, b = first[n], first[n + 1]
                if a < b:
                    here = inside[np.searchsorted(inside, a) : np.searchsorted(inside, b)]
                    shared = len(np.unique(pairs[here])) + (ids[a] == self.ends[k][0]) + (ids[b - 1] == self.ends[k][1])
                    dice = 2 * shared / (len(np.unique(pairs[a : b - 1])) + len(own) + 4)
                    if dice >= self.least:
                        found.append((k, dice, here if len(here) else np.array([a])))

        best: dict[str, tuple[float, int]] = {}
        taken = np.full(len(ids), -1)
        number = {name: i for i, name in enumerate(dict.fromkeys(self.names))}
        for k, dice, at in sorted(found, key=lambda x: (-len(x[2]), -x[1], x[0], x[2][0])):
            name, line = self.names[k], int(line_of[at[0]])
            if 2 * np.count_nonzero((taken[at] >= 0) & (taken[at] != number[name])) > len(at):
                continue
            taken[at[taken[at] < 0]] = number[name]
            best[name] = min(best.get(name, (0.0, 0)), (-float(dice), line))
        return {name: (-dice, line) for name, (dice, line) in best.items()}


def license_scan(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8) -> DataFrame:
    """Licenses that documents name or contain: one row for each document row and license, with id, license, line_no, dice.

    Notices are short phrases and whole license texts. Each is compared to every run of as many words in the document, within a line or
    across line ends, and to every line as a whole, by the Dice coefficient of their sets of word bigrams (lower case, letters
    and digits only; the bounds of a line count as words when whole lines are compared). Passages count from `least` on. One
    that shares most of its bigrams with a longer match of another license is left to that one. A document with several
    passages for one license reports the best, the earliest of equals, by the line in which it starts. Notices of one word
    match whole lines only. Null and empty texts name none. Other columns are ignored.
    """
    scanner = _Scanner(notices or known_notices(), least)

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out, ids, texts = [], part["doc"].tolist(), part["text"].tolist()
            for a, b in batches(texts):
                for i, likely in scanner.likely(texts[a:b]):
                    out += [(ids[a + i], name, line, dice) for name, (dice, line) in sorted(scanner.licenses(texts[a + i], likely).items())]
            yield pd.DataFrame(out, columns=[id_col, "license", "line_no", "dice"])

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInPandas(scan, f"`{id_col}` long, license string, line_no int, dice double")
