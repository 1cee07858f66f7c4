"""Statistics of whole texts for quality rules, computed for a batch of texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from .hashing import Words, batches

#: Words in a window that counts as repeated.
WINDOW = 8
#: The counts that the fixed rules use, then those that only the model sees.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_bars", "n_digits", "n_distinct_words", "n_capitals")

_kinds = {"n_symbols": b"#*$%&|<>", "n_bars": b"|", "n_digits": b"0123456789", "n_capitals": bytes(range(65, 91))}


def text_counts(texts: Sequence[str | None]) -> dict[str, np.ndarray]:
    """COUNTS of every text; null counts as empty.

    n_dup_lines: lines with a word that equal an earlier line. n_repeat_words: words inside runs of WINDOW words that occur
    twice or more in the text, all occurrences included.
    """
    out = {k: np.zeros(len(texts), np.int64) for k in COUNTS}
    for a, b in batches(texts):
        w = Words(texts[a:b])
        each = lambda flags, at=w.text_at: np.diff(np.concatenate([[0], np.cumsum(flags)])[at])
        in_word = np.zeros(len(w.raw) + 1, np.int8)
        in_word[w.start], in_word[w.end] = 1, -1
        out["n_words"][a:b] = np.diff(w.first)
        out["word_chars"][a:b] = each((np.cumsum(in_word[:-1]) > 0) & ((w.raw & 0xC0) != 0x80))
        for name, some in _kinds.items():
            table = np.zeros(256, bool)
            table[list(some)] = True
            out[name][a:b] = each(table[w.raw])

        ends = np.flatnonzero(w.raw == 10)
        starts = np.concatenate([[0], ends[:-1] + 1])
        full = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
        starts, ends = starts[full], ends[full]
        lines, text = w.span_hash(starts, ends), np.searchsorted(w.text_at, starts, "right") - 1
        runs = w.windows(WINDOW)
        for i in range(b - a):
            lo, hi = w.first[i], w.first[i + 1]
            if hi == lo:
                continue
            out["n_distinct_words"][a + i] = len(np.unique(w.hash[lo:hi]))
            if hi - lo > WINDOW:
                _, place, count = np.unique(runs[lo : hi - WINDOW + 1], return_inverse=True, return_counts=True)
                again = np.flatnonzero(count[place] > 1)
                if len(again):
                    cover = np.zeros(hi - lo + 1, np.int64)
                    cover[again] += 1
                    cover[again + WINDOW] -= 1
                    out["n_repeat_words"][a + i] = np.count_nonzero(np.cumsum(cover) > 0)
        at = np.searchsorted(text, np.arange(b - a + 1))
        out["n_lines"][a:b] = np.diff(at)
        for i in range(b - a):
            if at[i + 1] - at[i] > 1:
                out["n_dup_lines"][a + i] = at[i + 1] - at[i] - len(np.unique(lines[at[i] : at[i + 1]]))
    return out
