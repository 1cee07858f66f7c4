"""Collocations against brute force. All texts are made up for the tests."""

import collections
import random
import re

import pytest

from lavoura.llm import collocations as module
from lavoura.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, word string, n string, a string"
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(rows, least, most):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * f[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, l, r, words[lang], -score


@pytest.mark.parametrize("held", [1 << 21, 50])
def test_phrases_equal_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(module, "HELD_ENTRIES", held)
    monkeypatch.setattr(module, "BLOCK_WORDS", held * 10)
    rng = random.Random(5)
    words = ["New", "york", "of", "the", "é x", "A", "b", "\x1c", "zz"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", "\n", ": "]) for _ in range(rng.randrange(60)))
    rows = [(text(), rng.choice(["en", "en", "en", "de", None])) for _ in range(150)] + [("same same same same same " * 30, "en"), ("the new york of a b " * 9, "en")]
    rows += [(None, "en"), ("", None), (None, None), ("alone", "xx"), ("b zz " * 3000, "de")]
    docs = spark.createDataFrame([(1, t, lang, "x", "y", "z") for t, lang in rows], SCHEMA).repartition(3)
    for most in (2000, 7):
        got = [tuple(r) for r in collocations(docs, least=5, most=most).collect()]
        assert sorted(got) == sorted(brute_force(rows, 5, most))


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([(1, None, None, "x", "y", "z"), (2, "few words", "en", "x", "y", "z")], SCHEMA)
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0
