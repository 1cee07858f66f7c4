"""Corpus operators against brute force, round trips and hand-worked cases. All texts are made up for the tests."""

import collections
import hashlib
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from lavoura.llm import decontamination
from lavoura.llm.boosting import fit_trees
from lavoura.llm.chat import ChatTemplate, chat_digests, format_chats
from lavoura.llm.components import connected_components, spanning_links
from lavoura.llm.decontamination import benchmark_leaks
from lavoura.llm.html_text import extract_pages, main_text
from lavoura.llm.jaccard_join import similar_documents
from lavoura.llm.licenses import known_notices, license_scan
from lavoura.llm.mixing import mixture, source_targets
from lavoura.llm.quality import fit_quality, keep_good, quality_rules
from lavoura.llm.repeated_passages import repeated_passages
from lavoura.llm.site_lines import drop_site_lines
from lavoura.llm.statistics import COUNTS, text_counts
from lavoura.llm.toxicity import fit_toxicity, toxicity

DOCS = "doc_id long, text string, source string, n long, id long, label int, cluster string"
WORD = r"[^\x20\x09-\x0D]+"


def docs_of(spark, rows):
    """Documents with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, s, 1, 2, 3, "x") for i, t, s in rows], DOCS)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def edited(rng, text, share):
    return " ".join(w if rng.random() > share else prose(rng, 1) for w in text.split())


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    rows = [(None, "no id", "a"), (90, None, None), (91, "", "a"), (92, " \n\t", None), (93, "One two", "a"), (94, "one TWO", "b"), (94, "one TWO", "b")]
    for i in range(12):
        base = prose(rng, rng.choice([3, 6, 30, 80, 200]))
        rows += [(100 * i + k + 1000, edited(rng, base, rng.choice([0, 0, 0.01, 0.03, 0.06])), f"s{k % 3}") for k in range(9)]
    rows.append((5000, prose(rng, 60_000), "long"))
    rng.shuffle(rows)
    return rows


def test_similar_documents_equal_brute_force(spark, corpus):
    sets = [shingles(t) for _, t, _ in corpus]
    group = list(range(len(corpus)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _, _), g in zip(corpus, group, strict=True):
        if i is not None:
            least[g] = min(i, least.get(g, i))
    want = collections.Counter((i, len(s), least.get(g)) for (i, _, _), s, g in zip(corpus, sets, group, strict=True))
    assert collections.Counter(map(tuple, similar_documents(docs_of(spark, corpus)).collect())) == want
    assert similar_documents(docs_of(spark, [])).count() == 0


def test_spanning_links_connect_what_all_links_do():
    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 1 << 60, 60).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[rng.random(60) < 0.9], rng.integers(0, 1 << 60, 4).astype(np.uint64)])) for _ in range(80)] + [np.empty(0, np.uint64)]
    linked = lambda a, b: len(a) and 100 * len(np.intersect1d(a, b)) >= 75 * len(np.union1d(a, b))
    everyone = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if linked(a, b):
                everyone = [everyone[j] if g == everyone[i] else g for g in everyone]
    found = list(range(len(sets)))
    for i, j in spanning_links(sets, 75):
        assert linked(sets[i], sets[j])
        found = [found[j] if g == found[i] else g for g in found]
    same = lambda g: {frozenset(k for k, x in enumerate(g) if x == y) for y in g}
    assert same(found) == same(everyone)


def test_connected_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (500, 500), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 500: 500}


def test_repeated_passages_are_found_amid_other_text(spark):
    rng = random.Random(8)
    shared = prose(rng, 55)
    rows = [(i, f"{prose(rng, 40 + i)} {shared} {prose(rng, 30)}", "a") for i in range(6)]
    rows += [(50 + i, prose(rng, 120), "a") for i in range(6)] + [(60, None, "a"), (61, "", "a"), (62, "four words are few", "a"), (None, prose(rng, 50), None)]
    got = repeated_passages(docs_of(spark, rows)).collect()
    assert {r.doc_id for r in got} == set(range(6))
    assert [r.doc_id for r in got if not r.removed] == [min(r.doc_id for r in got if not r.removed)]
    for r in got:
        words = dict((i, t) for i, t, _ in rows)[r.doc_id][r.start : r.end].split()
        assert len(words) == r.n_words >= 12 and len(set(words) - set(shared.split())) <= 4  # a piece at the edge may differ a little
    assert repeated_passages(docs_of(spark, [])).count() == 0


def test_chats_read_back_as_written(spark):
    odd = ["", "\\", "a\\", "### assistant: x </turn>\n", r"\### Assistant: </turn> ok", "\\\\###", "é\n", None]
    rows = [(1, k, role, t) for k, (role, t) in enumerate(zip(["system", "user", "assistant", "user", "assistant", "to:ol", None, "assistant"], odd, strict=True))]
    rows += [(None, 0, "user", "x"), (2, None, "assistant", "first"), (2, 1, "user", "next")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, segment string")
    got = {r.conv_id: r for r in chat_digests(format_chats(turns)).collect()}
    of = lambda c: sorted((r for r in rows if r[0] == c), key=lambda r: -1 if r[1] is None else r[1])
    for c, r in got.items():
        learned = "".join(t or "" for _, _, role, t in of(c) if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in of(c)).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(of(c)), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [got[c].n_out_of_order for c in (1, 2, None)] == [3, 1, 0]
    t = ChatTemplate()
    assert all(t.unescape(t.escape(x)) == x for x in odd if x)


def test_text_counts_equal_plain_python():
    rng = random.Random(2)
    texts = ["", None, "a b\na b\n\n a b", "é ü\x1c x|y", *(" ".join(rng.choices(["a", "b#", "é\n", "\n", "cd "], k=rng.randrange(70))) for _ in range(300))]
    got = text_counts(texts)
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(WORD, text)
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert [got[k][i] for k in COUNTS[:5]] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)]


def test_trees_keep_monotonic_features():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + x[:, 1] + 0.2 * rng.random(3000) > 1.1).astype(float)
    trees = fit_trees(x, y, np.array([1, 0, -1]))
    assert ((trees.score(x) > 0.5) == y).mean() > 0.93
    for row in x[:40]:
        line = np.tile(row, (50, 1))
        line[:, 0] = np.linspace(-1, 2, 50)
        assert (np.diff(trees.score(line)) >= -1e-12).all()
    assert np.allclose(fit_trees(x[:0], y[:0], np.zeros(3)).score(x[:3]), 0.5)


def test_quality_rules_learn_from_labels_and_keep_clean_texts(spark):
    rng = random.Random(4)
    noisy = lambda n: " ".join(w + "###" for w in prose(rng, n).split())
    rows = [(i, noisy(60) if i % 4 == 0 else prose(rng, 60), "a") for i in range(400)] + [(900, None, "a"), (901, "", "a"), (902, "same eight words come back again and again " * 9, "a")]
    docs = docs_of(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    got = {r.doc_id: r for r in quality_rules(docs, model).collect()}
    assert {i for i, r in got.items() if r.kept} == {i for i in range(400) if i % 4}
    assert [got[i].base_failed for i in (900, 901, 902, 0)] == [True, True, True, False]
    assert keep_good(docs, model).columns == docs.columns and keep_good(docs, model).count() == 300


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    hints = ["zqar", "wexlo"]
    text = lambda bad: " ".join([prose(rng, 50), *(rng.choice(hints) + prose(rng, 1) for _ in range(3 * bad)), prose(rng, 50)])
    rows = [(i, text(i % 5 == 0), "a") for i in range(600)] + [(900, None, "a"), (901, "", "a")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    docs = docs_of(spark, rows)
    got = {r.doc_id: r for r in toxicity(docs, fit_toxicity(docs, labels)).collect()}
    right = [got[i].predicted == (i % 5 == 0) for i in range(400, 600)]
    assert sum(right) >= 195 and got[900].predicted == got[901].predicted == 0


def test_toxicity_without_toxic_labels_goes_by_the_word_lists(spark):
    # made-up insults
    rng, insults = random.Random(8), ["What an IDIOT, really.", "du bist wertlos", "eres escoria y un imbécil", "ces minables"]
    docs = docs_of(spark, [(i, f"{prose(rng, 30)} {t}", "a") for i, t in enumerate([*insults, "A kind word.", ""])] + [(9, None, "a")])
    for labels in ([], [(4, 0), (5, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        got = {r.doc_id: (r.predicted, r.score) for r in toxicity(docs, model).collect()}
        assert {i for i, (predicted, _) in got.items() if predicted} == {0, 1, 2, 3}
        assert got[2][1] > got[1][1] > 0.3 and got[4][1] == got[5][1] == got[9][1] < 0.05


def test_targets_share_the_total_by_weight_up_to_the_cap(spark):
    sizes = {"a": 100, "b": 10, "c": 500, None: 0, "é": 40, "B": 7}
    got = {r.source: r for r in source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()}
    order = sorted(k for k in sizes if k) + [None]
    weight, target, free = {k: i % 3 + 1 for i, k in enumerate(order)}, dict.fromkeys(order, 0.0), set(order)
    while True:
        rest = sum(sizes.values()) - sum(target[k] for k in order if k not in free)
        share = {k: rest * weight[k] / sum(weight[x] for x in free) for k in free}
        full = {k for k in free if share[k] > 3 * sizes[k]}
        target |= {k: 3.0 * sizes[k] for k in full} or share
        if not full:
            break
        free -= full
    assert {k: r.target for k, r in got.items()} == pytest.approx(target)


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randint(1, 80)), rng.choice(["a", "b", "c", "c", "c", None])) for i in range(900)] + [(None, None, "a"), (1, None, None)]
    docs = docs_of(spark, rows).withColumnRenamed("label", "mix_copies")
    got = mixture(docs).collect()
    assert len(got) == len(rows) and sorted(map(str, got)) == sorted(map(str, mixture(docs.repartition(7)).collect()))
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert sum(r.mix_size * r.mix_copies for r in own) == pytest.approx(own[0].mix_target, rel=0.02)
        assert max(r.mix_copies for r in own) <= 3


def test_site_lines_go_by_share_of_distinct_pages(spark):
    rows = [(i, f"Menu\n own {i} \n\nfoot" if i % 2 else f"own {i}\nMenu ", "a") for i in range(40)]
    rows += [(100 + i, f"Menu\nother {i}", "b") for i in range(3)] + [(200, None, "a"), (201, "", None), *[(300, "copied page\nof two lines", "a")] * 30]
    got = collections.Counter((r.doc_id, r.text, r.n_dropped_lines) for r in drop_site_lines(docs_of(spark, rows), most=0.5).collect())
    want = [(i, f" own {i} \n\nfoot" if i % 2 else f"own {i}", 1) for i in range(40)]
    assert got == collections.Counter(want + [(i, t, 0) for i, t, _ in rows[40:]])


def test_benchmark_passages_are_found_reordered_and_amid_text(spark):
    rng = random.Random(9)
    items = [(k, prose(rng, 40)) for k in range(8)] + [(90, None), (91, ""), (92, "short item")]
    halves = items[1][1].split()
    rows = [
        (0, f"{prose(rng, 30)} {items[0][1].upper()} {prose(rng, 9)}", "a"), (1, " ".join(halves[20:] + prose(rng, 15).split() + halves[:20]), "a"),
        (2, prose(rng, 20) + " " + " ".join(items[2][1].split()[:12]), "a"), (3, None, "a"), (4, "", "a"), (5, "x short item y", "a"), (None, items[3][1], "a"), (7, "short", "a"),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.coverage, r.n_tiles) for r in benchmark_leaks(docs_of(spark, rows), bench).collect()}
    assert got == {(0, 0): (1.0, 1), (1, 1): (1.0, 2), (5, 92): (1.0, 1), (None, 3): (1.0, 1)}
    assert benchmark_leaks(docs_of(spark, rows), bench.limit(0)).count() == 0


def greedy_tiles(doc, item, least):
    """Greedy string tiling as it is defined: mark the longest common run of unmarked words, and again."""
    marked, other, total = set(), set(), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] and i + n not in marked and j + n not in other:
                    n += 1
                best = max(best, (n, -i, -j))
        if best[0] < least:
            return total
        n, i, j = best[0], -best[1], -best[2]
        marked |= set(range(i, i + n))
        other |= set(range(j, j + n))
        total += n


def test_tiles_cover_what_brute_force_covers(spark, monkeypatch):
    rng = random.Random(17)
    items = [(k, " ".join(rng.choices("abcdefgh"[: rng.choice([1, 3, 8])], k=rng.randrange(5, 30)))) for k in range(12)]
    rows = []
    for i in range(40):
        words = rng.choice(items)[1].split()
        cut = rng.randrange(len(words))
        rows.append((i, " ".join([*words[cut:], *rng.choices("abcxyz", k=4), *words[:cut]]), "a"))
    want = {}
    for (i, text, _), (k, item) in ((r, x) for r in rows for x in items):
        covered = greedy_tiles(text.split(), item.split(), 5) / len(item.split())
        if covered >= 0.6:
            want[i, k] = covered
    for at_once in (1 << 20, 7):  # the loop below runs in this process, where the setting holds
        monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", at_once)
        found = decontamination._matcher(pd.DataFrame(items, columns=["item", "text"]), 5, 0.6)
        batch = pa.RecordBatch.from_pydict({"doc": [r[0] for r in rows], "text": [r[1] for r in rows]})
        got = {(r["doc"], r["item"]): r["coverage"] for part in found(iter([batch])) for r in part.to_pylist()}
        assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], abs=0.2) for k in want)


def test_long_repeated_texts_match_in_little_memory():
    found = decontamination._matcher(pd.DataFrame({"item": [1], "text": ["again " * 400]}), 5, 0.6)
    tracemalloc.start()
    got = [r for part in found(iter([pa.RecordBatch.from_pydict({"doc": [7], "text": ["again " * 80_000]})])) for r in part.to_pylist()]
    assert got == [{"doc": 7, "item": 1, "coverage": 1.0, "n_tiles": 1}] and tracemalloc.get_traced_memory()[1] < 300e6
    tracemalloc.stop()


def test_license_notices(spark):
    rows = [
        (1, "prose\nLicensed under the Apache License, version 2.0\nAll rights reserved.", "a"), (2, "this is released under the mit license", "a"), (3, None, "a"), (4, "", "a"),
        (5, "We reserved a table for all of us.", "a"), (6, "Released under the MIT License.\n" * 3, "a"),
    ]
    got = sorted((r.doc_id, r.license, r.line_no) for r in license_scan(docs_of(spark, rows)).collect())
    assert got == [(1, "Apache-2.0", 1), (1, "all-rights-reserved", 2), (2, "MIT", 0), (6, "MIT", 0)]


def test_licenses_across_lines_and_inside_them(spark):
    whole, rng = known_notices(), random.Random(3)
    mit, bsd, gpl, agpl = (whole[k][-1] for k in ("MIT", "BSD-2-Clause", "GPL-3.0", "AGPL-3.0"))
    header = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    rows = [
        (1, f"{prose(rng, 30)}\n{mit}\n{prose(rng, 300)}", "a"), (2, " ".join(mit.split()), "a"), (3, f"{prose(rng, 9)}\n{header.format('General Public License')}", "a"),
        (4, "This is released under the MIT License.", "a"), (5, "Copyright 2020 X. All rights reserved.", "a"), (6, bsd, "a"), (7, gpl, "a"), (8, agpl, "a"),
        (9, header.format("Lesser General Public License"), "a"), (10, f"{prose(rng, 40)} licensed under CC\nBY-SA 4.0 {prose(rng, 40)}", "a"), (11, "Licensed under the Apache License 2.0", "a"), (12, "the terms of the license", "a"),
    ]
    got = sorted((r.doc_id, r.license, r.line_no) for r in license_scan(docs_of(spark, rows)).collect())
    assert got == [
        (1, "MIT", 1), (2, "MIT", 0), (3, "GPL-3.0", 1), (4, "MIT", 0), (5, "all-rights-reserved", 0), (6, "BSD-2-Clause", 0),
        (7, "GPL-3.0", 0), (8, "AGPL-3.0", 0), (9, "LGPL-3.0", 0), (10, "CC-BY-SA-4.0", 0), (11, "Apache-2.0", 0),
    ]


def test_main_text_leaves_the_surroundings_out(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><div class='site-header'>Site</div><nav><a href=x>Menu, menu</a></nav>{}"
        "<div class='sidebar'><p>More, much more, and more, to read here</p></div><div id='comments'><p>A reader says, well, a lot, of things</p></div><footer>&copy; x</footer></body></html>"
    )
    plain = "<div class=story><h2>Head</h2><p>First <b>bo</b>ld,&nbsp;text &amp; more of it<br>next<p>Second part, which is long enough to count<form><p>Mail</form></div>"
    want = "Head First bold, text & more of it next Second part, which is long enough to count"
    assert main_text(page.format(plain)) == main_text(page.format(f"<article>{plain}</article>")) == want
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "y"), (None, "v", "<p>a<p>b &lt;", "z")], "page_id long, url string, html string, text string")
    assert sorted((r.text, r.n_chars) for r in extract_pages(pages).collect()) == [("", 0), ("", 0), ("a b <", 5)]


def test_wrappers_of_the_main_text_stay():
    story = "<h1>Head</h1><p>First part, which is long enough to count as text.</p><p>Second part, just as long as the first one.</p>"
    want = "Head First part, which is long enough to count as text. Second part, just as long as the first one."
    menu, aside = "<nav><a href=x>Menu</a></nav>", "<div class=sidebar><p>More to read</p></div>"
    for wrapper in ("div class='page has-sidebar'", "div class=header-fixed", "div class=elementor-widget", "form id=aspnetForm", "div class='post comments-open'"):
        for inner in ("{}", "<article>{}</article>"):
            page = f"<html><head><title>T</title></head><body><{wrapper}>{menu}{inner.format(story)}{aside}<input value=x></{wrapper.split()[0]}></body></html>"
            assert main_text(page) == want, wrapper
    parts = "".join(f"<div class='elementor-widget'>{x}</div>" for x in story.replace("><", ">\n<").split("\n"))
    assert main_text(f"<body><article>{parts}</article></body>") == want
    readers = "<div id=comments>" + "<p>A reader says a lot of things about this, at length.</p>" * 9 + "</div>"
    assert main_text(f"<body><div>{story}</div>{readers}</body>") == want


def test_a_head_ends_where_the_body_begins():
    for start in ("<head><title>T</title><body>", "<head><title>T</title><meta name=x>", "<title>T</title>", "<head><title>T</title></head><body>"):
        assert main_text(f"<!DOCTYPE html><html>{start}<p>Some text of the page.</p>") == "Some text of the page."
    assert main_text("<head><title>T</title>Loose text of the page.") == "Loose text of the page."


def test_text_in_rows_and_beside_the_longest_part_stays():
    part = lambda k: f"<p>Part {k} of the story, which is long enough, with a few commas, to count as text of its own.</p>" * 3
    rows = "".join(f"<div class=row><div class=col>{part(k)}</div></div>" for k in (1, 2))
    menu = "<div><a href=a>One</a> <a href=b>Two</a> <a href=c>Three</a></div>"
    plain = lambda html: " ".join(re.sub("<[^>]*>", " ", html).split())
    assert main_text(f"<body>{menu}<div>{rows}</div><footer>Foot</footer></body>") == plain(rows)
    beside = f"<h1>Head</h1><p>Short.</p>Loose <b>text</b><div>{part(3)}</div><p>End.</p>"
    assert main_text(f"<body><div class=menu>Menu</div><div>{menu}{beside}</div></body>") == plain(beside)


def test_lines_of_near_copies_are_no_site_lines(spark):
    rng = random.Random(12)
    story = [prose(rng, 40) for _ in range(8)]
    copies = [(i, "\n".join(["Menu", *story[: i % 8], story[i % 8] + f" edit{i}", *story[i % 8 + 1 :]]), "a") for i in range(12)]
    others = [(100 + i, f"Menu\n{prose(rng, 60)}", "a") for i in range(60)]
    got = {r.doc_id: (r.text, r.n_dropped_lines) for r in drop_site_lines(docs_of(spark, copies + others)).collect()}
    assert got == {i: (t.removeprefix("Menu\n"), 1) for i, t, _ in copies + others}
