"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import Words, batches

#: Pairs of equal places that are held at once.
PAIRS_AT_ONCE = 1 << 20
#: Characters of benchmark text that one pass over the documents looks for, and so the bound of what is broadcast.
BLOCK_CHARS = 16_000_000
FOUND = pa.schema([("doc", pa.int64()), ("item", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32())])


def diagonals(places: np.ndarray, lo: np.ndarray, hi: np.ndarray, item: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest rows of agreeing runs as (item, document place, item place, number of runs).

    The run at places[k] of the document agrees with those at item places at[lo[k]:hi[k]] of item[lo[k]:hi[k]]. Where both
    repeat a phrase, pairs are as many as the product of both counts; they are taken PAIRS_AT_ONCE at a time, and only rows are kept.
    """
    parts, counts = [], np.cumsum(hi - lo)
    start = 0
    while start < len(places):
        end = max(start + 1, int(np.searchsorted(counts, (counts[start - 1] if start else 0) + PAIRS_AT_ONCE, "right")))
        n = hi[start:end] - lo[start:end]
        seed = np.arange(n.sum()) + np.repeat(lo[start:end] - np.cumsum(n) + n, n)
        parts.append(_joined(item[seed], np.repeat(places[start:end], n), at[seed], np.ones(len(seed), np.int64)))
        start = end
    return _joined(*(np.concatenate(x) for x in zip(*parts, strict=True)))


def _joined(item: np.ndarray, doc_at: np.ndarray, item_at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Rows of runs, with those joined that follow each other in the document and the item."""
    order = np.lexsort((doc_at, doc_at - item_at, item))
    item, doc_at, item_at, n = item[order], doc_at[order], item_at[order], n[order]
    follows = (item[1:] == item[:-1]) & (np.diff(doc_at - item_at) == 0) & (doc_at[1:] == doc_at[:-1] + n[:-1])
    heads = np.flatnonzero(np.append(True, ~follows))
    return item[heads], doc_at[heads], item_at[heads], np.add.reduceat(n, heads)


def tiles(doc: np.ndarray, item: np.ndarray, doc_at: np.ndarray, item_at: np.ndarray, lengths: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping matches (doc start, item start, words), longest first.

    The longest matches of `least` words or more stand at doc_at and item_at. What earlier tiles have covered is cut off, and a rest of `least` words or more
    takes part again with its own length.
    """
    waiting: dict[int, list[tuple[int, int]]] = {}
    for a, b, n in zip(doc_at.tolist(), item_at.tolist(), lengths.tolist(), strict=True):
        waiting.setdefault(n, []).append((a, b))
    in_doc, in_item, out = np.zeros(len(doc), bool), np.zeros(len(item), bool), []
    for n in range(max(waiting, default=0), least - 1, -1):
        for a, b in waiting.pop(n, ()):
            free = ~(in_doc[a : a + n] | in_item[b : b + n])
            if free.all():
                in_doc[a : a + n] = in_item[b : b + n] = True
                out.append((a, b, n))
                continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
            for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                if hi - lo >= least:
                    waiting.setdefault(hi - lo, []).append((a + lo, b + lo))
    return out


def benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", least_match: int = 5, coverage: float = 0.6
) -> DataFrame:
    """Benchmark items that documents contain: id, item_id, coverage, n_tiles.

    coverage is the part of the item's words under tiles: matches of least_match words or more, letters A-Z lower-cased, that
    don't overlap in the document or the item. Their order is free, so a passage whose sentences were moved counts
    too. An item of fewer words must match whole; items and documents without words match nothing. A row comes back for each
    document row and item that reach the given coverage. Other columns are ignored.

    Documents are read in place and never shuffled. The benchmark is looked for in blocks of at most about BLOCK_CHARS characters, one
    pass each, so what a task holds is bounded whatever the size of the benchmark.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_CHARS) + 1
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toPandas()
        part = source.mapInArrow(_matcher(rows, least_match, coverage), "doc long, item long, coverage double, n_tiles int")
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"doc": id_col, "item": item_col})


def _matcher(rows: pd.DataFrame, least_match: int, coverage: float):
    """A function for mapInArrow that finds the items of rows."""
    texts, words = rows["text"].tolist(), []
    for a, b in batches(texts):
        w = Words(texts[a:b], lower=True)
        words += [w.hash[w.first[k] : w.first[k + 1]] for k in range(b - a)]
    words += [np.empty(0, np.uint64)] * (len(texts) - len(words))
    seeds: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for least in {min(least_match, len(w)) for w in words if len(w)}:
        some = [k for k, w in enumerate(words) if min(least_match, len(w)) == least]
        runs = [_runs(words[k], least) for k in some]
        item, at = np.repeat(some, [len(r) for r in runs]), np.concatenate([np.arange(len(r)) for r in runs])
        order = np.argsort(flat := np.concatenate(runs), kind="stable")
        seeds[least] = flat[order], item[order], at[order]
    ids = rows["item"].tolist()

    def match(batches_of_rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = {}
        for least, (known, _, _) in seeds.items():
            likely[least] = np.zeros(1 << 16, bool)
            likely[least][known >> np.uint64(48)] = True
        for batch in batches_of_rows:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_pylist(find(likely, part.column(0).to_pylist(), part.column(1).to_pylist()), FOUND)

    def find(likely: dict[int, np.ndarray], docs: list[int | None], doc_texts: list[str | None]) -> list[dict]:
        out = []
        for a, b in batches(doc_texts):
            w = Words(doc_texts[a:b], lower=True)
            for least, (known, item, at) in seeds.items():
                runs = w.windows(least)
                near = np.flatnonzero(likely[least][runs >> np.uint64(48)])
                lo, hi = np.searchsorted(known, runs[near]), np.searchsorted(known, runs[near], "right")
                near, lo, hi = near[hi > lo], lo[hi > lo], hi[hi > lo]
                doc = np.searchsorted(w.first, near, "right") - 1
                inside = near + least <= w.first[doc + 1]
                for k in np.unique(doc[inside]):
                    mine = inside & (doc == k)
                    of, places, item_places, n = diagonals(near[mine] - w.first[k], lo[mine], hi[mine], item, at)
                    for j in np.unique(of):
                        own = of == j
                        if (n[own] + least - 1).sum() < coverage * len(words[j]):
                            continue
                        found = tiles(w.hash[w.first[k] : w.first[k + 1]], words[j], places[own], item_places[own], n[own] + least - 1, least)
                        covered = sum(t[2] for t in found) / len(words[j])
                        if covered >= coverage:
                            out.append({"doc": docs[a + k], "item": ids[j], "coverage": covered, "n_tiles": len(found)})
        return out

    return match


def _runs(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of width word hashes, as Words.windows() has them."""
    w = Words([])
    w.hash = words
    return w.windows(width)
