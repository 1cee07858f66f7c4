"""Passages that repeat across documents, found by MinHash bands over content-defined paragraphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .components import candidate_groups, connected_components, exact_links, lookup
from .hashing import Words, batches, mix

#: A cut is a word whose hash is the least among so many words on either side.
REACH = 5
#: MinHash bands of one row: sets with a similarity of 0.75 share one of two with a probability of 0.94.
BANDS = 2


def _pieces(words: Words, text: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word bound of each piece of a text of five words or more.

    Cuts depend on nearby words only, so a passage is cut alike wherever it stands, amid other text too.
    """
    lo, hi = int(words.first[text]), int(words.first[text + 1])
    near = words.triples[lo : hi - 2]
    cuts = np.empty(0, np.int64)
    if len(near) > 2 * REACH:
        least = np.lib.stride_tricks.sliding_window_view(near, 2 * REACH + 1).min(axis=1)
        cuts = np.flatnonzero(near[REACH : len(near) - REACH] == least) + REACH + lo
    bounds = np.concatenate([[lo], cuts, [hi]])
    long = np.diff(bounds) >= 5
    return bounds[:-1][long], bounds[1:][long]


def _sets(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, Words, tuple[np.ndarray, int]]]:
    """For each text with a piece: its place, piece bounds, shingles from the first piece on, words, and the code points before each byte and before the text."""
    for a, b in batches(texts):
        words = Words(texts[a:b], lower=True)
        words.triples, runs = words.windows(3), words.windows(5)
        chars = np.concatenate([[0], np.cumsum((words.raw & 0xC0) != 0x80)])
        for i in range(b - a):
            if words.first[i + 1] - words.first[i] >= 5:
                start, end = _pieces(words, i)
                if len(start):
                    yield a + i, start, end, runs, words, (chars, chars[words.text_at[i]])


def _signatures(start: np.ndarray, end: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Hash of each piece's shingles in order, and its least shingle under each band's order."""
    runs, end, start = runs[start[0] : end[-1] - 4], end - start[0], start - start[0]
    bounds = np.stack([start, end - 4], 1).ravel()[:-1]
    place = np.arange(len(runs)) - np.repeat(start, np.diff(np.append(start, len(runs))))
    whole = mix(np.add.reduceat(mix(runs + place.astype(np.uint64)), bounds)[::2])
    return whole, [np.minimum.reduceat(mix(runs ^ np.uint64(7 + band)), bounds)[::2] for band in range(BANDS)]


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75, min_words: int = 12) -> DataFrame:
    """Passages that stand in two or more documents: one row for each place of each passage.

    Columns: id; start and end (code points in the text); n_words; component_id (a number that all copies share);
    removed, false for the one copy that a corpus keeps. Rows with equal ids are documents of their own. Texts that
    are null, empty or under five words have no passages. Other columns are ignored.

    Texts are cut into pieces at content-defined points, about every 11 words, as shared passages often stand amid
    other text and not in paragraphs of their own. Pieces with equal shingles are reduced to one, pieces that share a
    MinHash band are compared by exact Jaccard similarity of their five-word shingles, and linked pieces make
    components. Neighbouring pieces that repeat join to passages; those under min_words are left alone. As the cut pieces
    leave up to about ten words at either end, the default finds passages from about 30 words on.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))

    def cut(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for at in range(0, batch.num_rows, 500):
                part, out = batch.slice(at, 500), []
                for i, start, end, runs, words, (chars, before) in _sets(part.column(1).to_pylist()):
                    signature, bands = _signatures(start, end, runs)
                    out.append([np.full(len(start), i), chars[words.start[start]] - before, chars[words.end[end - 1]] - before, end - start, signature.view(np.int64), *(b.view(np.int64) for b in bands)])
                if out:
                    place, *rest = (np.concatenate(x) for x in zip(*out, strict=True))
                    values = [part.column(0).take(pa.array(place)), part.column(2).take(pa.array(place)), *(pa.array(x.astype(np.int64)) for x in rest)]
                    yield pa.RecordBatch.from_arrays(values, ["doc", "row", "start", "end", "n_words", "signature", *(f"band{k}" for k in range(BANDS))])

    bands = [f"band{k}" for k in range(BANDS)]
    pieces = materialize(source.mapInArrow(cut, "doc long, row long, start long, end long, n_words long, signature long, " + ", ".join(f"{b} long" for b in bands)))
    distinct = pieces.groupBy("signature").agg(F.count("*").alias("copies"), F.min("doc").alias("doc"), *(F.min(b).alias(b) for b in bands))
    distinct = materialize(distinct)

    keys = distinct.select(F.col("signature").alias("id"), F.explode(F.array(*(F.struct(F.lit(k).alias("band"), F.col(b).alias("least")) for k, b in enumerate(bands)))).alias("key"))
    groups = materialize(candidate_groups(keys.select("id", F.xxhash64("key").alias("key"))))
    wanted = groups.withColumnRenamed("id", "signature").join(distinct.select("signature", "doc"), "signature")
    wanted = materialize(wanted.groupBy("doc").agg(F.collect_list(F.struct("signature", "cluster")).alias("wanted")))
    wanted = lookup(wanted, wanted.agg(F.sum(2 * F.size("wanted") + 4)).first()[0] or 0)

    def grams(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in found:
            for at in range(0, batch.num_rows, 500):
                part, ids, clusters, sets = batch.slice(at, 500), [], [], []
                asked = part.column(1).to_pylist()
                for i, start, end, runs, _, _ in _sets(part.column(0).to_pylist()):
                    cluster = {w["signature"]: w["cluster"] for w in asked[i]}
                    signature, _ = _signatures(start, end, runs)
                    for s, x, y in zip(signature.view(np.int64).tolist(), start, end, strict=True):
                        if s in cluster:
                            ids.append(s)
                            clusters.append(cluster[s])
                            sets.append(np.unique(runs[x : y - 4]).view(np.int64))
                if ids:
                    flat = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32), np.concatenate(sets))
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(clusters, pa.int64()), flat], ["id", "cluster", "grams"])

    texts = source.join(wanted, source["doc"].eqNullSafe(wanted["doc"])).select("text", "wanted")
    links = exact_links(materialize(texts.mapInArrow(grams, "id long, cluster long, grams array<long>")), percent)
    joined = materialize(connected_components(links)).select(F.col("node").alias("signature"), "component")

    # A piece repeats if it has copies or linked variants in two rows or more.
    repeated = distinct.where("copies > 1").select("signature").join(joined, "signature", "full").select("signature", F.coalesce("component", "signature").alias("component"))
    placed = pieces.select("doc", "row", "start", "end", "n_words", "signature").join(materialize(repeated), "signature")
    first = placed.groupBy("component").agg(F.min(F.struct("row", "start")).alias("first"), F.max("row").alias("last")).where("first.row < last")
    placed = placed.join(first.drop("last"), "component").withColumn("removed", F.expr("struct(row, start) <> first"))
    by_row = Window.partitionBy("row").orderBy("start")
    fresh = F.when((F.lag("removed").over(by_row) == F.col("removed")) & (F.col("start") - F.lag("end").over(by_row) <= 2), 0).otherwise(1)
    runs = placed.withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(by_row))
    found = runs.groupBy("row", "run").agg(
        F.first("doc").alias(id_col), F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n_words").alias("n_words"),
        F.min_by("component", "start").alias("component_id"), F.first("removed").alias("removed"),
    )
    return found.where(F.col("n_words") >= min_words).drop("row", "run")
