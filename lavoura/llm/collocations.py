"""Phrases whose words stand together more often than their parts do, for each language.

Counts are held as stripes: each prefix of a phrase keys the counts of the words that follow it. Tasks build stripes for their
texts, ship them in blocks, and blocks merge entry by entry. The stripe of a hot prefix is dealt over all blocks by its next
words, so no task gets more than its share. Phrases of n words are counted only where both phrases of n - 1 words inside
them are frequent, which a phrase of n words needs to be frequent itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .hashing import BATCH_BYTES, Words, mix

#: Entries that a task counts before it ships them, and words of all texts for each block of stripes.
HELD_ENTRIES, BLOCK_WORDS = 1 << 21, 2_000_000
#: Bits of the filter of frequent phrases. It has this size for any corpus: a full one lets more phrases pass, but loses none.
FILTER_BITS = 27
#: Punctuation and line ends, which phrases don't cross, become line feeds, and letters A-Z become a-z.
_PLAIN = bytes.maketrans(b".,;:!?\x0b\x0c\r" + bytes(range(65, 91)), b"\n" * 9 + bytes(range(97, 123)))
_U = np.uint64
_STRIPES = "block int, prefix binary, next binary, n binary"


def _key(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit value for a phrase, from that of its first words and its last word."""
    return mix(prefix * _U(0x9E3779B97F4A7C15) + word)


def _runs(langs: list[str], texts: list[str | None]) -> Iterator[tuple[str, Words, np.ndarray, np.ndarray]]:
    """For blocks of texts of one language: the language, the words, their keys, and the number of the piece that each stands in."""
    for lang in dict.fromkeys(langs):
        own, seed = [t for t, of in zip(texts, langs) if of == lang and t], Words([lang]).span_hash(np.array([0]), np.array([len(lang.encode())]))
        start = size = 0
        for i, text in enumerate([*own, None]):
            if i > start and (text is None or size + len(text) > BATCH_BYTES):
                words = Words([t.encode().translate(_PLAIN) for t in own[start:i]])
                breaks = np.cumsum(words.raw == 10)
                yield lang, words, _key(seed, words.hash), breaks[words.start]
                start, size = i, 0
            size += len(text or "")


def _summed(keys: tuple[np.ndarray, ...], n: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Distinct combinations of keys, in order, with the sums of n."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    first = np.ones(len(order), bool)
    first[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(first)
    return tuple(k[at] for k in keys), np.add.reduceat(n[order], at) if len(at) else n[:0]


def count_words(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """(lang, word, key, n) for each word of each language; the row without a word counts all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {}
            for lang, words, keys, _ in _runs(*(c.to_pylist() for c in batch.columns)):
                own, at, n = np.unique(keys, return_index=True, return_counts=True)
                found.setdefault(lang, []).append((own, n, [bytes(words.raw[a:b]) for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]))
            for lang, parts in found.items():
                keys, n, texts = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), [t for p in parts for t in p[2]]
                own, at, code = np.unique(keys, return_index=True, return_inverse=True)
                total = np.zeros(len(own), np.int64)
                np.add.at(total, code, n)
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang] * (len(own) + 1), "word": pa.array([*(texts[i] for i in at.tolist()), None], pa.binary()).cast(pa.string()),
                    "key": np.append(own.view(np.int64), 0), "n": np.append(total, total.sum()),
                })

    found = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def frequent_filter(keys: DataFrame) -> Broadcast:
    """A bitmap of 2 ** FILTER_BITS bits with a bit for each key, sent to all tasks."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    words = keys.select(F.shiftright(place, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
    set_bits = words.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[set_bits["at"]] = set_bits["bits"]
    return keys.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> _U(64 - FILTER_BITS)
    return (bitmap[place >> _U(3)] >> (place & _U(7)).astype(np.uint8)) & 1 > 0


def count_extensions(docs: DataFrame, lang_col: str, text_col: str, length: int, frequent: Broadcast, blocks: int, least: int) -> DataFrame:
    """(prefix, next, key, n) for each phrase of `length` words that occurs `least` times or more.

    prefix is the key of all words but the last, next that of the last word, key that of the phrase. frequent holds the phrases of one word less.
    """

    def ship(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        (prefix, following), n = _summed(tuple(np.concatenate([p[i] for p in parts]) for i in (0, 1)), np.concatenate([p[2] for p in parts]))
        block = (_key(prefix, following) % _U(blocks)).astype(np.int32)
        order = np.argsort(block, kind="stable")
        own, at = np.unique(block[order], return_index=True)
        cut = lambda x, kind: pa.array([p.astype(kind).tobytes() for p in np.split(x[order], at[1:])], pa.binary())
        return pa.RecordBatch.from_pydict({"block": own, "prefix": cut(prefix, _U), "next": cut(following, _U), "n": cut(n, np.uint32)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, bitmap = [], 0, frequent.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                for _, _, keys, piece in _runs(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    prefix = keys
                    for k in range(1, length - 1):  # phrases of one word less
                        prefix = _key(prefix[:-1], keys[k:])
                    if len(keys) < length:
                        continue
                    fine = _passes(bitmap, prefix)
                    fine = fine[:-1] & fine[1:] & (piece[: len(piece) - length + 1] == piece[length - 1 :])
                    (own, following), n = _summed((prefix[:-1][fine], keys[length - 1 :][fine]), np.ones(np.count_nonzero(fine), np.int64))
                    held.append((own, following, n))
                    size += len(n)
                    if size >= HELD_ENTRIES:
                        yield ship(held)
                        held, size = [], 0
        if size:
            yield ship(held)

    def merge(stripes: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(stripes.column(name).to_pylist()), kind)
        (prefix, following), n = _summed((read("prefix", _U), read("next", _U)), read("n", np.uint32).astype(np.int64))
        prefix, following, n = (x[n >= least] for x in (prefix, following, n))
        signed = {"prefix": prefix, "next": following, "key": _key(prefix, following)}
        return pa.table({k: v.view(np.int64) for k, v in signed.items()} | {"n": n})

    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    return texts.mapInArrow(count, _STRIPES).groupBy("block").applyInArrow(merge, "prefix long, next long, key long, n long")


def _exact(column: str | Column) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(20,0)")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 30, longest: int = 4, most: int = 2000) -> DataFrame:
    """The best phrases of two to `longest` words of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are runs of characters other than space and tab, letters A-Z lower-cased; phrases don't cross `.,;:!?` and line ends. A phrase needs
    a >= least occurrences, overlapping ones included. For each cut into two parts with l and r occurrences its score is
    floor(2000000 * a / (l + r)); the lowest counts, at the first cut that has it. Phrases inside a longer frequent phrase with at least
    80% of their occurrences are dropped. Each language gives its first `most` phrases by score, a and phrase; n counts all its words.

    A null language is `und`. Null and empty texts have no words, repeated rows count again, other columns are ignored. Without frequent phrases there are no rows.
    """
    words = materialize(count_words(docs, lang_col, text_col).where((F.col("n") >= least) | F.col("word").isNull()))
    totals, known = words.where("word IS NULL").select("lang", F.col("n").alias("total")), words.where("word IS NOT NULL")
    total = totals.agg(F.sum("total")).first()[0] or 0
    # phrases[k]: those of k words as the keys w1 to wk of their words, the key of the phrase, and n
    phrases = {1: known.select(F.col("key").alias("w1"), "key", "n")}
    for k in range(2, longest + 1):
        found = materialize(count_extensions(docs, lang_col, text_col, k, frequent_filter(phrases[k - 1].select("key")), total // BLOCK_WORDS + 1, least))
        shorter = phrases[k - 1].withColumnRenamed("key", "prefix").drop("n")
        phrases[k] = materialize(found.join(shorter, "prefix").select(*shorter.columns[: k - 1], F.col("next").alias(f"w{k}"), "key", "n"))
    scored = [_scored(phrases, k, longest) for k in range(2, longest + 1)]
    every = scored[0]
    for other in scored[1:]:
        every = every.unionByName(other, allowMissingColumns=True)
    every = every.join(known.select(F.col("key").alias("w1"), "lang"), "w1")
    near = materialize(every.withColumn("place", F.expr("rank() OVER (PARTITION BY lang ORDER BY score DESC, a DESC)")).where(F.col("place") <= most))
    for k in range(1, longest + 1):
        near = near.join(known.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"t{k}")), f"w{k}", "left")
    near = near.withColumn("phrase", F.concat_ws(" ", *(f"t{k}" for k in range(1, longest + 1))))
    ranked = near.withColumn("rank", F.expr("row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)").cast("long")).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _scored(phrases: dict[int, DataFrame], k: int, longest: int) -> DataFrame:
    """Phrases of k words (w1 to wk, a, l, r, score) that no longer phrase covers."""
    words = [f"w{i}" for i in range(1, k + 1)]
    out = phrases[k].select(*words, F.col("n").alias("a"))
    if k < longest:
        longer = [f"w{i}" for i in range(1, k + 2)]
        inside = [phrases[k + 1].select(*(F.col(w).alias(x) for w, x in zip(part, words)), "n") for part in (longer[:-1], longer[1:])]
        most = inside[0].union(inside[1]).groupBy(*words).agg(F.max("n").alias("covered"))
        out = out.join(most, words, "left").where(~F.coalesce(_exact("covered") * 100 >= _exact("a") * 80, F.lit(False))).drop("covered")
    cuts = []
    for cut in range(1, k):
        left = phrases[cut].select(*words[:cut], F.col("n").alias(f"l{cut}"))
        rest = phrases[k - cut].select(*(F.col(f"w{i + 1}").alias(w) for i, w in enumerate(words[cut:])), F.col("n").alias(f"r{cut}"))
        out = out.join(left, words[:cut]).join(rest, words[cut:])
        score = F.expr(f"CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l{cut} AS DECIMAL(20,0)) + r{cut})")
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.col(f"l{cut}").alias("l"), F.col(f"r{cut}").alias("r")))
    best = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return out.select(*words, "a", best.alias("best")).select(*words, "a", "best.l", "best.r", "best.score")
