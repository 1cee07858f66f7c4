"""Toxicity by weak supervision: many word and pattern voters, a label model over them, and a linear classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import Words, batches, mix
from .labelled import labelled_sample

#: Word lists in English, German, French and Spanish. Each is a voter that needs no labels; a word counts with any ending.
LEXICONS = (
    # names that people are called
    ("idiot", "moron", "loser", "imbecile", "dumbass", "trottel", "versager", "dummkopf", "crétin", "imbécil", "abruti", "gilipollas"),
    # contempt for what someone is
    ("stupid", "worthless", "pathetic", "disgusting", "wertlos", "erbärmlich", "widerlich", "stupide", "minable", "dégoûtant", "estúpid", "patétic", "asqueros"),
    # people as dirt or vermin
    ("scum", "trash", "vermin", "subhuman", "abschaum", "ungeziefer", "ordure", "vermine", "escoria", "alimaña"),
)
#: Without labels: the log odds of a text that no list votes on, and what each list adds.
PRIOR = (-4.0, 3.5)
#: Bytes of a word's start that make a pattern; 0 is the whole word.
STARTS = (4, 5, 6, 7, 8, 10, 0)


def _parts(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the starts of words and of whole words, with the places of these words."""
    size = words.end - words.start
    for k in STARTS:
        at = np.flatnonzero(size >= k) if k else np.arange(len(size))
        yield mix(words.span_hash(words.start[at], words.start[at] + k) + np.uint64(k) if k else words.hash), at


def word_hits(texts: list[str | None], wanted: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the places in the sorted hashes wanted that its words match, and how often."""
    likely = np.zeros(1 << 16, bool)
    likely[wanted >> np.uint64(48)] = True
    for a, b in batches(texts):
        words, found, where = Words(texts[a:b], lower=True), [], []
        for hashes, at in _parts(words):
            near = np.flatnonzero(likely[hashes >> np.uint64(48)])
            place = np.minimum(np.searchsorted(wanted, hashes[near]), len(wanted) - 1)
            right = wanted[place] == hashes[near]
            found.append(place[right])
            where.append(at[near[right]])
        text = np.searchsorted(words.first, np.concatenate(where), "right") - 1
        place, order = np.concatenate(found), np.argsort(text, kind="stable")
        bounds = np.searchsorted(text[order], np.arange(b - a + 1))
        for i in range(b - a):
            yield np.unique(place[order[bounds[i] : bounds[i + 1]]], return_counts=True)


@dataclass
class ToxicityModel:
    """Sorted hashes of word parts, the voter of each, and the linear classifier over the voters."""

    parts: np.ndarray
    voter: np.ndarray
    weights: np.ndarray

    def inputs(self, texts: list[str | None]) -> np.ndarray:
        """For each text a one, then for each voter whether it votes, then the logarithm of all hits."""
        out = np.zeros((len(texts), self.voter.max() + 3))
        out[:, 0] = 1
        for row, (place, count) in zip(out, word_hits(texts, self.parts), strict=False):
            row[1 + self.voter[place]] = 1
            row[-1] = np.log1p(count.sum())
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(texts) @ self.weights, -30, 30)))


def label_posteriors(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of class 1 for each row of votes (true: votes for class 1; false: abstains).

    The given labels are one more voter, taken as right nine times in ten at first. Rounds of expectation and maximisation
    estimate how often each voter votes in either class. Voters that still vote together within a class share
    their weight by the correlation that remains, so that ten spellings of one hint don't count as ten witnesses.
    """
    share = np.clip(labels.mean(), 0.01, 0.99)
    q = np.where(labels == 1, 0.9, 0.1 * share)
    right = np.array([0.9, 0.1])
    for _ in range(rounds):
        in_one, in_zero = (q @ votes + 1) / (q.sum() + 4), ((1 - q) @ votes + 0.05) / (len(q) - q.sum() + 4)
        rest = votes - np.outer(q, in_one) - np.outer(1 - q, in_zero)
        size = np.sqrt((rest**2).mean(0)) + 1e-6
        together = np.abs(rest.T @ rest / len(q) / np.outer(size, size))
        weight = 1 / np.maximum(1, np.where(together > 0.1, together, 0).sum(1))
        logit = np.log(share / (1 - share)) + votes @ (weight * np.log(in_one / in_zero)) + np.where(labels == 1, np.log(right[0] / right[1]), np.log((1 - right[0]) / (1 - right[1])))
        q = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        right = np.clip([(q @ labels) / q.sum(), ((1 - q) @ labels) / (1 - q).sum()], 0.001, 0.999)
        share = np.clip(q.mean(), 0.01, 0.99)
    return q


def _linear(x: np.ndarray, q: np.ndarray, damping: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft labels, by Newton's method.

    A vote never lowers the score: inputs whose weight comes out negative are left out, and the rest is fitted again.
    """
    used = np.ones(x.shape[1], bool)
    while True:
        part, w = x[:, used], np.zeros(used.sum())
        penalty = np.diag(np.where(np.arange(len(w)) == 0, 1e-3, damping))
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            w += np.linalg.solve((part * (p * (1 - p))[:, None]).T @ part + penalty, part.T @ (q - p) - penalty @ w)
        if (w[1:] >= 0).all():
            return np.bincount(np.flatnonzero(used), w, x.shape[1])
        used[np.flatnonzero(used)[1:][w[1:] < 0]] = False


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, where: Column | None = None, max_labelled: int = 12_000, max_voters: int = 96, least_found: int = 5,
    max_candidates: int = 4_000, lexicons: tuple[tuple[str, ...], ...] = LEXICONS, id_col: str = "doc_id", text_col: str = "text",
) -> ToxicityModel:
    """A model of the label toxic (0 or 1) from at most max_labelled labelled documents drawn by hash.

    where says which rows of labels may be drawn. Voters are the given lexicons, and words and starts of words that stand in
    least_found toxic documents or more and in few others; of these the max_candidates found in most toxic documents are looked
    at. They are chosen one by one for the toxic documents that have under three voters so far, until max_voters or until a
    new one would serve too few. If no labelled document is toxic, nothing can be learnt, and the lexicons vote with the weights of PRIOR.
    """
    sample = labelled_sample(docs, labels, "toxic", max_labelled, id_col, text_col, where)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            both: list[list[np.ndarray]] = [[], []]
            texts, toxic = part["text"].tolist(), part["label"].tolist()
            for a, b in batches(texts):
                words = Words(texts[a:b], lower=True)
                for hashes, at in _parts(words):
                    bounds = np.searchsorted(at, words.first)
                    for i in range(b - a):
                        both[toxic[a + i]].append(np.unique(hashes[bounds[i] : bounds[i + 1]]))
            for label, sets in enumerate(both):
                if sets:
                    found, n = np.unique(np.concatenate(sets), return_counts=True)
                    yield pd.DataFrame({"part": found.view(np.int64), "toxic": n * label, "other": n * (1 - label)})

    counts = sample.mapInPandas(count, "part long, toxic long, other long").groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    best = counts.where((F.col("toxic") >= least_found) & (F.col("toxic") >= 4 * F.col("other"))).orderBy(F.desc("toxic"), "other", "part").limit(max_candidates).toPandas()
    given = [np.concatenate([h for w in words for h in _starts(w)]) for words in lexicons]
    parts = np.unique(np.concatenate([best["part"].to_numpy(np.int64).view(np.uint64), *given]))

    def hits(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in found:
            each = [place.tolist() for place, _ in word_hits(part["text"].tolist(), parts)]
            each += [[]] * (len(part) - len(each))
            n = part["text"].str.len().fillna(0)
            yield pd.DataFrame({"doc": part["doc"], "label": part["label"], "n": n, "hits": each})

    rows = sample.mapInPandas(hits, "doc long, label int, n long, hits array<int>").toPandas().sort_values(["doc", "n"])
    labelled = rows["label"].to_numpy(float)
    votes = np.zeros((len(rows), len(parts)), bool)
    for row, places in zip(votes, rows["hits"], strict=True):
        row[np.asarray(places, int)] = True

    voter, toxic = np.full(len(parts), -1), votes[labelled == 1].astype(np.float32)
    served = np.zeros(len(toxic), int)
    for v, words in enumerate(given):
        voter[of_list := np.isin(parts, words)] = v
        served += toxic[:, of_list].any(1)
    for v in range(len(given), max_voters):
        gain = np.where(voter < 0, (served < 3) @ toxic, 0) if len(toxic) else np.zeros(len(parts))
        if gain.max() < max(least_found, 0.002 * len(toxic)):
            break
        voter[k := int(gain.argmax())] = v
        served = served + (toxic[:, k] > 0)
    kept = voter >= 0
    model = ToxicityModel(parts[kept], voter[kept], np.zeros(voter.max() + 3))
    if not len(toxic):
        model.weights[: len(given) + 1] = [PRIOR[0], *[PRIOR[1]] * len(given)]
    else:
        by_voter = np.zeros((len(rows), voter.max() + 1))
        for k in np.flatnonzero(kept):
            by_voter[:, voter[k]] = np.maximum(by_voter[:, voter[k]], votes[:, k])
        model.weights = _fit_weights(sample, model, rows, label_posteriors(by_voter, labelled))
    return model


def _starts(word: str) -> list[np.ndarray]:
    """The hash by which words that begin with this one are found, as exactly as STARTS allow."""
    k = max(k for k in STARTS if k <= len(word))
    words = Words([word], lower=True)
    return [mix(words.span_hash(words.start, words.start + k) + np.uint64(k))]


def _fit_weights(sample: DataFrame, model: ToxicityModel, rows: pd.DataFrame, posterior: np.ndarray) -> np.ndarray:
    def inputs(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc": part["doc"], "n": part["text"].str.len().fillna(0), "x": list(model.inputs(part["text"].tolist()))})

    x = sample.mapInPandas(inputs, "doc long, n long, x array<double>").toPandas().sort_values(["doc", "n"])
    return _linear(np.stack(x["x"].to_list()), posterior)


def toxicity(docs: DataFrame, model: ToxicityModel, least_score: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, score (0 to 1) and predicted (1 from least_score on) for every document row.

    The score depends on the text alone; a null or empty text scores as one without any vote.
    """

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            p = model.score(part["text"].tolist())
            yield pd.DataFrame({"doc": part["doc"], "score": p, "predicted": (p >= least_score).astype("int32")})

    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInPandas(score, "doc long, score double, predicted int").withColumnRenamed("doc", id_col)
