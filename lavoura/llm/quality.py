"""Quality rules: fixed limits and boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .labelled import labelled_sample
from .statistics import COUNTS, text_counts

#: What the trees see, and how the score may move with it.
FEATURES = {"words": 1, "word_length": 0, "symbols": -1, "bars": -1, "repeated_lines": -1, "repeated_words": -1, "line_words": 0, "digits": 0, "distinct_words": 0, "capitals": 0}


def features(counts: dict[str, np.ndarray] | pd.DataFrame) -> np.ndarray:
    """One row of FEATURES for each text."""
    c = {k: np.asarray(counts[k], float) for k in COUNTS}
    words, chars, lines = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1), np.maximum(c["n_lines"], 1)
    columns = (
        np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / chars, c["n_bars"] / words, c["n_dup_lines"] / lines, c["n_repeat_words"] / words,
        np.log1p(words / lines), c["n_digits"] / chars, c["n_distinct_words"] / np.sqrt(words), c["n_capitals"] / chars,
    )
    return np.stack(columns, 1)


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Trees for the label quality (0 or 1), from at most max_labelled labelled documents drawn by hash."""
    sample = labelled_sample(docs, labels, "quality", max_labelled, id_col, text_col)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc": part["doc"], "label": part["label"], **text_counts(part["text"].tolist())})

    rows = sample.mapInPandas(count, "doc long, label int, " + ", ".join(f"{k} long" for k in COUNTS)).toPandas().sort_values(["doc", "label", *COUNTS])
    return fit_trees(features(rows), rows["label"].to_numpy(float), np.array(list(FEATURES.values())))


def judge(texts: list[str | None], model: Trees, least_words: int = 20, most_repeated: int = 30, least_score: float = 0.5) -> dict[str, np.ndarray]:
    """Counts, base_failed, score and kept of each text.

    base_failed: under least_words words, or over most_repeated percent of the words in repeated runs. kept: not base_failed and
    a score of least_score or more. Null counts as empty and fails.
    """
    counts = text_counts(texts)
    failed = (counts["n_words"] < least_words) | (100 * counts["n_repeat_words"] > most_repeated * counts["n_words"])
    score = model.score(features(counts))
    return {**{k: counts[k] for k in COUNTS[:5]}, "base_failed": failed, "score": score, "kept": ~failed & (score >= least_score)}


def quality_rules(docs: DataFrame, model: Trees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every document row with what judge() finds. The other columns of docs are dropped."""

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"doc": part["doc"], **judge(part["text"].tolist(), model)})

    columns = ", ".join(f"{k} long" for k in COUNTS[:5])
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return source.mapInPandas(rows, f"doc long, {columns}, base_failed boolean, score double, kept boolean").withColumnRenamed("doc", id_col)


def keep_good(docs: DataFrame, model: Trees, text_col: str = "text") -> DataFrame:
    """The rows of docs that judge() keeps, with all columns."""

    def kept(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(start, 1000).to_pylist() for start in range(0, len(texts), 1000))
        return pa.array(np.concatenate([np.empty(0, bool), *(judge(part, model)["kept"] for part in parts)]))

    return docs.where(F.arrow_udf(kept, "boolean")(F.col(text_col)))
