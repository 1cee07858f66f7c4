"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, id_col: str = "doc_id", text_col: str = "text", where: Column | None = None) -> DataFrame:
    """(doc, label, text) for at most `most` labelled ids, drawn by a hash of the id.

    An id with several labels counts with the highest. where: which rows of labels may be drawn. Only the drawn
    ids, not the texts, are broadcast, and their number is bounded.
    """
    rows = labels if where is None else labels.where(where)
    rows = rows.where(F.col(id_col).isNotNull() & F.col(label).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("doc")).agg(F.max(label).cast("int").alias("label"))
    drawn = rows.orderBy(F.xxhash64("doc"), "doc").limit(most)
    return docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "doc").select("doc", "label", "text")
