"""The corpus operators over whole stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .byte_pairs import BytePairs, decoded_text, encode_texts, ids_sha256
from .chat import chat_digests, format_chats
from .collocations import collocations
from .decontamination import benchmark_leaks
from .html_text import extract_pages
from .jaccard_join import similar_documents
from .licenses import license_scan
from .mixing import mixture
from .quality import fit_quality, quality_rules
from .repeated_passages import repeated_passages
from .site_lines import drop_site_lines
from .toxicity import fit_toxicity, toxicity
from .whitening import whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back to digests, one row each."""
    return chat_digests(format_chats(turns))


def passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every place of every passage that stands in two or more documents."""
    return repeated_passages(_table(spark, folder, "documents"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the smallest id among its near copies."""
    return similar_documents(_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the ids, drawn by CRC-32, is held out of the fit."""
    docs, held_out = _table(spark, folder, "documents"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = fit_toxicity(docs, _table(spark, folder, "labels"), where=~held_out)
    return toxicity(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = _table(spark, folder, "documents")
    return quality_rules(docs, fit_quality(docs, _table(spark, folder, "labels")))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture of all sources takes."""
    mixed = mixture(_table(spark, folder, "documents"))
    return mixed.select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names."""
    return license_scan(_table(spark, folder, "documents"))


def documents_without_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the boilerplate lines of its source."""
    return drop_site_lines(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return extract_pages(_table(spark, folder, "pages"))


def benchmark_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain in whole or in large part."""
    return benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in units of its first 32 principal components."""
    return whiten(_table(spark, folder, "embeddings"))


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of each document and of the text that they decode to. tokenizer_dir defaults to TOKENIZER_DIR."""
    vocabulary = BytePairs.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found, sent = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary), spark.sparkContext.broadcast(vocabulary)
    digests = (ids_sha256(F.col("ids")).alias("ids_sha256"), F.sha2(F.encode(decoded_text(F.col("ids"), sent), "UTF-8"), 256).alias("decoded_sha256"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language."""
    return collocations(_table(spark, folder, "documents"))
