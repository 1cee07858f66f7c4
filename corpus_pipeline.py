"""Documents to a training mixture: STAGES in order, each on what the one before kept.

Each stage is a function of (spark, docs, folder), where folder holds the tables labels and benchmark, and returns a
DataFrame. run() writes each result as Parquet below the shared checkpoint folder and reads it for the next stage, so a
lost executor costs tasks of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lavoura.llm.components import lookup
from lavoura.llm.decontamination import benchmark_leaks
from lavoura.llm.jaccard_join import similar_documents
from lavoura.llm.mixing import mixture
from lavoura.llm.quality import fit_quality, keep_good
from lavoura.llm.site_lines import drop_site_lines
from lavoura.session import materialize


def _with_key(docs: DataFrame) -> DataFrame:
    """docs with _key, which rows share only if id and text are equal."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def without_site_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the boilerplate lines of their source; n_chars follows the text."""
    return drop_site_lines(docs).drop("n_dropped_lines").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; documents without words all stay, but for repeated rows."""
    keyed = _with_key(docs)
    groups = materialize(similar_documents(keyed, id_col="_key"))
    surplus = groups.where("_key <> component_id").select("_key").distinct()
    repeated = materialize(groups.where("_key = component_id").groupBy("_key").count().where("count > 1").select("_key"))
    single = keyed.join(lookup(materialize(surplus.union(repeated))), "_key", "left_anti")
    once = keyed.join(lookup(repeated), "_key", "left_semi").dropDuplicates(["_key"])
    return single.unionByName(once).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    keyed = _with_key(docs)
    leaks = lookup(materialize(benchmark_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), id_col="_key").select("_key").distinct()))
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture takes it, with copy counting from 1."""
    taken = mixture(docs).where("mix_copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("mix_copies").cast("int"))).alias("copy"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_site_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table documents in sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
