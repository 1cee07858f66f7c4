"""Mixing sources to target weights by repeating documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS = 32


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Each source's target: source, source_size, target.

    sizes has source and size. The sources, by code point and null last, weigh as weights says, repeating. They share the total size;
    a target stops at most times its source's size, and the excess goes to the others by weight until none is above.

    The targets are level * weight below a common level. Sorted by the level at which each source is full, running sums
    give the one level that spends the total, so no rounds of sharing are needed. Only one row for each source is sorted.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    full = total.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("full_at", F.col("cap") / F.col("weight"))
    upward, everything = Window.orderBy("full_at", F.col("source").asc_nulls_last()), Window.partitionBy()
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The level that holds is the first at which the next source isn't full; where all are, every source gets its cap.
    step = F.struct(F.row_number().over(upward).alias("step"), "level")
    shared = full.withColumn("level", level).withColumn("holds", F.when(F.col("level") <= F.col("full_at"), step))
    return shared.withColumn("level", F.min("holds").over(everything)["level"]).select(
        "source", "source_size", F.coalesce(F.least("cap", F.col("level") * F.col("weight")), "cap").alias("target")
    )


def _draw(seed: Column | int, key: Column) -> Column:
    """A number from 0 to 1 that a seed and a document decide."""
    return F.pmod(F.xxhash64(seed if isinstance(seed, Column) else F.lit(seed), key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """docs with the columns mix_size, mix_source_size, mix_target and mix_copies (how often the mixture takes the row).

    A row is taken floor(rate) times, rate being its source's target by its source's size, and once more if its draw is
    below the fraction. Draws are hashes of a seed with id and size, so reruns agree and equal rows are drawn alike. Of SEEDS
    seeds each source uses the one that comes nearest its target. A source without words has the target 0. Null texts
    have size 0, null sources are one source. Columns of docs with these names are replaced.
    """
    added = [c for c in ("mix_size", "mix_source_size", "mix_target", "mix_copies") if c in docs.columns]
    docs = docs.drop(*added).withColumn("mix_size", word_count(text_col))
    key = F.struct(F.col(id_col), F.col("mix_size"))
    sizes = materialize(docs.select(F.col(source_col).alias("source"), F.col("mix_size").alias("size"), F.xxhash64(key).alias("key")))
    targets = source_targets(sizes, weights, most).withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    targets = materialize(targets.withColumn("rate", F.when(F.col("rate") > most - 1e-9, float(most)).otherwise(F.col("rate"))))
    rated = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(targets["source"], "size", "key", "target", "rate")
    taken = lambda seed, key: F.floor("rate") + (_draw(seed, key) < F.col("rate") - F.floor("rate")).cast("long")
    off = rated.groupBy("source").agg(*(F.abs(F.sum(F.col("size") * taken(k, F.col("key"))) - F.first("target")).alias(f"off{k}") for k in range(SEEDS)))
    best = off.select("source", F.array_min(F.array(*(F.struct(F.col(f"off{k}").alias("off"), F.lit(k).alias("seed")) for k in range(SEEDS))))["seed"].alias("seed"))
    plan = materialize(targets.alias("t").join(best.alias("b"), F.col("t.source").eqNullSafe(F.col("b.source"))).select(
        F.col("t.source").alias("_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"), "rate", "seed"))
    mixed = docs.join(plan, docs[source_col].eqNullSafe(plan["_source"]))
    return mixed.withColumn("mix_copies", taken(F.col("seed"), F.xxhash64(key))).drop("_source", "rate", "seed")
