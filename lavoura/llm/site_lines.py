"""Boilerplate lines: lines that stand on a large part of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def drop_site_lines(
    docs: DataFrame, text_col: str = "text", site_col: str = "source", most: float = 0.05, least_pages: int = 5, copied: float = 0.75
) -> DataFrame:
    """docs without boilerplate lines, and with n_dropped_lines, the number of lines dropped from each row.

    A line is boilerplate if over `most` of its site's pages contain it and at least least_pages do. Lines are compared without the
    white space around them; those without other characters are never dropped. Pages with equal texts count as one. Copies of
    a page with some lines changed count as one page too where a line's pages are counted, else the lines of an article that was copied often would
    pass for boilerplate: if frequent lines make up at least the part `copied` of a page's characters, the longest of them names
    the page's family, and families are counted. A site whose pages are nearly all boilerplate keeps its lines by that measure.

    A null text stays null, and rows without a site are one site. A column n_dropped_lines is replaced.

    Each site has at most (lines on a mean page) / most frequent lines, so the list that joins the site's pages stays short at
    any size.
    """
    docs = docs.drop("n_dropped_lines")
    text, site = F.col(text_col), F.col(site_col)
    trimmed = lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")
    clean = lambda line: F.xxhash64(trimmed(line))
    lines = lambda: F.split(text, "\n")
    sized = lambda line: F.struct(F.length(trimmed(line)).alias("size"), clean(line).alias("line"))
    own = F.filter(F.array_distinct(F.transform(lines(), sized)), lambda x: x["size"] > 0)
    pages = materialize(docs.select(site.alias("site"), F.xxhash64(text).alias("page"), own.alias("lines")).dropDuplicates(["site", "page"]))
    totals = materialize(pages.groupBy(F.col("site").alias("of")).agg(F.count("*").alias("total")))

    def frequent(places: DataFrame) -> DataFrame:
        """For each site the lines that enough of its pages contain, from one row (site, line) for each page."""
        found = places.groupBy("site", "line").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
        common = found.join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") > most * F.col("total"))
        return materialize(common.groupBy("of").agg(F.collect_set("line").alias("_common")))

    def characters(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])

    common = frequent(pages.select("site", F.explode("lines.line").alias("line")))
    held = pages.join(common, F.col("site").eqNullSafe(F.col("of"))).withColumn("held", F.filter("lines", lambda x: F.array_contains("_common", x["line"])))
    family = F.when(characters(F.col("held")) >= copied * characters(F.col("lines")), F.array_max("held")["line"]).otherwise(F.col("page"))
    common = frequent(held.select("site", family.alias("family"), F.explode("held.line").alias("line")).distinct())

    joined = docs.join(common, site.eqNullSafe(common["of"]), "left").drop("of")
    kept = F.filter(lines(), lambda line: ~F.array_contains("_common", clean(line)))
    kept = F.when(F.col("_common").isNull(), lines()).otherwise(kept)
    return (
        joined.withColumn("_kept", kept)
        .withColumn("n_dropped_lines", F.coalesce(F.size(lines()) - F.size("_kept"), F.lit(0)))
        .withColumn(text_col, F.when(F.col("n_dropped_lines") > 0, F.array_join("_kept", "\n")).otherwise(text))
        .drop("_kept", "_common")
    )
