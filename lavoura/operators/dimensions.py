"""Dimension upserts with stable surrogate keys.

Existing rows never change id; new natural keys are appended above the
current maximum id in a defined order.  Dimensions are small by nature
(crops, municipalities, maintainers), but nothing here collects them: the
upsert is an anti-join plus distributed numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import classify_sector, trim_ws
from ..sources.json_bodies import decode_municipality_json
from .numbering import first_per_key, number_rows

# Crops the crop dimension is seeded with, in id order.
SEED_CROPS = ("soja", "milho", "trigo", "algodao", "cana-de-acucar")

CROP_SCHEMA = "id_cultura int, nome_padronizado string"
MUNICIPALITY_SCHEMA = "id_municipio int, codigo_ibge string, nome string, uf string"
MAINTAINER_SCHEMA = "id_mantenedor int, nome string, setor string"


def _append_new(
    existing: DataFrame,
    candidates: DataFrame,
    key: str,
    id_col: str,
    order: list[str],
    columns: list[str],
) -> DataFrame:
    """Rows of ``candidates`` whose ``key`` is not in ``existing``, numbered above its max id."""
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).first()["m"]
    new = candidates.join(existing.select(key), key, "left_anti")
    numbered = number_rows(new, order, "__rank")
    added = numbered.select((F.lit(base) + F.col("__rank")).cast("int").alias(id_col), *columns)
    return existing.select(id_col, *columns).unionByName(added)


def upsert_dim_crop(spark: SparkSession, names: list[str] | tuple[str, ...] = SEED_CROPS,
                    existing: DataFrame | None = None) -> DataFrame:
    """Insert crop names (trimmed, lower-cased) that are new; existing ids never change.

    A new name takes the next id above the maximum, in list order; repeated
    names count once.  The name list lives on the driver already, so only
    the listed names found in the dimension and its maximum id come back
    from the cluster; the dimension itself is never collected.
    """
    if existing is None:
        existing = spark.createDataFrame([], CROP_SCHEMA)
    wanted = list(dict.fromkeys(n.strip().lower() for n in names if n and n.strip()))
    found = existing.agg(
        F.coalesce(F.max("id_cultura"), F.lit(0)).alias("m"),
        F.collect_set(F.when(F.col("nome_padronizado").isin(*wanted), F.col("nome_padronizado"))).alias("present"),
    ).first()
    present = set(found["present"])
    new = [n for n in wanted if n not in present]
    added = spark.createDataFrame([(found["m"] + i + 1, n) for i, n in enumerate(new)], CROP_SCHEMA)
    return existing.select("id_cultura", "nome_padronizado").unionByName(added)


def build_municipality_dimension(municipios: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The municipality dimension from the official list.

    New codes take ids above the current maximum in ascending code order; on
    a first run ids are 1, 2, ... by code.  Codes already present keep their
    id and their row.
    """
    decoded = decode_municipality_json(municipios).withColumn("__code", F.col("codigo_ibge").cast("long"))
    if existing is None:
        existing = municipios.sparkSession.createDataFrame([], MUNICIPALITY_SCHEMA)
    return _append_new(
        existing, decoded, "codigo_ibge", "id_municipio", ["__code", "codigo_ibge"], ["codigo_ibge", "nome", "uf"]
    )


def extend_municipality_dimension(official: DataFrame, survey: DataFrame, risk_lines: DataFrame,
                                  existing: DataFrame | None = None) -> DataFrame:
    """The municipality dimension, completed with municipalities that the official list lacks.

    ``survey`` holds decoded survey records, whose place names end in `` - `` and the state; ``risk_lines`` the
    risk-zoning lines. A code comes from the official list, else the survey, else the risk lines, and there from
    its first record; ``fonte`` says which. New codes take ids above the maximum, official ones first, each source in
    code order; ``existing`` rows never change.
    """
    place = r"(?s)^(.*) - (.*)$"
    named = F.col("d1n").rlike(place)
    sources = [
        ("oficial", decode_municipality_json(official), "codigo_ibge", F.col("nome"), F.col("uf"), ["codigo_ibge", "nome"]),
        ("pam", survey, "d1c", F.when(named, F.regexp_extract("d1n", place, 1)).otherwise(F.col("d1n")),
         F.when(named, F.regexp_extract("d1n", place, 2)), ["response_id", "pos"]),
        ("zarc", risk_lines, "geocodigo", F.col("municipio"), F.col("uf"), ["source_file", "line_no"]),
    ]
    found = None
    for rank, (source, rows, code, name, state, order) in enumerate(sources):
        rows = rows.select(
            F.substring(trim_ws(F.col(code).cast("string")), 1, 7).alias("codigo_ibge"), name.alias("nome"), state.alias("uf"),
            *[F.col(c).alias(f"__{i}") for i, c in enumerate(order)],
        ).where(F.col("codigo_ibge") != "")
        first = first_per_key(rows, ["codigo_ibge"], ["__0", "__1"]).drop("__0", "__1")
        first = first.withColumns({"fonte": F.lit(source), "__rank": F.lit(rank)})
        found = first if found is None else found.unionByName(first)
    best = first_per_key(found, ["codigo_ibge"], ["__rank"])
    if existing is None:
        existing = official.sparkSession.createDataFrame([], MUNICIPALITY_SCHEMA + ", fonte string")
    return _append_new(
        existing, best.withColumnRenamed("__rank", "__source"), "codigo_ibge", "id_municipio", ["__source", "codigo_ibge"],
        ["codigo_ibge", "nome", "uf", "fonte"],
    )


def upsert_dim_maintainer(lines: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Maintainer dimension from variety registration lines.

    One row per distinct trimmed, non-empty ``mantenedor``; ids follow the
    first appearance in file order (``source_file``, ``line_no``), and a
    rerun keeps existing ids.  ``setor`` is the public/private class.
    """
    names = lines.select(trim_ws(F.col("mantenedor")).alias("nome"), "source_file", "line_no").where(
        F.col("nome").isNotNull() & (F.col("nome") != "")
    )
    firsts = names.groupBy("nome").agg(F.min(F.struct("source_file", "line_no")).alias("__first"))
    firsts = firsts.select(
        "nome",
        F.col("__first.source_file").alias("__file"),
        F.col("__first.line_no").alias("__line"),
        classify_sector(F.col("nome")).alias("setor"),
    )
    if existing is None:
        existing = lines.sparkSession.createDataFrame([], MAINTAINER_SCHEMA)
    return _append_new(existing, firsts, "nome", "id_mantenedor", ["__file", "__line"], ["nome", "setor"])
