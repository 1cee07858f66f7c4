"""Decoding fetched API bodies and the official municipality records.

Bodies are parsed with ``from_json`` against a fixed schema and exploded
on the executors; a body is never collected or parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SURVEY_BODY_SCHEMA = "array<map<string,string>>"

WEATHER_DAILY_FIELDS = (
    "precipitation_sum",
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
)

WEATHER_BODY_SCHEMA = (
    "struct<daily:struct<time:array<string>,"
    + ",".join(f"{f}:array<double>" for f in WEATHER_DAILY_FIELDS)
    + ">>"
)


def decode_survey_json(responses: DataFrame) -> DataFrame:
    """One record per element of each survey body, skipping element 0.

    Element 0 is the header record when present; it is dropped either way,
    so header-only and empty bodies give nothing.  Output: ``response_id``,
    ``pos`` (0-based), ``categoria_nome`` and the ``D1C``, ``D1N``, ``D2N``,
    ``D3N`` and ``V`` texts (null when absent).
    """
    exploded = responses.select(
        "response_id",
        "categoria_nome",
        F.posexplode(F.from_json("body", SURVEY_BODY_SCHEMA)).alias("pos", "rec"),
    ).where(F.col("pos") > 0)
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "categoria_nome",
        *[F.try_element_at("rec", F.lit(k)).alias(k.lower()) for k in ("D1C", "D1N", "D2N", "D3N", "V")],
    )


def decode_weather_json(responses: DataFrame) -> DataFrame:
    """One record per position of the parallel ``daily`` arrays of each body.

    Bodies without a ``daily`` object give nothing; array nulls are kept.
    Output: ``response_id``, ``i``, ``codigo_ibge``, ``fetched_at``, ``dia``
    and the four daily measures.
    """
    parsed = responses.select(
        "response_id",
        "codigo_ibge",
        "fetched_at",
        F.from_json("body", WEATHER_BODY_SCHEMA).getField("daily").alias("daily"),
    )
    exploded = parsed.select(
        "response_id",
        "codigo_ibge",
        "fetched_at",
        "daily",
        F.posexplode(F.col("daily").getField("time")).alias("i", "dia"),
    )
    return exploded.select(
        "response_id",
        F.col("i").cast("int").alias("i"),
        "codigo_ibge",
        "fetched_at",
        "dia",
        *[F.get(F.col("daily").getField(f), F.col("i")).alias(f) for f in WEATHER_DAILY_FIELDS],
    )


def _nonempty(col: Column) -> Column:
    return F.when(col != "", col)


def municipality_state(df: DataFrame) -> Column:
    """State of an official municipality record, with the fallback path.

    The first non-empty of ``microrregiao.mesorregiao.uf.sigla`` and
    ``regiao_imediata.regiao_intermediaria.uf.sigla``, upper-cased, else
    ``XX``.  A null struct at any level falls through to the next path.
    """
    first = F.col("microrregiao.mesorregiao.uf.sigla")
    second = F.col("regiao_imediata.regiao_intermediaria.uf.sigla")
    return F.upper(F.coalesce(_nonempty(first), _nonempty(second), F.lit("XX")))


def decode_municipality_json(municipios: DataFrame) -> DataFrame:
    """Code (as decimal text), name and state of each official municipality record."""
    return municipios.select(
        F.col("id").cast("string").alias("codigo_ibge"),
        F.col("nome"),
        municipality_state(municipios).alias("uf"),
    )
