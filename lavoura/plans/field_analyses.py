"""Analyses of single facts: harvest rankings, planting windows and the weather of seed fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import nz
from ..functions.text import trim_ws
from ..operators.reshape import unpivot_periods
from . import ingest as I
from .lake import Landing


def production_ranking(pam: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """Municipalities ranked by harvest within each crop and year, with their shares of the state and national harvest.

    Municipalities without any known harvest are left out; equal harvests share a position. Shares are null where the
    sum is zero. A window holds one row for each municipality at most, as the harvests are summed first.
    """
    harvest = (
        pam.where(F.col("qtde_produzida_ton").isNotNull())
        .groupBy("id_cultura", "ano", "id_municipio")
        .agg(F.sum("qtde_produzida_ton").alias("toneladas"))
        .join(dim_municipio.select("id_municipio", "uf"), "id_municipio")
    )
    country = Window.partitionBy("id_cultura", "ano")
    state = Window.partitionBy("id_cultura", "ano", "uf")
    return harvest.select(
        "id_cultura",
        "ano",
        "id_municipio",
        "uf",
        "toneladas",
        F.rank().over(country.orderBy(F.desc("toneladas"))).cast("long").alias("posicao"),
        (F.col("toneladas") / nz(F.sum("toneladas").over(state))).alias("participacao_uf"),
        (F.col("toneladas") / nz(F.sum("toneladas").over(country))).alias("participacao_brasil"),
    )


def production_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Ranking of every surveyed municipality, crop and year."""
    lake = Landing.of(spark, root)
    return production_ranking(I.ingest_municipal_production(lake), lake.dim_municipio)


def planting_windows(risk_lines: DataFrame) -> DataFrame:
    """Runs of consecutive planting periods at each risk level.

    Takes staged risk lines with their period columns, ``grupo`` and ``safra_ini``. The periods of one
    municipality, crop, soil, group, season and risk are the bits of one number, so the aggregate combines before the
    shuffle and repeated lines change nothing. A run doesn't go on from period 36 to period 1.
    """
    keys = ["id_municipio", "id_cultura", "tipo_solo", "grupo", "safra", "risco"]
    lines = risk_lines.withColumns({"grupo": trim_ws(F.col("grupo")), "safra": trim_ws(F.col("safra_ini"))})
    periods = unpivot_periods(lines, keys[:-1]).withColumnRenamed("risco_climatico", "risco")
    seen = periods.groupBy(*keys).agg(F.expr("bit_or(shiftleft(1L, int(substr(periodo_plantio, 4))))").alias("bits"))
    edges = "filter(sequence(1, 36), n -> getbit(bits, n) = 1 AND getbit(bits, n {} 1) = 0)"
    runs = seen.select(*keys, F.explode(F.arrays_zip(F.expr(edges.format("-")).alias("inicio"), F.expr(edges.format("+")).alias("fim"))).alias("run"))
    return runs.select(*keys, "run.inicio", "run.fim", (F.col("run.fim") - F.col("run.inicio") + 1).alias("periodos"))


def planting_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Planting windows of every risk line that reaches the climate-risk fact."""
    return planting_windows(I.stage_climate_risk(Landing.of(spark, root), ("grupo", "safra_ini")).loadable())


def seed_field_weather(fields: DataFrame, weather: DataFrame) -> DataFrame:
    """Days with weather, rain and mean temperature between planting and harvest of each seed field.

    Fields without dates, with a harvest before planting or without weather keep zero days. Weather is summed once for
    each different municipality and pair of dates. These meet the days month by month, so a join sees few
    days outside a season; dates outside the known weather of the municipality are cut first.
    """
    season = ["id_municipio", "data_plantio", "data_colheita"]
    month = lambda day: F.year(day) * 12 + F.month(day)
    known = weather.groupBy("id_municipio").agg(F.min("data").alias("first"), F.max("data").alias("last"))
    seasons = (
        fields.select(*season)
        .distinct()
        .join(known, "id_municipio")
        .withColumns({"first": F.greatest("first", "data_plantio"), "last": F.least("last", "data_colheita")})
        .where("data_plantio <= data_colheita AND first <= last")
        .withColumn("month", F.explode(F.sequence(month("first"), month("last"))))
    )
    days = weather.select("id_municipio", "data", month("data").alias("month"), "precipitacao_total_mm", "temp_media_c")
    sums = (
        seasons.join(days, ["id_municipio", "month"])
        .where("data BETWEEN first AND last")
        .groupBy(*season)
        .agg(F.count("*").alias("dias_clima"), F.sum("precipitacao_total_mm").alias("chuva_mm"), F.avg("temp_media_c").alias("temp_media_c"))
    )
    return fields.join(sums, season, "left").select(
        "source_file", "line_no", "id_cultura", *season, F.coalesce("dias_clima", F.lit(0)).cast("long").alias("dias_clima"), "chuva_mm", "temp_media_c"
    )


def seed_field_weather_job(spark: SparkSession, root: str) -> DataFrame:
    """Growing-season weather of every seed-production field with a crop and a municipality."""
    lake = Landing.of(spark, root)
    return seed_field_weather(I.stage_seed_fields(lake).loadable(), I.ingest_weather(lake))
