"""Per-key aggregates over the facts.

Each aggregate computes every key in one grouped job; callers filter keys
afterwards if they want one.  Aggregates are built from combinable
functions (count, sum, min/max-by) so partial aggregation runs map-side and
a dominant crop, state or municipality never gathers its raw rows in one
task.

Every ``*_job(spark, root)`` function runs the aggregate from the landed
tables under ``root``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import status_match
from . import ingest as I
from .lake import Landing
from .. import sql_fragments as Q

# ----------------------------------------------------------------- risk

def modal_risk(risk: DataFrame) -> DataFrame:
    """Most frequent ``risco_climatico`` per (``id_municipio``, ``id_cultura``); ties to the smallest text.

    Counted per value first, then the winner is a min-by over
    (``-count``, value), so both steps combine partially.
    """
    counts = risk.groupBy("id_municipio", "id_cultura", "risco_climatico").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("id_municipio", "id_cultura").agg(
        F.min_by("risco_climatico", F.struct((-F.col("n")).alias("k"), F.col("risco_climatico").alias("v"))).alias(
            "risco"
        )
    )


# -------------------------------------------------------------- weather

def annual_climate(weather: DataFrame) -> DataFrame:
    """Mean temperature, mean humidity and total rain per municipality and calendar year."""
    return weather.groupBy("id_municipio", F.year("data").alias("ano")).agg(
        F.avg("temp_media_c").alias("temp_media_c"),
        F.avg("umidade_media").alias("umidade_media"),
        F.sum("precipitacao_total_mm").alias("precipitacao_anual_mm"),
    )


def monthly_rain(weather: DataFrame) -> DataFrame:
    """Total rain per municipality and calendar month; null when every day is null."""
    return weather.groupBy(
        "id_municipio", F.year("data").alias("ano"), F.month("data").alias("mes")
    ).agg(F.sum("precipitacao_total_mm").alias("chuva_mm"))


# -------------------------------------------------------------- inputs

REGISTERED = "REGISTRAD"
ACTIVE = "ATIVO"


def active_cultivars(cultivars: DataFrame, fragment: str = REGISTERED) -> DataFrame:
    """Distinct registration numbers with a registered status, per crop (exact)."""
    return cultivars.groupBy("id_cultura").agg(
        F.count_distinct(F.when(status_match(F.col("situacao"), fragment), F.col("nr_registro"))).alias(
            "cultivares_ativos"
        )
    )


def approx_active_cultivars(cultivars: DataFrame, fragment: str = REGISTERED, rsd: float = 0.01) -> DataFrame:
    """As :func:`active_cultivars` with a HyperLogLog++ estimate (relative error ``rsd``).

    The sketch is fixed-size per crop, so the count needs no shuffle of the
    distinct registration numbers.
    """
    return cultivars.groupBy("id_cultura").agg(
        F.approx_count_distinct(
            F.when(status_match(F.col("situacao"), fragment), F.col("nr_registro")), rsd
        ).cast("long").alias("cultivares_ativos")
    )


def seed_volume(seed_fields: DataFrame) -> DataFrame:
    """Total gross seed production per crop (no rounding)."""
    return seed_fields.groupBy("id_cultura").agg(F.sum("producao_bruta_t").alias("volume_t"))


def product_count(pesticides: DataFrame) -> DataFrame:
    """Number of pesticide label rows per crop (not distinct products)."""
    return pesticides.groupBy("id_cultura").agg(F.count(F.lit(1)).alias("produtos"))


def active_establishments(sites: DataFrame, fragment: str = ACTIVE) -> DataFrame:
    """Establishments per state whose status contains ``ATIVO`` in any case (``INATIVO`` included)."""
    return (
        sites.where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(F.count_if(F.coalesce(status_match(F.col("status_registro"), fragment), F.lit(False))).alias("ativos"))
    )


def top_pests(pesticides: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null pests per crop, ties by ascending text.

    The rank filter over a per-crop window is planned as a group limit that
    keeps only ``k`` rows per crop in each partition before the shuffle.
    """
    counts = (
        pesticides.where(F.col("praga_comum").isNotNull())
        .groupBy("id_cultura", "praga_comum")
        .agg(F.count(F.lit(1)).alias("ocorrencias"))
    )
    w = Window.partitionBy("id_cultura").orderBy(F.col("ocorrencias").desc(), F.col("praga_comum").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("id_cultura", F.col("rank").cast("int").alias("rank"), "praga_comum", "ocorrencias")


def distinct_brands(pesticides: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` smallest distinct non-null brands per crop."""
    brands = pesticides.where(F.col("marca_comercial").isNotNull()).select("id_cultura", "marca_comercial").distinct()
    w = Window.partitionBy("id_cultura").orderBy(F.col("marca_comercial").asc())
    return brands.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).select(
        "id_cultura", "marca_comercial"
    )


# ---------------------------------------------------- production and prices

def state_production(pam: DataFrame, dim_mun: DataFrame) -> DataFrame:
    """Survey tonnes and planted area per crop, state (of the municipality) and year."""
    states = dim_mun.select("id_municipio", "uf")
    return (
        pam.join(states, "id_municipio", "left")
        .groupBy("id_cultura", "uf", "ano")
        .agg(F.sum("qtde_produzida_ton").alias("toneladas"), F.sum("area_plantada_ha").alias("area_ha"))
    )


def mean_price(monthly: DataFrame, dataset: str | None = "precos_mun_mensal") -> DataFrame:
    """Plain mean of ``valor_kg`` per crop, state and year over months and trade levels."""
    rows = monthly if dataset is None else monthly.where(F.col("dataset") == dataset)
    return rows.groupBy("id_cultura", "uf", "ano").agg(F.avg("valor_kg").alias("preco_kg"))


def state_estimates(estimates: DataFrame, dataset: str | None = "producao_estimativa") -> DataFrame:
    """Estimated production per crop, trimmed upper-cased state and crop year, across harvests."""
    rows = estimates if dataset is None else estimates.where(F.col("dataset") == dataset)
    return rows.groupBy("id_cultura", F.upper(F.trim(F.col("uf"))).alias("uf"), "ano_agricola").agg(
        F.sum("producao_mil_t").alias("estimativa_mil_t")
    )


# ------------------------------------------------------------------ jobs

def modal_risk_job(spark: SparkSession, root: str) -> DataFrame:
    """Dominant climate risk per municipality and crop, from the landed risk lines."""
    return modal_risk(I.ingest_climate_risk(Landing.of(spark, root)))


def annual_climate_job(spark: SparkSession, root: str) -> DataFrame:
    """Annual climate summary per municipality from the fetched weather bodies."""
    return annual_climate(I.ingest_weather(Landing.of(spark, root)))


def monthly_rain_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain per municipality from the fetched weather bodies."""
    return monthly_rain(I.ingest_weather(Landing.of(spark, root)))


def active_cultivars_job(spark: SparkSession, root: str) -> DataFrame:
    """Registered varieties per crop."""
    return active_cultivars(I.ingest_cultivars(Landing.of(spark, root)))


def approx_active_cultivars_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate registered varieties per crop, for dashboards."""
    return approx_active_cultivars(I.ingest_cultivars(Landing.of(spark, root)))


def seed_volume_job(spark: SparkSession, root: str) -> DataFrame:
    """Gross seed production per crop."""
    return seed_volume(I.ingest_seed_fields(Landing.of(spark, root)))


def product_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Pesticide label rows per crop."""
    return product_count(I.ingest_pesticides(Landing.of(spark, root)))


def active_establishments_job(spark: SparkSession, root: str) -> DataFrame:
    """Active-looking fertiliser establishments per state."""
    return active_establishments(I.ingest_fertilizer_sites(Landing.of(spark, root)))


def top_pests_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten most frequent pests per crop."""
    return top_pests(I.ingest_pesticides(Landing.of(spark, root)))


def distinct_brands_job(spark: SparkSession, root: str) -> DataFrame:
    """Twenty smallest distinct brands per crop."""
    return distinct_brands(I.ingest_pesticides(Landing.of(spark, root)))


def state_production_job(spark: SparkSession, root: str) -> DataFrame:
    """Survey production per crop, state and year."""
    lake = Landing.of(spark, root)
    return state_production(I.ingest_municipal_production(lake), lake.dim_municipio)


def mean_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean municipal monthly price per crop, state and year."""
    return mean_price(I.ingest_monthly_prices(Landing.of(spark, root)))


def state_estimates_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated production per crop, state and crop year."""
    return state_estimates(I.ingest_crop_estimates(Landing.of(spark, root)))


# ------------------------------------------------------- reference SQL (DuckDB)

MONTHLY_RAIN_SQL = Q.MONTHLY_RAIN

ANNUAL_CLIMATE_SQL = f"""
SELECT id_municipio, CAST(year(data) AS INTEGER) AS ano, {Q.mean('temp_media_c')} AS temp_media_c,
       {Q.mean('umidade_media')} AS umidade_media, {Q.total('precipitacao_total_mm')} AS precipitacao_anual_mm
FROM ({Q.WEATHER_FACT}) w GROUP BY 1, 2
"""

ACTIVE_ESTABLISHMENTS_SQL = Q.ACTIVE_ESTABLISHMENTS

MODAL_RISK_SQL = f"""
WITH c AS (SELECT id_municipio, id_cultura, risco_climatico, count(*) AS n FROM ({Q.RISK_FACT}) GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY id_municipio, id_cultura ORDER BY n DESC, risco_climatico) AS rn FROM c)
SELECT id_municipio, id_cultura, risco_climatico AS risco FROM r WHERE rn = 1
"""

ACTIVE_CULTIVARS_SQL = f"""
SELECT id_cultura, count(DISTINCT nr_registro) FILTER (WHERE upper(situacao) LIKE '%REGISTRAD%') AS cultivares_ativos
FROM ({Q.CULTIVARS}) GROUP BY 1
"""

SEED_VOLUME_SQL = f"SELECT id_cultura, {Q.total('producao_bruta_t')} AS volume_t FROM ({Q.SEED_FIELDS}) GROUP BY 1"

PRODUCT_COUNT_SQL = f"SELECT id_cultura, count(*) AS produtos FROM ({Q.PESTICIDES}) GROUP BY 1"

TOP_PESTS_SQL = f"""
WITH c AS (SELECT id_cultura, praga_comum, count(*) AS ocorrencias FROM ({Q.PESTICIDES})
           WHERE praga_comum IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_cultura ORDER BY ocorrencias DESC, praga_comum) AS rank FROM c)
SELECT id_cultura, CAST(rank AS INTEGER) AS rank, praga_comum, ocorrencias FROM r WHERE rank <= 10
"""

DISTINCT_BRANDS_SQL = f"""
WITH b AS (SELECT DISTINCT id_cultura, marca_comercial FROM ({Q.PESTICIDES}) WHERE marca_comercial IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY id_cultura ORDER BY marca_comercial) AS rn FROM b)
SELECT id_cultura, marca_comercial FROM r WHERE rn <= 20
"""

STATE_PRODUCTION_SQL = Q.STATE_PRODUCTION

MEAN_PRICE_SQL = Q.MEAN_PRICE

STATE_ESTIMATES_SQL = Q.STATE_ESTIMATES
