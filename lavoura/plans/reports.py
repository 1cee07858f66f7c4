"""Cross-source reports, computed for every key in one job.

Each report aggregates every fact to its own grain first and then joins the
aggregates on their keys, so facts never multiply each other.  Dimensions
and per-state tables are small enough for Spark to broadcast.  Callers filter the
result to the keys they want.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import ceiling_band, leading_year, nz, r2, threshold_band, year_month_key
from . import aggregates as A
from . import ingest as I
from .lake import Landing
from .. import sql_fragments as Q

# Technology grade by number of pesticide label rows (lower bounds).
TECH_GRADES = [(100, "Alto"), (30, "Médio")]
# Supplier coverage by active establishments in the state (lower bounds).
COVERAGE_BANDS = [(50, "Alta"), (15, "Média"), (1, "Baixa")]
# Forecast accuracy by absolute percent error (upper bounds).
ACCURACY_BANDS = [(5, "Excelente (≤5%)"), (15, "Boa (5–15%)"), (30, "Regular (15–30%)")]
ACCURACY_WORST = "Fraca (>30%)"
# Rain window (mm per month, inclusive) and minimum suppliers for fertiliser application.
RAIN_WINDOW = (50.0, 200.0)
MIN_SUPPLIERS = 3
# Price ceiling markup over the mean price.
CEILING_MARKUP = 1.2


def _crop_names(lake: Landing) -> DataFrame:
    return lake.dim_cultura.select("id_cultura", F.col("nome_padronizado").alias("cultura"))


def _municipalities(lake: Landing) -> DataFrame:
    return lake.dim_municipio.select(
        "id_municipio", F.col("nome").alias("municipio"), F.coalesce(F.col("uf"), F.lit("")).alias("uf")
    )


# ---------------------------------------------------------------- municipal profile

def harvest_results(pam: DataFrame) -> DataFrame:
    """One harvest (``resultado_safra``) per municipality, crop and year.

    Where several production rows share a key, the row with the smallest
    area, then the smallest tonnes, is the harvest.
    """
    return pam.groupBy("id_municipio", "id_cultura", "ano").agg(
        F.min_by(
            F.struct(
                F.col("ano").alias("ano"),
                F.col("area_plantada_ha").alias("area_plantada_ha"),
                F.col("qtde_produzida_ton").alias("qtde_produzida_ton"),
            ),
            F.struct("area_plantada_ha", "qtde_produzida_ton"),
        ).alias("resultado_safra")
    )


def harvest_failed() -> Column:
    """Whether ``resultado_safra`` is a failure: nothing planted, or under one tonne per hectare; null if unknown."""
    area = F.col("resultado_safra.area_plantada_ha")
    tonnes = F.col("resultado_safra.qtde_produzida_ton")
    return (
        F.when(area.isNull() | tonnes.isNull(), F.lit(None).cast("boolean"))
        .when(area <= 0, F.lit(True))
        .otherwise(tonnes / area < 1.0)
    )


def municipal_profile(pam: DataFrame, risk: DataFrame, weather: DataFrame, lake: Landing) -> DataFrame:
    """Harvest, dominant risk, climate summary and crop-failure flag per municipality, crop and year."""
    harvest = harvest_results(pam)
    # Both aggregates collapse to their key cardinality (municipalities x
    # crops x risk values, municipalities x years) in partial aggregation
    # before the shuffle, so they run over all keys and join afterwards.
    modal = A.modal_risk(risk).withColumnRenamed("risco", "risco_zarc_predominante")
    climate = A.annual_climate(weather).select(
        "id_municipio",
        "ano",
        F.when(
            F.col("temp_media_c").isNotNull(),
            F.struct(
                r2(F.col("temp_media_c")).alias("temp_media_c"),
                r2(F.col("umidade_media")).alias("umidade_media"),
                r2(F.col("precipitacao_anual_mm")).alias("precipitacao_anual_mm"),
            ),
        ).alias("resumo_climatico"),
    )
    return (
        harvest.join(_municipalities(lake), "id_municipio")
        .join(_crop_names(lake), "id_cultura")
        .join(modal, ["id_municipio", "id_cultura"], "left")
        .join(climate, ["id_municipio", "ano"], "left")
        .select(
            "id_municipio",
            "id_cultura",
            "ano",
            "municipio",
            "uf",
            "cultura",
            "resultado_safra",
            "risco_zarc_predominante",
            "resumo_climatico",
            harvest_failed().alias("ocorreu_quebra_safra"),
        )
    )


def municipal_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Municipal x-ray for every surveyed municipality, crop and year."""
    lake = Landing.of(spark, root).with_crop_names("sidra_responses", "zarc_risk")
    return municipal_profile(
        I.ingest_municipal_production(lake), I.ingest_climate_risk(lake), I.ingest_weather(lake), lake
    )


# ------------------------------------------------------------------ input dossier

def input_dossier(cultivars: DataFrame, seed_fields: DataFrame, pesticides: DataFrame, lake: Landing) -> DataFrame:
    """Active varieties, seed volume, brands, main pests and technology grade per crop.

    Every crop of the dimension appears; crops without data get zero
    counts and empty lists.  The lists are bounded (20 brands, 10 pests)
    before they are collected per crop.
    """
    crops = lake.dim_cultura.select("id_cultura", F.col("nome_padronizado").alias("cultura"))
    brands = A.distinct_brands(pesticides).groupBy("id_cultura").agg(
        F.sort_array(F.collect_list("marca_comercial")).alias("defensivos_recomendados")
    )
    pests = A.top_pests(pesticides).groupBy("id_cultura").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", "praga_comum"))), lambda x: x.getField("praga_comum")
        ).alias("principais_pragas_alvo")
    )
    products = A.product_count(pesticides)
    empty = F.array().cast("array<string>")
    return (
        crops.join(A.active_cultivars(cultivars), "id_cultura", "left")
        .join(A.seed_volume(seed_fields), "id_cultura", "left")
        .join(products, "id_cultura", "left")
        .join(brands, "id_cultura", "left")
        .join(pests, "id_cultura", "left")
        .select(
            "id_cultura",
            "cultura",
            F.coalesce("cultivares_ativos", F.lit(0)).cast("long").alias("cultivares_ativos"),
            r2(nz(F.col("volume_t"))).alias("volume_sementes_sigef_ton"),
            F.coalesce("defensivos_recomendados", empty).alias("defensivos_recomendados"),
            F.coalesce("principais_pragas_alvo", empty).alias("principais_pragas_alvo"),
            threshold_band(F.coalesce("produtos", F.lit(0)), TECH_GRADES, "Baixo").alias("grau_de_tecnologia"),
        )
    )


def input_dossier_job(spark: SparkSession, root: str) -> DataFrame:
    """Input dossier for every crop of the crop dimension."""
    lake = Landing.of(spark, root).with_crop_names("agrofit_produtos", "rnc_cultivares", "sigef_producao")
    pesticides = I.ingest_pesticides(lake)
    return input_dossier(I.ingest_cultivars(lake), I.ingest_seed_fields(lake), pesticides, lake)


# ------------------------------------------------------------- economic viability

def economic_viability(state_prod: DataFrame, prices: DataFrame, lake: Landing) -> DataFrame:
    """Gross production value and revenue per hectare by crop, state and year.

    Keys are the union of the production and price keys (a full outer join
    of the two aggregates).  The revenue per hectare uses the already
    rounded gross value, as published.
    """
    joined = state_prod.join(prices, ["id_cultura", "uf", "ano"], "full")
    price = nz(F.col("preco_kg")) * 1000
    vgb = r2(nz(F.col("toneladas")) * price / 1e6)
    area = F.col("area_ha")
    return (
        joined.select("id_cultura", "uf", "ano", "toneladas", "area_ha", price.alias("price"), vgb.alias("vgb"))
        .join(_crop_names(lake), "id_cultura", "left")
        .select(
            "id_cultura",
            "cultura",
            "uf",
            "ano",
            F.col("toneladas").alias("producao_total_ton"),
            r2(F.col("price")).alias("preco_medio_anual_ton"),
            r2(F.col("price") * CEILING_MARKUP).alias("valor_teto_atingido"),
            F.col("vgb").alias("vgb_apurado_milhoes"),
            F.when(area > 0, r2(nz(F.col("vgb")) * 1e6 / area)).alias("renda_media_hectare"),
        )
    )


def economic_viability_job(spark: SparkSession, root: str) -> DataFrame:
    """Economic viability for every crop, state and year with production or prices."""
    lake = Landing.of(spark, root).with_crop_names("sidra_responses", "conab_precos")
    prod = A.state_production(I.ingest_municipal_production(lake), lake.dim_municipio)
    prices = A.mean_price(I.ingest_monthly_prices(lake))
    return economic_viability(prod, prices, lake)


# ------------------------------------------------------------- application window

def application_window(weather: DataFrame, sites: DataFrame, lake: Landing) -> DataFrame:
    """Per municipality and month: rain, state supplier count and whether both suit application."""
    rain = A.monthly_rain(weather)
    per_state = A.active_establishments(sites)
    rain_ok = F.col("chuva_mm").between(*RAIN_WINDOW)
    count = F.coalesce(F.col("ativos"), F.lit(0)).cast("long")
    return (
        rain.join(_municipalities(lake), "id_municipio")
        .join(per_state, "uf", "left")
        .select(
            "id_municipio",
            "ano",
            "mes",
            "municipio",
            "uf",
            year_month_key(F.col("ano"), F.col("mes")).alias("mes_referencia"),
            count.alias("estabelecimentos_insumos"),
            r2(F.col("chuva_mm")).alias("acumulado_chuvas_mm"),
            F.when(F.col("chuva_mm").isNotNull(), rain_ok & (count >= MIN_SUPPLIERS)).alias(
                "janela_perfeita_aplicacao"
            ),
            threshold_band(count, COVERAGE_BANDS, "Sem cobertura").alias("capacidade_de_atendimento"),
        )
    )


def application_window_job(spark: SparkSession, root: str) -> DataFrame:
    """Application window for every municipality and month with weather."""
    lake = Landing.of(spark, root)
    return application_window(I.ingest_weather(lake), I.ingest_fertilizer_sites(lake), lake)


# ------------------------------------------------------------------ estimate audit

def estimate_audit(estimates: DataFrame, state_prod: DataFrame, lake: Landing) -> DataFrame:
    """State estimates against surveyed production per crop, state and crop year, with an accuracy band.

    Crop years whose text before ``/`` is not a year are dropped.
    """
    est = estimates.withColumn("__y", leading_year(F.col("ano_agricola"))).where(F.col("__y").isNotNull())
    actual = state_prod.select(
        "id_cultura",
        F.upper(F.trim(F.col("uf"))).alias("__uf"),
        F.col("ano").alias("__y"),
        "toneladas",
    ).groupBy("id_cultura", "__uf", "__y").agg(F.sum("toneladas").alias("toneladas"))
    joined = est.join(
        actual,
        (est["id_cultura"] == actual["id_cultura"]) & (est["uf"] == actual["__uf"]) & (est["__y"] == actual["__y"]),
        "left",
    ).select(est["id_cultura"], est["uf"], est["ano_agricola"], est["estimativa_mil_t"], actual["toneladas"])
    real = nz(F.col("toneladas")) / 1000
    e = F.col("estimativa_mil_t")
    variation = F.when(real.isNotNull() & (e > 0), r2((real - e) / e * 100))
    return (
        joined.select("id_cultura", "uf", "ano_agricola", e.alias("est"), real.alias("real"), variation.alias("var"))
        .join(_crop_names(lake), "id_cultura", "left")
        .select(
            "id_cultura",
            "cultura",
            "uf",
            F.col("ano_agricola").alias("ano_safra"),
            r2(nz(F.col("est"))).alias("estimativa_conab_mil_t"),
            r2(F.col("real")).alias("realizado_ibge_pam_mil_t"),
            F.col("var").alias("variacao_margem_erro"),
            ceiling_band(F.abs(F.col("var")), ACCURACY_BANDS, ACCURACY_WORST).alias("acuracidade_relatorio"),
        )
    )


def estimate_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimate audit for every crop, state and crop year with an estimate."""
    lake = Landing.of(spark, root).with_crop_names("sidra_responses", "conab_levantamento")
    est = A.state_estimates(I.ingest_crop_estimates(lake))
    prod = A.state_production(I.ingest_municipal_production(lake), lake.dim_municipio)
    return estimate_audit(est, prod, lake)


# ------------------------------------------------------- reference SQL (DuckDB)

APPLICATION_WINDOW_SQL = f"""
WITH r AS ({Q.MONTHLY_RAIN}), dim AS ({Q.DIM_MUNICIPIO}), a AS ({Q.ACTIVE_ESTABLISHMENTS}),
j AS (SELECT r.*, dim.nome AS municipio, coalesce(dim.uf, '') AS uf, CAST(coalesce(a.ativos, 0) AS BIGINT) AS n
      FROM r JOIN dim ON dim.id_municipio = r.id_municipio LEFT JOIN a ON a.uf = coalesce(dim.uf, ''))
SELECT id_municipio, ano, mes, municipio, uf, printf('%04d-%02d', ano, mes) AS mes_referencia,
       n AS estabelecimentos_insumos, {Q.r2('chuva_mm')} AS acumulado_chuvas_mm,
       CASE WHEN chuva_mm IS NULL THEN NULL ELSE (chuva_mm BETWEEN 50 AND 200) AND n >= 3 END AS janela_perfeita_aplicacao,
       CASE WHEN n >= 50 THEN 'Alta' WHEN n >= 15 THEN 'Média' WHEN n >= 1 THEN 'Baixa' ELSE 'Sem cobertura' END
         AS capacidade_de_atendimento
FROM j
"""

ECONOMIC_VIABILITY_SQL = Q.ECONOMIC_VIABILITY

ESTIMATE_AUDIT_SQL = Q.ESTIMATE_AUDIT

MUNICIPAL_PROFILE_SQL = f"""
WITH p AS ({Q.MUNICIPAL_PRODUCTION}),
h AS (SELECT id_municipio, id_cultura, ano,
             arg_min({{'ano': ano, 'area_plantada_ha': area_plantada_ha, 'qtde_produzida_ton': qtde_produzida_ton}},
                     (coalesce(area_plantada_ha, -1e308), area_plantada_ha IS NOT NULL,
                      coalesce(qtde_produzida_ton, -1e308), qtde_produzida_ton IS NOT NULL)) AS resultado_safra
      FROM p GROUP BY 1, 2, 3),
m AS (SELECT id_municipio, id_cultura, risco_climatico AS risco_zarc_predominante FROM (
        SELECT *, row_number() OVER (PARTITION BY id_municipio, id_cultura ORDER BY n DESC, risco_climatico) AS rn
        FROM (SELECT id_municipio, id_cultura, risco_climatico, count(*) AS n FROM ({Q.RISK_FACT}) GROUP BY 1, 2, 3))
      WHERE rn = 1),
c AS (SELECT id_municipio, CAST(year(data) AS INTEGER) AS ano, {Q.mean('temp_media_c')} AS t,
             {Q.mean('umidade_media')} AS u, {Q.total('precipitacao_total_mm')} AS r
      FROM ({Q.WEATHER_FACT}) GROUP BY 1, 2),
dim AS ({Q.DIM_MUNICIPIO})
SELECT h.id_municipio, h.id_cultura, h.ano, dim.nome AS municipio, coalesce(dim.uf, '') AS uf,
       cd.nome_padronizado AS cultura, h.resultado_safra, m.risco_zarc_predominante,
       CASE WHEN c.t IS NOT NULL THEN {{'temp_media_c': {Q.r2('c.t')}, 'umidade_media': {Q.r2('c.u')},
                                         'precipitacao_anual_mm': {Q.r2('c.r')}}} END AS resumo_climatico,
       CASE WHEN h.resultado_safra.area_plantada_ha IS NULL OR h.resultado_safra.qtde_produzida_ton IS NULL THEN NULL
            WHEN h.resultado_safra.area_plantada_ha <= 0 THEN true
            ELSE h.resultado_safra.qtde_produzida_ton / h.resultado_safra.area_plantada_ha < 1.0 END AS ocorreu_quebra_safra
FROM h JOIN dim USING (id_municipio) JOIN ({Q.CROP_DIM}) cd USING (id_cultura)
LEFT JOIN m USING (id_municipio, id_cultura) LEFT JOIN c USING (id_municipio, ano)
"""

INPUT_DOSSIER_SQL = f"""
WITH pest AS ({Q.PESTICIDES}),
a AS (SELECT id_cultura, count(DISTINCT nr_registro) FILTER (WHERE upper(situacao) LIKE '%REGISTRAD%') AS n
      FROM ({Q.CULTIVARS}) GROUP BY 1),
s AS (SELECT id_cultura, {Q.total('producao_bruta_t')} AS v FROM ({Q.SEED_FIELDS}) GROUP BY 1),
pc AS (SELECT id_cultura, count(*) AS n FROM pest GROUP BY 1),
b AS (SELECT id_cultura, list(marca_comercial ORDER BY marca_comercial) AS l FROM (
        SELECT *, row_number() OVER (PARTITION BY id_cultura ORDER BY marca_comercial) AS rn
        FROM (SELECT DISTINCT id_cultura, marca_comercial FROM pest WHERE marca_comercial IS NOT NULL))
      WHERE rn <= 20 GROUP BY 1),
t AS (SELECT id_cultura, list(praga_comum ORDER BY rank) AS l FROM (
        SELECT *, row_number() OVER (PARTITION BY id_cultura ORDER BY k DESC, praga_comum) AS rank
        FROM (SELECT id_cultura, praga_comum, count(*) AS k FROM pest WHERE praga_comum IS NOT NULL GROUP BY 1, 2))
      WHERE rank <= 10 GROUP BY 1)
SELECT cd.id_cultura, cd.nome_padronizado AS cultura, CAST(coalesce(a.n, 0) AS BIGINT) AS cultivares_ativos,
       {Q.r2('nullif(s.v, 0)')} AS volume_sementes_sigef_ton,
       coalesce(b.l, CAST([] AS VARCHAR[])) AS defensivos_recomendados,
       coalesce(t.l, CAST([] AS VARCHAR[])) AS principais_pragas_alvo,
       CASE WHEN coalesce(pc.n, 0) >= 100 THEN 'Alto' WHEN coalesce(pc.n, 0) >= 30 THEN 'Médio' ELSE 'Baixo' END
         AS grau_de_tecnologia
FROM ({Q.CROP_DIM}) cd LEFT JOIN a USING (id_cultura) LEFT JOIN s USING (id_cultura) LEFT JOIN pc USING (id_cultura)
LEFT JOIN b USING (id_cultura) LEFT JOIN t USING (id_cultura)
"""
