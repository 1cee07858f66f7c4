"""Filtered listings of the facts and dimensions, with stable row numbers.

Filters are optional and ANDed; an empty or zero parameter counts as
absent, parameters are trimmed, crop names lower-cased and states
upper-cased.  Numbered listings number the filtered rows 1, 2, ... in the
order of all their other columns, ascending with nulls first, using
distributed numbering (range partitions plus partition offsets) so no
listing is ever funnelled through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.numbering import number_rows
from . import ingest as I
from .lake import Landing
from .. import sql_fragments as Q


#: The dataset of crop estimates that listings show.
LISTED_ESTIMATES = "producao_estimativa"


def given(value) -> bool:
    """A filter parameter counts only when it is neither null, empty nor zero."""
    if value is None:
        return False
    if isinstance(value, str):
        return value.strip() != ""
    return value != 0


def _text(value) -> str:
    return str(value).strip()


def optional_filters(df: DataFrame, conditions: list[tuple[object, Column]]) -> DataFrame:
    """AND the conditions whose parameter is given."""
    for value, cond in conditions:
        if given(value):
            df = df.where(cond)
    return df


def numbered(df: DataFrame, id_col: str) -> DataFrame:
    """Number rows by all columns (ascending, nulls first) and put the number first."""
    cols = df.columns
    return number_rows(df, cols, id_col).select(id_col, *cols)


def _crop_names(lake: Landing) -> DataFrame:
    return lake.dim_cultura.select("id_cultura", F.col("nome_padronizado").alias("cultura"))


def _municipality_names(lake: Landing, name: str = "municipio_nome") -> DataFrame:
    return lake.dim_municipio.select("id_municipio", "codigo_ibge", F.col("nome").alias(name), "uf")


def with_names(lake: Landing, fact: DataFrame, crops: bool = True, places: str | None = "municipio_nome", cultura=None, codigo_ibge=None) -> DataFrame:
    """A fact with crop names and, in the column ``places``, municipality names; rows without a match vanish.

    A given crop or municipality code is looked up first, so that its id is a plain filter on the fact: on a stored fact it
    prunes partitions or reaches the scan.
    """
    if crops:
        names = _crop_names(lake)
        if given(cultura):
            fact = fact.where(F.col("id_cultura").isin(_ids(names, "id_cultura", F.col("cultura") == _text(cultura).lower())))
        fact = fact.drop("cultura").join(names, "id_cultura")
    if places:
        names = _municipality_names(lake, places)
        if given(codigo_ibge):
            fact = fact.where(F.col("id_municipio").isin(_ids(names, "id_municipio", F.col("codigo_ibge") == _text(codigo_ibge))))
        fact = fact.drop("uf", "municipio").join(names, "id_municipio")
    return fact


def _ids(names: DataFrame, column: str, condition: Column) -> list[int]:
    """The ids of one name or code, which are unique in their dimension."""
    return [r[0] for r in names.where(condition).select(column).collect()]


def list_crops(dim_crop: DataFrame, cultura: str | None = None) -> DataFrame:
    """Crops of the crop dimension, optionally one by name."""
    rows = dim_crop.select("id_cultura", "nome_padronizado")
    return optional_filters(rows, [(cultura, F.col("nome_padronizado") == _text(cultura).lower())])


def list_municipalities(dim_mun: DataFrame, uf: str | None = None, codigo_ibge: str | None = None) -> DataFrame:
    """Municipalities, optionally by state or by code."""
    rows = dim_mun.select("id_municipio", "codigo_ibge", "nome", "uf")
    return optional_filters(
        rows,
        [(uf, F.col("uf") == _text(uf).upper()), (codigo_ibge, F.col("codigo_ibge") == _text(codigo_ibge))],
    )


def list_municipal_production(lake: Landing, pam: DataFrame, cultura=None, uf=None, ano=None) -> DataFrame:
    """Survey production with crop and municipality names (orphans vanish)."""
    rows = with_names(lake, pam, cultura=cultura)
    rows = optional_filters(
        rows,
        [
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (uf, F.col("uf") == _text(uf).upper()),
            (ano, F.col("ano") == F.lit(ano)),
        ],
    ).select(
        "ano", "area_plantada_ha", "area_colhida_ha", "qtde_produzida_ton", "valor_producao_mil_reais", "cultura",
        "municipio_nome", "uf",
    )
    return numbered(rows, "id_producao")


def list_crop_estimates(lake: Landing, estimates: DataFrame, cultura=None, uf=None, ano_agricola=None,
                        dataset: str | None = LISTED_ESTIMATES) -> DataFrame:
    """State crop estimates of one dataset with crop names."""
    rows = estimates if dataset is None else estimates.where(F.col("dataset") == dataset)
    rows = with_names(lake, rows, places=None, cultura=cultura)
    rows = optional_filters(
        rows,
        [
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (uf, F.col("uf") == _text(uf).upper()),
            (ano_agricola, F.col("ano_agricola") == _text(ano_agricola)),
        ],
    ).select("uf", "ano_agricola", "safra", "area_plantada_mil_ha", "producao_mil_t", "produtividade_t_ha", "cultura")
    return numbered(rows, "id_conab")


def list_seed_fields(lake: Landing, seed: DataFrame, cultura=None, uf=None, safra=None) -> DataFrame:
    """Seed-production fields with crop and municipality names."""
    rows = with_names(lake, seed, cultura=cultura)
    rows = optional_filters(
        rows,
        [
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (uf, F.col("uf") == _text(uf).upper()),
            (safra, F.col("safra") == _text(safra)),
        ],
    ).select(
        "safra", "especie", "categoria", "area_ha", "producao_bruta_t", "producao_est_t", "cultura", "municipio_nome",
        "uf",
    )
    return numbered(rows, "id_sigef_producao")


def list_saved_seed(lake: Landing, declarations: DataFrame, cultura=None, uf=None, periodo=None) -> DataFrame:
    """Saved-seed declarations with crop and municipality names."""
    rows = with_names(lake, declarations, cultura=cultura)
    rows = optional_filters(
        rows,
        [
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (uf, F.col("uf") == _text(uf).upper()),
            (periodo, F.col("periodo") == _text(periodo)),
        ],
    ).select(
        "tipo_periodo", "periodo", "especie", "area_total_ha", "area_plantada_ha", "area_estimada_ha",
        "quantidade_reservada_t", "cultura", "municipio_nome", "uf",
    )
    return numbered(rows, "id_sigef_reserva")


def list_ndvi(lake: Landing, ndvi: DataFrame, codigo_ibge=None, ano_inicio=None, ano_fim=None) -> DataFrame:
    """Yearly vegetation indices with municipality names, by code and inclusive year range."""
    rows = optional_filters(
        with_names(lake, ndvi, crops=False, codigo_ibge=codigo_ibge),
        [
            (codigo_ibge, F.col("codigo_ibge") == _text(codigo_ibge)),
            (ano_inicio, F.col("ano") >= F.lit(_text(ano_inicio)).try_cast("int")),
            (ano_fim, F.col("ano") <= F.lit(_text(ano_fim)).try_cast("int")),
        ],
    ).select("ano", "ndvi_max_safra", "ndvi_mean_safra", "codigo_ibge", "municipio_nome", "uf")
    return numbered(rows, "id_ndvi")


def list_pesticides(lake: Landing, pesticides: DataFrame, cultura=None, classe=None) -> DataFrame:
    """Pesticide label rows with crop names; the class filter ignores case."""
    rows = with_names(lake, pesticides, places=None, cultura=cultura)
    rows = optional_filters(
        rows,
        [
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (classe, F.upper(F.col("classe")) == _text(classe).upper()),
        ],
    ).select("nr_registro", "marca_comercial", "classe", "praga_comum", "cultura")
    return numbered(rows, "id_agrofit")


def list_fertilizer_sites(sites: DataFrame, uf=None, atividade=None) -> DataFrame:
    """Fertiliser establishments, unmatched municipalities included; filters ignore case."""
    rows = optional_filters(
        sites,
        [
            (uf, F.upper(F.col("uf")) == _text(uf).upper()),
            (atividade, F.upper(F.col("atividade")) == _text(atividade).upper()),
        ],
    ).select("uf", "municipio", "nr_registro_estabelecimento", "razao_social", "area_atuacao", "atividade")
    return numbered(rows, "id_fertilizante")


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(_text(value))


def list_weather(lake: Landing, weather: DataFrame, codigo_ibge=None, data_inicio=None, data_fim=None) -> DataFrame:
    """Daily weather with municipality names, by code and inclusive date range.

    Date bounds are literals compared with the ``data`` column, so they
    reach the scan of a stored weather table as pushed filters. Where the table has the year
    as ``ano``, they also prune its yearly folders.
    """
    if "ano" in weather.columns:
        weather = weather.where(F.col("ano") >= _as_date(data_inicio).year) if given(data_inicio) else weather
        weather = weather.where(F.col("ano") <= _as_date(data_fim).year) if given(data_fim) else weather
    rows = with_names(lake, weather, crops=False, codigo_ibge=codigo_ibge)
    rows = optional_filters(
        rows,
        [
            (codigo_ibge, F.col("codigo_ibge") == _text(codigo_ibge)),
            (data_inicio, F.col("data") >= F.lit(_as_date(data_inicio)) if given(data_inicio) else F.lit(True)),
            (data_fim, F.col("data") <= F.lit(_as_date(data_fim)) if given(data_fim) else F.lit(True)),
        ],
    ).select("data", "precipitacao_total_mm", "temp_media_c", "umidade_media", "municipio_nome", "uf")
    return numbered(rows, "id_meteo")


def list_climate_risk(lake: Landing, risk: DataFrame, codigo_ibge=None, cultura=None, id_solo=None) -> DataFrame:
    """Climate-risk rows with crop and municipality names; no row number, repeats kept."""
    rows = with_names(lake, risk, places="municipio", cultura=cultura, codigo_ibge=codigo_ibge)
    return optional_filters(
        rows,
        [
            (codigo_ibge, F.col("codigo_ibge") == _text(codigo_ibge)),
            (cultura, F.col("cultura") == _text(cultura).lower()),
            (id_solo, F.col("tipo_solo") == _text(id_solo)),
        ],
    ).select("periodo_plantio", "tipo_solo", "risco_climatico", "cultura", "municipio", "uf")


MAX_PAGE_SIZE = 100


def page_bounds(page, page_size) -> tuple[int, int]:
    """Clamp a requested page: page below 1 is 1; size below 1 is 10, above 100 is 100."""
    page = 1 if page is None or page < 1 else int(page)
    if page_size is None:
        page_size = 20
    size = 10 if page_size < 1 else min(int(page_size), MAX_PAGE_SIZE)
    return page, size


def paginate(listing: DataFrame, order: list[str], page: int = 1, page_size: int = 20) -> DataFrame:
    """One row: ``total``, ``page``, ``page_size``, ``total_pages`` and the page's ``items``.

    Only the page's rows (at most 100) are gathered; Spark keeps the first
    rows of each partition, so the listing is neither sorted whole nor
    stored.  An empty listing or a page past the end gives empty items with
    the totals still set.
    """
    page, size = page_bounds(page, page_size)
    total = listing.count()
    rows = listing.orderBy(*order).offset((page - 1) * size).limit(size)
    items = rows.agg(F.sort_array(F.collect_list(F.struct(F.struct(*order).alias("at"), F.struct(*listing.columns).alias("row")))).alias("items"))
    return items.select(
        F.lit(total).cast("long").alias("total"),
        F.lit(page).cast("int").alias("page"),
        F.lit(size).cast("int").alias("page_size"),
        F.lit(-(-total // size)).cast("long").alias("total_pages"),
        F.transform("items", lambda x: x["row"]).alias("items"),
    )


# ------------------------------------------------------------------ jobs

def list_municipalities_job(spark: SparkSession, root: str, uf=None, codigo_ibge=None) -> DataFrame:
    return list_municipalities(Landing.of(spark, root).dim_municipio, uf, codigo_ibge)


def list_municipal_production_job(spark: SparkSession, root: str, cultura=None, uf=None, ano=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_municipal_production(lake, I.ingest_municipal_production(lake), cultura, uf, ano)


def list_crop_estimates_job(spark: SparkSession, root: str, cultura=None, uf=None, ano_agricola=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_crop_estimates(lake, I.ingest_crop_estimates(lake), cultura, uf, ano_agricola)


def list_seed_fields_job(spark: SparkSession, root: str, cultura=None, uf=None, safra=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_seed_fields(lake, I.ingest_seed_fields(lake), cultura, uf, safra)


def list_saved_seed_job(spark: SparkSession, root: str, cultura=None, uf=None, periodo=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_saved_seed(lake, I.ingest_saved_seed(lake), cultura, uf, periodo)


def list_ndvi_job(spark: SparkSession, root: str, codigo_ibge=None, ano_inicio=None, ano_fim=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_ndvi(lake, I.ingest_ndvi(lake), codigo_ibge, ano_inicio, ano_fim)


def list_pesticides_job(spark: SparkSession, root: str, cultura=None, classe=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_pesticides(lake, I.ingest_pesticides(lake), cultura, classe)


def list_fertilizer_sites_job(spark: SparkSession, root: str, uf=None, atividade=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_fertilizer_sites(I.ingest_fertilizer_sites(lake), uf, atividade)


def list_weather_job(spark: SparkSession, root: str, codigo_ibge=None, data_inicio=None, data_fim=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_weather(lake, I.ingest_weather(lake), codigo_ibge, data_inicio, data_fim)


def list_climate_risk_job(spark: SparkSession, root: str, codigo_ibge=None, cultura=None, id_solo=None) -> DataFrame:
    lake = Landing.of(spark, root)
    return list_climate_risk(lake, I.ingest_climate_risk(lake), codigo_ibge, cultura, id_solo)


def paginate_job(spark: SparkSession, root: str, page: int = 1, page_size: int = 20, uf=None) -> DataFrame:
    """One page of the municipality listing ordered by code."""
    listing = list_municipalities(Landing.of(spark, root).dim_municipio, uf)
    return paginate(listing, ["codigo_ibge"], page, page_size)


# ------------------------------------------------------- reference SQL (DuckDB)

MUNICIPALITY_LISTING_SQL = Q.DIM_MUNICIPIO

CROP_LISTING_SQL = (
    "SELECT * FROM (VALUES (1, 'soja'), (2, 'milho'), (3, 'trigo'), (4, 'algodao'), (5, 'cana-de-acucar')) "
    "t(id_cultura, nome_padronizado)"
)

FERTILIZER_LISTING_SQL = f"""
SELECT row_number() OVER (ORDER BY uf NULLS FIRST, municipio NULLS FIRST, nr_registro_estabelecimento NULLS FIRST,
                                   razao_social NULLS FIRST, area_atuacao NULLS FIRST, atividade NULLS FIRST) AS id_fertilizante,
       uf, municipio, nr_registro_estabelecimento, razao_social, area_atuacao, atividade
FROM ({Q.FERTILIZER_SITES}) f
"""

WEATHER_LISTING_SQL = f"""
WITH w AS ({Q.WEATHER_FACT}), dim AS ({Q.DIM_MUNICIPIO}),
j AS (SELECT w.data, w.precipitacao_total_mm, w.temp_media_c, w.umidade_media, dim.nome AS municipio_nome, dim.uf
      FROM w JOIN dim ON dim.id_municipio = w.id_municipio)
SELECT row_number() OVER (ORDER BY data NULLS FIRST, precipitacao_total_mm NULLS FIRST, temp_media_c NULLS FIRST,
                                   umidade_media NULLS FIRST, municipio_nome NULLS FIRST, uf NULLS FIRST) AS id_meteo, *
FROM j
"""

MUNICIPAL_PRODUCTION_LISTING_SQL = Q.numbered(
    f"""SELECT p.ano, p.area_plantada_ha, p.area_colhida_ha, p.qtde_produzida_ton, p.valor_producao_mil_reais,
               c.nome_padronizado AS cultura, d.nome AS municipio_nome, d.uf
        FROM ({Q.MUNICIPAL_PRODUCTION}) p JOIN ({Q.CROP_DIM}) c USING (id_cultura) JOIN ({Q.DIM_MUNICIPIO}) d USING (id_municipio)""",
    "id_producao",
    ["ano", "area_plantada_ha", "area_colhida_ha", "qtde_produzida_ton", "valor_producao_mil_reais", "cultura",
     "municipio_nome", "uf"],
)

CROP_ESTIMATE_LISTING_SQL = Q.numbered(
    f"""SELECT e.uf, e.ano_agricola, e.safra, e.area_plantada_mil_ha, e.producao_mil_t, e.produtividade_t_ha,
               c.nome_padronizado AS cultura
        FROM ({Q.CROP_ESTIMATES}) e JOIN ({Q.CROP_DIM}) c USING (id_cultura) WHERE e.dataset = 'producao_estimativa'""",
    "id_conab",
    ["uf", "ano_agricola", "safra", "area_plantada_mil_ha", "producao_mil_t", "produtividade_t_ha", "cultura"],
)

SEED_FIELD_LISTING_SQL = Q.numbered(
    f"""SELECT s.safra, s.especie, s.categoria, s.area_ha, s.producao_bruta_t, s.producao_est_t,
               c.nome_padronizado AS cultura, d.nome AS municipio_nome, d.uf
        FROM ({Q.SEED_FIELDS}) s JOIN ({Q.CROP_DIM}) c USING (id_cultura) JOIN ({Q.DIM_MUNICIPIO}) d USING (id_municipio)""",
    "id_sigef_producao",
    ["safra", "especie", "categoria", "area_ha", "producao_bruta_t", "producao_est_t", "cultura", "municipio_nome", "uf"],
)

PESTICIDE_LISTING_SQL = Q.numbered(
    f"""SELECT p.nr_registro, p.marca_comercial, p.classe, p.praga_comum, c.nome_padronizado AS cultura
        FROM ({Q.PESTICIDES}) p JOIN ({Q.CROP_DIM}) c USING (id_cultura)""",
    "id_agrofit",
    ["nr_registro", "marca_comercial", "classe", "praga_comum", "cultura"],
)

CLIMATE_RISK_LISTING_SQL = f"""
SELECT r.periodo_plantio, r.tipo_solo, r.risco_climatico, c.nome_padronizado AS cultura, d.nome AS municipio, d.uf
FROM ({Q.RISK_FACT}) r JOIN ({Q.CROP_DIM}) c USING (id_cultura) JOIN ({Q.DIM_MUNICIPIO}) d USING (id_municipio)
"""

FIRST_PAGE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (ORDER BY codigo_ibge) AS pos FROM ({Q.DIM_MUNICIPIO}))
SELECT count(*) AS total, CAST(1 AS INTEGER) AS page, CAST(20 AS INTEGER) AS page_size,
       CAST(ceil(count(*) / 20) AS BIGINT) AS total_pages,
       coalesce(list({{'id_municipio': id_municipio, 'codigo_ibge': codigo_ibge, 'nome': nome, 'uf': uf}} ORDER BY pos)
                FILTER (WHERE pos BETWEEN 1 AND 20), []) AS items
FROM n
"""
