"""Operators applied to whole landed tables.

These jobs run one cleaning, decoding, reshaping or lookup operator over
every row of a landed table (or every distinct raw value of a column) and
return what it produces, so each operator can be inspected and audited on
the real data on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first_date
from ..functions.numbers import parse_decimal_comma
from ..functions.text import classify_sector, correct_spelling, normalize_text, scrub_text, split_alias
from ..operators.dimensions import SEED_CROPS, upsert_dim_maintainer
from ..operators.numbering import first_per_key
from ..operators.reshape import distinct_municipalities, pivot_measures, read_by_crop, unpivot_periods, write_by_crop
from ..operators.resolve import (
    attach_maintainer,
    attach_municipality_by_code,
    attach_municipality_by_name,
    resolve_crop_names,
    resolve_survey_categories,
)
from ..sources.json_bodies import decode_municipality_json, decode_survey_json, decode_weather_json
from .lake import CROP_NAME_COLUMNS, Landing
from .. import sql_fragments as Q
from ..session import materialize, shared_dir
from ..functions.text import SPELLING_FIXES

def _distinct_values(df: DataFrame, col: str, alias: str = "texto") -> DataFrame:
    return df.select(F.col(col).alias(alias)).distinct()


# -------------------------------------------------------------- text functions

def normalize_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Accent- and case-folded form of every distinct pest name."""
    pests = _distinct_values(Landing.of(spark, root).raw("agrofit_produtos"), "praga_nome_comum")
    return pests.select("texto", normalize_text(F.col("texto")).alias("normalizado"))


def parse_number_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct decimal-comma text of prices and seed areas, parsed."""
    lake = Landing.of(spark, root)
    texts = _distinct_values(lake.raw("conab_precos"), "valor_produto_kg").union(
        _distinct_values(lake.raw("sigef_producao"), "nr_area")
    ).distinct()
    return texts.select("texto", parse_decimal_comma(F.col("texto")).alias("valor"))


def parse_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct planting and harvest date text of seed fields, parsed."""
    raw = Landing.of(spark, root).raw("sigef_producao")
    texts = _distinct_values(raw, "dt_plantio").union(_distinct_values(raw, "dt_colheita")).distinct()
    d = parse_day_first_date(F.col("texto"))
    return texts.select(
        "texto", d.alias("data"), F.year(d).cast("int").alias("ano"), F.month(d).cast("int").alias("mes")
    )


def scrub_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw variety name, scrubbed of quotes, markup and escapes."""
    names = _distinct_values(Landing.of(spark, root).raw("rnc_cultivares"), "cultivar")
    return names.select("texto", scrub_text(F.col("texto")).alias("limpo"))


def _scrubbed_names(spark: SparkSession, root: str) -> DataFrame:
    raw = Landing.of(spark, root).raw("rnc_cultivares")
    return raw.select(scrub_text(F.col("cultivar")).alias("texto")).distinct()


def split_alias_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scrubbed variety name split into main and secondary name."""
    names = _scrubbed_names(spark, root).where(F.col("texto").isNotNull())
    main, alias = split_alias(F.col("texto"))
    return names.select("texto", main.alias("cultivar"), alias.alias("nome_secundario"))


def correct_spelling_job(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct scrubbed variety name with known unaccented spellings corrected."""
    names = _scrubbed_names(spark, root)
    return names.select("texto", correct_spelling(F.col("texto")).alias("corrigido"))


def classify_sector_job(spark: SparkSession, root: str) -> DataFrame:
    """Public or private sector of every distinct raw maintainer name."""
    names = _distinct_values(Landing.of(spark, root).raw("rnc_cultivares"), "mantenedor", "mantenedor")
    return names.select("mantenedor", classify_sector(F.col("mantenedor")).alias("setor"))


# ------------------------------------------------------------------- decoding

def decode_survey_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Records of every fetched survey body."""
    return decode_survey_json(Landing.of(spark, root).raw("sidra_responses"))


def decode_weather_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily positions of every fetched weather body."""
    return decode_weather_json(Landing.of(spark, root).raw("open_meteo_responses"))


def decode_municipality_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Code, name and state of every official municipality record."""
    return decode_municipality_json(Landing.of(spark, root).raw("municipios_ibge"))


# ------------------------------------------------------------------ reshaping

def pivot_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Wide survey rows (one per municipality, name, year and crop) from every body."""
    return pivot_measures(decode_survey_json(Landing.of(spark, root).raw("sidra_responses")))


def unpivot_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per risk line and planting period with a risk value."""
    raw = Landing.of(spark, root).raw("zarc_risk")
    periods = [c for c in raw.columns if c.startswith("dec") and c[3:].isdigit()]
    lines = Landing.of(spark, root).lines("zarc_risk", periods)
    return unpivot_periods(lines, ["source_file", "line_no"]).select(
        "source_file", "line_no", "periodo_plantio", "risco_climatico"
    )


def distinct_municipalities_job(spark: SparkSession, root: str) -> DataFrame:
    """One code, name and state per municipality code of the risk lines (reads three columns)."""
    raw = Landing.of(spark, root).raw("zarc_risk").select("geocodigo", "municipio", "uf", "source_file", "line_no")
    return distinct_municipalities(raw)


def split_by_crop_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the risk lines into one folder per crop that they name, with all their columns, and list what each folder holds."""
    out = f"{shared_dir(spark).rstrip('/')}/lavoura-crops-{uuid.uuid4().hex}"
    lines = Landing.of(spark, root).lines("zarc_risk")
    write_by_crop(lines, SEED_CROPS, out)
    return read_by_crop(lines, out).select("crop", "source_file", "line_no", "nome_cultura")


# -------------------------------------------------------------------- lookups

def resolve_crop_job(spark: SparkSession, root: str) -> DataFrame:
    """Crop id of every distinct raw crop text found in any source."""
    lake = Landing.of(spark, root)
    names = None
    for table, col in CROP_NAME_COLUMNS:
        part = lake.raw(table).select(F.col(col).alias("raw"))
        names = part if names is None else names.unionByName(part)
    return resolve_crop_names(names, lake.dim_cultura).select(F.col("raw").alias("raw_name"), "id_cultura")


def resolve_survey_categories_job(spark: SparkSession, root: str) -> DataFrame:
    """Survey category id of each seeded crop."""
    lake = Landing.of(spark, root)
    return resolve_survey_categories(lake.raw("sidra_responses"), lake.crops)


def resolve_municipality_code_job(spark: SparkSession, root: str) -> DataFrame:
    """Municipality id of every risk line, by the first seven characters of its code."""
    lake = Landing.of(spark, root)
    rows = lake.raw("zarc_risk").select("source_file", "line_no", "geocodigo")
    return attach_municipality_by_code(rows, "geocodigo", lake.dim_municipio)


def resolve_municipality_name_job(spark: SparkSession, root: str) -> DataFrame:
    """Municipality id of every fertiliser establishment line, by name and state."""
    lake = Landing.of(spark, root)
    rows = lake.raw("sipeagro_estabelecimentos").select("source_file", "line_no", "municipio", "unidade_da_federacao")
    return attach_municipality_by_name(rows, "municipio", "unidade_da_federacao", lake.dim_municipio)


def resolve_maintainer_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintainer id of every variety registration line."""
    lake = Landing.of(spark, root)
    raw = lake.raw("rnc_cultivares")
    dim = upsert_dim_maintainer(raw.select("mantenedor", "source_file", "line_no"))
    rows = raw.select("source_file", "line_no", "mantenedor")
    return attach_maintainer(rows, "mantenedor", materialize(dim))


# ----------------------------------------------------------------- dimensions

#: Sources that a corrected line can repeat, with their registration number and name columns.
REGISTERED_SOURCES = (
    ("sipeagro_estabelecimentos", "numero_registro_estabelecimento", "razao_social"),
    ("rnc_cultivares", "nr_registro", "cultivar"),
)


def first_registrations_job(spark: SparkSession, root: str) -> DataFrame:
    """First line in file order of every registration number; lines without a number count as one."""
    lake, out = Landing.of(spark, root), []
    for table, key, name in REGISTERED_SOURCES:
        lines = lake.raw(table).select(F.col(key).alias("registro"), "source_file", "line_no", F.col(name).alias("nome"))
        out.append(first_per_key(lines, ["registro"], ["source_file", "line_no"]).select(F.lit(table).alias("tabela"), "*"))
    return out[0].unionByName(out[1])


def build_municipality_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Municipality dimension from the official list."""
    return Landing.of(spark, root).dim_municipio.select("id_municipio", "codigo_ibge", "nome", "uf")


def upsert_dim_maintainer_job(spark: SparkSession, root: str) -> DataFrame:
    """Maintainer dimension from the variety registration lines."""
    raw = Landing.of(spark, root).raw("rnc_cultivares").select("mantenedor", "source_file", "line_no")
    return upsert_dim_maintainer(raw)


# ----------------------------------------------------------- weather planning

# Days of weather history requested and the lag of the newest complete day.
HISTORY_DAYS = 730
LAG_DAYS = 2


def plan_weather_windows(dim_mun: DataFrame, coords: DataFrame, as_of=None) -> DataFrame:
    """Municipalities to fetch, each with its coordinates and the history window ending two days before ``as_of``.

    Coordinates come from the first line of each code in file order; municipalities without one are left out,
    and texts that are no number give null.
    ``as_of`` defaults to the current date.  The window covers 730 days
    before its end.
    """
    today = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    end = F.date_sub(today, LAG_DAYS)
    places = coords.select(F.trim("codigo_ibge").alias("codigo_ibge"), "latitude", "longitude", "source_file", "line_no")
    places = first_per_key(places, ["codigo_ibge"], ["source_file", "line_no"])
    rows = dim_mun.select("id_municipio", "codigo_ibge", "nome", "uf").join(places, "codigo_ibge")
    return rows.select(
        "id_municipio", "codigo_ibge", "nome", "uf",
        *(F.trim(c).try_cast("double").alias(c) for c in ("latitude", "longitude")),
        F.date_sub(end, HISTORY_DAYS).alias("data_inicio"), end.alias("data_fim"),
    )


def plan_weather_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """Weather fetch plan for every municipality with coordinates, ending two days before today."""
    lake = Landing.of(spark, root)
    return plan_weather_windows(lake.dim_municipio, lake.raw("municipios_coords"))


# ------------------------------------------------------- reference SQL (DuckDB)
# Plain SQL over the landed tables (each registered as a view under its name)
# stating what some of the jobs above return; the tests compare the two.

MUNICIPALITY_RECORDS_SQL = """
SELECT CAST(id AS VARCHAR) AS codigo_ibge, nome,
       upper(coalesce(nullif(microrregiao.mesorregiao.uf.sigla, ''),
                      nullif(regiao_imediata.regiao_intermediaria.uf.sigla, ''), 'XX')) AS uf
FROM municipios_ibge
"""

MUNICIPALITY_DIMENSION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS id_municipio, CAST(id AS VARCHAR) AS codigo_ibge, nome,
       upper(coalesce(nullif(microrregiao.mesorregiao.uf.sigla, ''),
                      nullif(regiao_imediata.regiao_intermediaria.uf.sigla, ''), 'XX')) AS uf
FROM municipios_ibge
"""

DECIMAL_COMMA_TEXTS_SQL = """
WITH t AS (SELECT valor_produto_kg AS texto FROM conab_precos UNION SELECT nr_area FROM sigef_producao)
SELECT texto,
       CASE WHEN regexp_full_match(trim(texto), '-?[0-9]+(,[0-9]+)?')
            THEN CAST(replace(trim(texto), ',', '.') AS DOUBLE) END AS valor
FROM t
"""

RISK_MUNICIPALITIES_SQL = """
SELECT codigo_ibge, municipio, uf FROM (
  SELECT substr(trim(geocodigo), 1, 7) AS codigo_ibge, municipio, uf,
         row_number() OVER (PARTITION BY substr(trim(geocodigo), 1, 7) ORDER BY source_file, line_no) AS rn
  FROM zarc_risk WHERE geocodigo IS NOT NULL)
WHERE rn = 1
"""

RISK_PERIODS_SQL = """
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM zarc_risk)
SELECT source_file, line_no, periodo_plantio, trim(risco) AS risco_climatico
FROM (UNPIVOT l ON COLUMNS('^dec[0-9]+$') INTO NAME periodo_plantio VALUE risco)
WHERE trim(risco) <> ''
"""

WEATHER_DAYS_SQL = Q.WEATHER_DAYS

SURVEY_RECORDS_SQL = Q.SURVEY_RECORDS

SURVEY_WIDE_SQL = Q.SURVEY_WIDE

DAY_FIRST_DATES_SQL = f"""
WITH t AS (SELECT dt_plantio AS texto FROM sigef_producao UNION SELECT dt_colheita FROM sigef_producao),
p AS (SELECT texto, {Q.day_first_date('texto')} AS data FROM t)
SELECT texto, data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes FROM p
"""

SCRUBBED_NAMES_SQL = f"""
SELECT texto, {Q.scrubbed('texto')} AS limpo FROM (SELECT DISTINCT cultivar AS texto FROM rnc_cultivares)
"""

_SCRUBBED = f"SELECT DISTINCT {Q.scrubbed('cultivar')} AS texto FROM rnc_cultivares"

NAME_ALIASES_SQL = f"""
SELECT texto,
       {Q.blank_null(Q.quotes_stripped(Q.wtrim("CASE WHEN strpos(texto, '/') > 0 THEN substr(texto, 1, strpos(texto, '/') - 1) ELSE texto END")))} AS cultivar,
       {Q.blank_null(Q.quotes_stripped(Q.wtrim("CASE WHEN strpos(texto, '/') > 0 THEN substr(texto, strpos(texto, '/') + 1) END")))} AS nome_secundario
FROM ({_SCRUBBED}) WHERE texto IS NOT NULL
"""

SPELLING_FIXED_SQL = (
    "SELECT texto, CASE texto "
    + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPELLING_FIXES.items())
    + f" ELSE texto END AS corrigido FROM ({_SCRUBBED})"
)

MAINTAINER_SECTORS_SQL = f"""
SELECT mantenedor, {Q.sector('mantenedor')} AS setor FROM (SELECT DISTINCT mantenedor FROM rnc_cultivares)
"""

MAINTAINER_DIMENSION_SQL = Q.MAINTAINERS

MAINTAINER_IDS_SQL = f"""
SELECT r.source_file, r.line_no, r.mantenedor, d.id_mantenedor
FROM rnc_cultivares r LEFT JOIN ({MAINTAINER_DIMENSION_SQL}) d ON d.nome = {Q.wtrim('r.mantenedor')}
"""

RISK_MUNICIPALITY_IDS_SQL = f"""
SELECT z.source_file, z.line_no, z.geocodigo, d.id_municipio
FROM zarc_risk z LEFT JOIN ({Q.DIM_MUNICIPIO}) d ON d.codigo_ibge = {Q.code_key('z.geocodigo')}
"""

SITE_MUNICIPALITY_IDS_SQL = f"""
WITH names AS (SELECT lower({Q.wtrim('nome')}) AS k, uf, max(id_municipio) AS id FROM ({Q.DIM_MUNICIPIO}) GROUP BY 1, 2)
SELECT s.source_file, s.line_no, s.municipio, s.unidade_da_federacao, CAST(names.id AS INTEGER) AS id_municipio
FROM sipeagro_estabelecimentos s
LEFT JOIN names ON names.k = lower({Q.wtrim('s.municipio')}) AND names.uf = upper({Q.wtrim('s.unidade_da_federacao')})
"""

SEEDED_CROPS_SQL = (
    "SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{n}')" for i, n in enumerate(SEED_CROPS, start=1))
    + ") t(id_cultura, nome_padronizado)"
)

CROP_IDS_SQL = "SELECT raw AS raw_name, id_cultura FROM (" + Q.crop_ids(
    " UNION ALL ".join(f"SELECT {col} AS raw FROM {table}" for table, col in CROP_NAME_COLUMNS)
) + ")"

SURVEY_CATEGORY_IDS_SQL = f"""
WITH c AS (SELECT DISTINCT categoria_id, {Q.wtrim(f"split_part({Q.normalized('categoria_nome')}, '(', 1)")} AS cut
           FROM sidra_responses),
crops AS (SELECT * FROM (VALUES ('soja', 40124), ('milho', 40122), ('trigo', 40127), ('algodao', 40100), ('cana-de-acucar', 40111)) t(cultura, configured))
SELECT crops.cultura, CAST(coalesce(min(c.categoria_id), any_value(configured)) AS INTEGER) AS categoria_id
FROM crops LEFT JOIN c ON contains(c.cut, crops.cultura) GROUP BY 1
"""

CROP_ROUTES_SQL = f"""
WITH f AS (
  SELECT source_file, line_no, nome_cultura,
         regexp_replace(strip_accents(lower(replace(replace(nome_cultura, 'ª', 'a'), 'º', 'o'))), '[^\\x00-\\x7F]', '', 'g') AS k
  FROM {Q.lines('zarc_risk')}),
c AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in SEED_CROPS)}) t(crop))
SELECT c.crop, f.source_file, f.line_no, f.nome_cultura FROM f JOIN c ON contains(f.k, c.crop)
"""

FOLDED_PEST_NAMES_SQL = f"""
SELECT texto, {Q.normalized('texto')} AS normalizado
FROM (SELECT DISTINCT praga_nome_comum AS texto FROM agrofit_produtos)
"""
