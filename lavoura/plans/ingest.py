"""Ingestion jobs: landed raw lines to typed fact tables.

Each job is three steps, in this order:

* ``clean`` trims, parses and renames the raw text of every line (keeping
  the ``source_file``/``line_no`` key) and resolves dimension ids with
  broadcast lookups;
* ``validate`` evaluates the source's contract per row into a failure array
  (see :mod:`lavoura.operators.quality`);
* ``load`` keeps passing rows that have their required ids and applies the
  job's final de-duplication.

The staged frame (cleaned rows with failures) feeds the fact, the
quarantine, the failure report and the cleaning profile, so all four agree.
Jobs take a frame that is staged already, so a refresh stages each source once.
Every job is narrow except for the copy removal on the line key and the
per-key first-row aggregates, which shuffle on high-cardinality keys.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_day_first_date, parse_iso_date
from ..functions.numbers import parse_decimal_comma, parse_decimal_point, parse_int, parse_int_or_zero
from ..functions.text import correct_spelling, scrub_text, split_alias, trim_ws
from ..operators.numbering import first_per_key
from ..operators.quality import CONTRACTS, FAILURES, enforce, failure_report, failing, with_failures
from ..operators.reshape import pivot_measures, unpivot_periods
from ..operators.resolve import (
    attach_crop_id,
    attach_maintainer,
    attach_municipality_by_code,
    attach_municipality_by_name,
)
from ..sources.json_bodies import decode_survey_json, decode_weather_json
from ..sources.landed import spread_responses
from .lake import Landing
from .. import sql_fragments as Q

RESOLVED = "__resolved"


#: Raw column behind each column of a contract, where the names differ.
RAW_NAMES = {
    "conab_levantamento": {"cultura": "produto", "produtividade_t_ha": "produtividade_mil_ha_mil_t"},
    "conab_precos": {"cultura": "produto", "valor_kg": "valor_produto_kg"},
    "rnc_cultivares": {"cultura": "nome_comum"},
    "sigef_producao": {"cultura": "ds_especie", "area_ha": "nr_area"},
    "sigef_reserva": {"cultura": "especie", "area_total_ha": "areatotal"},
}


@dataclass
class Staged:
    """Cleaned, validated rows of one source before loading."""

    source: str
    contract: str
    rows: DataFrame
    fact_columns: list[str]
    has_crop: bool = True
    required_ids: tuple[str, ...] = ()
    absent: tuple[str, ...] = ()  # raw columns that the landed table lacks

    def failures(self) -> DataFrame:
        """Failed checks of every line; a column that is absent fails once, not for each line."""
        contract, raw = CONTRACTS[self.contract], RAW_NAMES.get(self.source, {})
        gone = [c for c in contract.columns if raw.get(c, c) in self.absent]
        present = self.rows.drop(*gone).withColumn(FAILURES, F.filter(FAILURES, lambda f: ~f["coluna"].isin(gone))) if gone else self.rows
        return failure_report(present, contract)

    def quarantine(self) -> DataFrame:
        return failing(self.rows)

    def loadable(self, mode: str = "quarantine") -> DataFrame:
        """Passing rows (or all rows after a strict check) that carry their required ids."""
        ok = enforce(self.rows, CONTRACTS[self.contract], mode)
        return ok.where(F.col(RESOLVED))


def _trimmed(cols: dict[str, str]) -> list[Column]:
    return [trim_ws(F.col(src)).alias(dst) for dst, src in cols.items()]


def _all_present(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- climate risk

def stage_climate_risk(lake: Landing, keep: tuple[str, ...] = ()) -> Staged:
    """Risk-zoning lines with crop and municipality ids, before the period unpivot; ``keep`` names further raw columns."""
    periods = [c for c in lake.raw("zarc_risk").columns if c.startswith("dec") and c[3:].isdigit()]
    lines = lake.lines("zarc_risk", ["geocodigo", "nome_cultura", "cod_solo", *keep, *periods])
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("geocodigo").alias("cod_municipio_ibge"),
        F.col("nome_cultura"),
        trim_ws(F.col("cod_solo")).alias("tipo_solo"),
        *keep,
        *periods,
    )
    cleaned = attach_crop_id(
        cleaned, "nome_cultura", lake.dim_cultura, lookup=lake.crop_lookup("zarc_risk", "nome_cultura"), text_out="cultura"
    )
    cleaned = attach_municipality_by_code(
        cleaned, "cod_municipio_ibge", lake.dim_municipio, lookup=lake.municipality_codes
    )
    staged = with_failures(cleaned, CONTRACTS["zarc"]).withColumn(RESOLVED, _all_present("id_cultura", "id_municipio"))
    return Staged(
        "zarc_risk", "zarc", staged, ["id_cultura", "id_municipio", "tipo_solo", "periodo_plantio", "risco_climatico"],
        required_ids=("id_cultura", "id_municipio"),
    )


def ingest_climate_risk(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_risco_zarc``: one row per line with both ids and per period with a risk."""
    staged = staged or stage_climate_risk(lake)
    rows = staged.loadable(mode)
    return unpivot_periods(rows, ["id_cultura", "id_municipio", "tipo_solo"]).select(*staged.fact_columns)


# ------------------------------------------------------------- crop estimates

CROP_ESTIMATE_COLUMNS = [
    "dataset", "ano_agricola", "safra", "uf", "cultura", "area_plantada_mil_ha", "producao_mil_t",
    "produtividade_t_ha", "id_cultura", "id_municipio",
]


def stage_crop_estimates(lake: Landing) -> Staged:
    lines = lake.lines("conab_levantamento", [
        "dataset", "ano_agricola", "dsc_safra_previsao", "uf", "produto", "area_plantada_mil_ha", "producao_mil_t",
        "produtividade_mil_ha_mil_t",
    ])
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("produto"),
        *_trimmed({"dataset": "dataset", "ano_agricola": "ano_agricola", "safra": "dsc_safra_previsao", "uf": "uf"}),
        parse_decimal_point(F.col("area_plantada_mil_ha")).alias("area_plantada_mil_ha"),
        parse_decimal_point(F.col("producao_mil_t")).alias("producao_mil_t"),
        parse_decimal_point(F.col("produtividade_mil_ha_mil_t")).alias("produtividade_t_ha"),
        F.lit(None).cast("int").alias("id_municipio"),
    )
    cleaned = attach_crop_id(
        cleaned, "produto", lake.dim_cultura, lookup=lake.crop_lookup("conab_levantamento", "produto"), text_out="cultura"
    )
    staged = with_failures(cleaned, CONTRACTS["conab_producao"]).withColumn(RESOLVED, _all_present("id_cultura"))
    return Staged("conab_levantamento", "conab_producao", staged, CROP_ESTIMATE_COLUMNS, required_ids=("id_cultura",))


def ingest_crop_estimates(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_producao_conab`` from both estimate datasets, kept apart by ``dataset``."""
    staged = staged or stage_crop_estimates(lake)
    return staged.loadable(mode).select(*staged.fact_columns)


# --------------------------------------------------------------------- prices

PRICE_COLUMNS = [
    "dataset", "cultura", "uf", "ano", "mes", "valor_kg", "nivel_comercializacao", "cod_municipio_ibge",
    "id_cultura", "id_municipio",
]
MONTHLY_DATASETS = ("precos_uf_mensal", "precos_mun_mensal")
WEEKLY_DATASETS = ("precos_uf_semanal", "precos_mun_semanal")


def stage_prices(lake: Landing, datasets: tuple[str, ...] | None) -> Staged:
    lines = lake.lines("conab_precos", [
        "dataset", "produto", "uf", "cod_ibge", "ano", "mes", "semana", "data_inicial_final_semana",
        "valor_produto_kg", "dsc_nivel_comercializacao",
    ])
    if datasets is not None:
        lines = lines.where(F.col("dataset").isin(*datasets))
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("produto"),
        *_trimmed({"dataset": "dataset", "uf": "uf"}),
        parse_int_or_zero(F.col("ano")).alias("ano"),
        parse_int_or_zero(F.col("mes")).alias("mes"),
        parse_decimal_comma(F.col("valor_produto_kg")).alias("valor_kg"),
        *_trimmed({"nivel_comercializacao": "dsc_nivel_comercializacao", "cod_municipio_ibge": "cod_ibge"}),
        parse_int_or_zero(F.col("semana")).alias("semana"),
        trim_ws(F.col("data_inicial_final_semana")).alias("data_referencia"),
    )
    cleaned = attach_crop_id(
        cleaned, "produto", lake.dim_cultura, lookup=lake.crop_lookup("conab_precos", "produto"), text_out="cultura"
    )
    cleaned = attach_municipality_by_code(
        cleaned, "cod_municipio_ibge", lake.dim_municipio, lookup=lake.municipality_codes
    )
    staged = with_failures(cleaned, CONTRACTS["conab_precos"]).withColumn(RESOLVED, _all_present("id_cultura"))
    return Staged("conab_precos", "conab_precos", staged, PRICE_COLUMNS, required_ids=("id_cultura",))


def ingest_monthly_prices(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_precos_conab_mensal`` from the state and municipal monthly datasets."""
    staged = staged or stage_prices(lake, MONTHLY_DATASETS)
    return staged.loadable(mode).where(F.col("dataset").isin(*MONTHLY_DATASETS)).select(*PRICE_COLUMNS)


def ingest_weekly_prices(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_precos_conab_semanal``: monthly columns plus week and raw date range."""
    staged = staged or stage_prices(lake, WEEKLY_DATASETS)
    return staged.loadable(mode).where(F.col("dataset").isin(*WEEKLY_DATASETS)).select(*PRICE_COLUMNS, "semana", "data_referencia")


# ------------------------------------------------------------------ varieties

CULTIVAR_COLUMNS = [
    "nr_registro", "id_cultura", "id_mantenedor", "cultivar", "nome_secundario", "situacao", "nr_formulario",
    "data_reg", "data_val",
]


def maintainer_dimension(lake: Landing) -> DataFrame:
    """Maintainers upserted from every variety registration line (built once per landing)."""
    return lake.dim_mantenedor


def stage_cultivars(lake: Landing, dim_maint: DataFrame | None = None) -> Staged:
    lines = lake.lines("rnc_cultivares", [
        "cultivar", "nome_comum", "situacao", "mantenedor", "nr_formulario", "nr_registro", "data_registro",
        "data_validade",
    ])
    main, alias = split_alias(correct_spelling(scrub_text(F.col("cultivar"))))
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("nome_comum"),
        F.col("nr_registro"),
        main.alias("cultivar"),
        alias.alias("nome_secundario"),
        scrub_text(F.col("nome_comum")).alias("cultura"),
        *_trimmed({"situacao": "situacao", "nr_formulario": "nr_formulario"}),
        parse_day_first_date(F.col("data_registro")).alias("data_reg"),
        parse_day_first_date(F.col("data_validade")).alias("data_val"),
        F.col("mantenedor"),
    )
    dim_maint = maintainer_dimension(lake) if dim_maint is None else dim_maint
    cleaned = attach_crop_id(
        cleaned, "nome_comum", lake.dim_cultura, lookup=lake.crop_lookup("rnc_cultivares", "nome_comum")
    )
    cleaned = attach_maintainer(cleaned, "mantenedor", dim_maint)
    staged = with_failures(cleaned, CONTRACTS["cultivares"]).withColumn(RESOLVED, F.lit(True))
    return Staged("rnc_cultivares", "cultivares", staged, CULTIVAR_COLUMNS, required_ids=("id_cultura",))


def ingest_cultivars(lake: Landing, mode: str = "quarantine", dim_maint: DataFrame | None = None, staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_registro_cultivares``: first line per registration number, with a crop.

    Lines failing the contract are set aside first; then the first remaining
    line per ``nr_registro`` (null is one group) in file order is kept and
    dropped if its crop is unresolved.
    """
    staged = staged or stage_cultivars(lake, dim_maint)
    rows = staged.loadable(mode).select(*CULTIVAR_COLUMNS, "source_file", "line_no")
    first = first_per_key(rows, ["nr_registro"], ["source_file", "line_no"])
    return first.where(F.col("id_cultura").isNotNull()).select(*CULTIVAR_COLUMNS)


# ---------------------------------------------------------------- pesticides

PESTICIDE_COLUMNS = [
    "nr_registro", "marca_comercial", "ingrediente_ativo", "titular_registro", "classe", "situacao",
    "cultura_raw", "praga_comum", "cultura", "id_cultura",
]


def stage_pesticides(lake: Landing) -> Staged:
    lines = lake.lines("agrofit_produtos", [
        "nr_registro", "marca_comercial", "ingrediente_ativo", "titular_de_registro", "classe", "situacao", "cultura",
        "praga_nome_comum",
    ])
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("cultura").alias("__crop_raw"),
        *_trimmed({
            "nr_registro": "nr_registro",
            "marca_comercial": "marca_comercial",
            "ingrediente_ativo": "ingrediente_ativo",
            "titular_registro": "titular_de_registro",
            "classe": "classe",
            "situacao": "situacao",
            "cultura_raw": "cultura",
            "praga_comum": "praga_nome_comum",
        }),
    )
    cleaned = attach_crop_id(
        cleaned, "__crop_raw", lake.dim_cultura, lookup=lake.crop_lookup("agrofit_produtos", "cultura"), text_out="cultura"
    )
    staged = with_failures(cleaned, CONTRACTS["agrofit"]).withColumn(RESOLVED, _all_present("id_cultura"))
    return Staged("agrofit_produtos", "agrofit", staged, PESTICIDE_COLUMNS, required_ids=("id_cultura",))


def ingest_pesticides(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_agrofit``: one row per product, crop and pest line with a resolved crop."""
    staged = staged or stage_pesticides(lake)
    return staged.loadable(mode).select(*PESTICIDE_COLUMNS)


# ------------------------------------------------------------ fertiliser sites

FERTILIZER_COLUMNS = [
    "uf", "municipio", "nr_registro_estabelecimento", "status_registro", "cnpj", "razao_social", "nome_fantasia",
    "area_atuacao", "atividade", "classificacao", "id_municipio",
]


def stage_fertilizer_sites(lake: Landing) -> Staged:
    lines = lake.lines("sipeagro_estabelecimentos", [
        "unidade_da_federacao", "municipio", "numero_registro_estabelecimento", "status_do_registro", "cnpj",
        "razao_social", "nome_fantasia", "area_atuacao", "atividade", "classificacao",
    ])
    cleaned = lines.select(
        "source_file",
        "line_no",
        *_trimmed({
            "uf": "unidade_da_federacao",
            "municipio": "municipio",
            "nr_registro_estabelecimento": "numero_registro_estabelecimento",
            "status_registro": "status_do_registro",
            "cnpj": "cnpj",
            "razao_social": "razao_social",
            "nome_fantasia": "nome_fantasia",
            "area_atuacao": "area_atuacao",
            "atividade": "atividade",
            "classificacao": "classificacao",
        }),
    )
    cleaned = attach_municipality_by_name(
        cleaned, "municipio", "uf", lake.dim_municipio, lookup=lake.municipality_names
    )
    staged = with_failures(cleaned, CONTRACTS["fertilizantes"]).withColumn(RESOLVED, F.lit(True))
    return Staged("sipeagro_estabelecimentos", "fertilizantes", staged, FERTILIZER_COLUMNS, has_crop=False)


def ingest_fertilizer_sites(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_fertilizantes_estabelecimentos``: first line per registration number.

    Establishments whose municipality does not resolve are kept with a null id.
    """
    staged = staged or stage_fertilizer_sites(lake)
    rows = staged.loadable(mode).select(*FERTILIZER_COLUMNS, "source_file", "line_no")
    return first_per_key(rows, ["nr_registro_estabelecimento"], ["source_file", "line_no"]).select(*FERTILIZER_COLUMNS)


# ----------------------------------------------------------------- seed fields

SEED_FIELD_COLUMNS = [
    "safra", "especie", "categoria", "cultivar_raw", "municipio", "uf", "status", "cultura", "data_plantio",
    "data_colheita", "area_ha", "producao_bruta_t", "producao_est_t", "id_cultura", "id_municipio",
]


def stage_seed_fields(lake: Landing) -> Staged:
    lines = lake.lines("sigef_producao", [
        "ds_safra", "ds_especie", "ds_categoria", "ds_cultivar", "ds_municipio", "ds_uf", "ds_status", "dt_plantio",
        "dt_colheita", "nr_area", "nr_producao_bruta", "nr_producao_est",
    ])
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("ds_especie").alias("__crop_raw"),
        *_trimmed({
            "safra": "ds_safra",
            "especie": "ds_especie",
            "categoria": "ds_categoria",
            "cultivar_raw": "ds_cultivar",
            "municipio": "ds_municipio",
            "uf": "ds_uf",
            "status": "ds_status",
        }),
        parse_day_first_date(F.col("dt_plantio")).alias("data_plantio"),
        parse_day_first_date(F.col("dt_colheita")).alias("data_colheita"),
        parse_decimal_comma(F.col("nr_area")).alias("area_ha"),
        parse_decimal_comma(F.col("nr_producao_bruta")).alias("producao_bruta_t"),
        parse_decimal_comma(F.col("nr_producao_est")).alias("producao_est_t"),
    )
    cleaned = attach_crop_id(
        cleaned, "__crop_raw", lake.dim_cultura, lookup=lake.crop_lookup("sigef_producao", "ds_especie"), text_out="cultura"
    )
    cleaned = attach_municipality_by_name(
        cleaned, "municipio", "uf", lake.dim_municipio, lookup=lake.municipality_names
    )
    staged = with_failures(cleaned, CONTRACTS["sigef_producao"]).withColumn(
        RESOLVED, _all_present("id_cultura", "id_municipio")
    )
    return Staged("sigef_producao", "sigef_producao", staged, SEED_FIELD_COLUMNS,
                  required_ids=("id_cultura", "id_municipio"))


def ingest_seed_fields(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_sigef_producao``: seed fields with crop and municipality ids."""
    staged = staged or stage_seed_fields(lake)
    return staged.loadable(mode).select(*SEED_FIELD_COLUMNS)


# ------------------------------------------------------------------ saved seed

SAVED_SEED_COLUMNS = [
    "tipo_periodo", "periodo", "municipio", "uf", "especie", "cultivar_raw", "cultura", "area_total_ha",
    "area_plantada_ha", "area_estimada_ha", "quantidade_reservada_t", "data_plantio", "id_cultura", "id_municipio",
]


def stage_saved_seed(lake: Landing) -> Staged:
    lines = lake.lines("sigef_reserva", [
        "tipoperiodo", "periodo", "areatotal", "municipio", "uf", "especie", "cultivar", "areaplantada",
        "areaestimada", "quantreservada", "dataplantio",
    ])
    cleaned = lines.select(
        "source_file",
        "line_no",
        F.col("especie").alias("__crop_raw"),
        *_trimmed({
            "tipo_periodo": "tipoperiodo",
            "periodo": "periodo",
            "municipio": "municipio",
            "uf": "uf",
            "especie": "especie",
            "cultivar_raw": "cultivar",
        }),
        parse_decimal_comma(F.col("areatotal")).alias("area_total_ha"),
        parse_decimal_comma(F.col("areaplantada")).alias("area_plantada_ha"),
        parse_decimal_comma(F.col("areaestimada")).alias("area_estimada_ha"),
        parse_decimal_comma(F.col("quantreservada")).alias("quantidade_reservada_t"),
        parse_day_first_date(F.col("dataplantio")).alias("data_plantio"),
    )
    cleaned = attach_crop_id(
        cleaned, "__crop_raw", lake.dim_cultura, lookup=lake.crop_lookup("sigef_reserva", "especie"), text_out="cultura"
    )
    cleaned = attach_municipality_by_name(
        cleaned, "municipio", "uf", lake.dim_municipio, lookup=lake.municipality_names
    )
    staged = with_failures(cleaned, CONTRACTS["sigef_reserva"]).withColumn(
        RESOLVED, _all_present("id_cultura", "id_municipio")
    )
    return Staged("sigef_reserva", "sigef_reserva", staged, SAVED_SEED_COLUMNS,
                  required_ids=("id_cultura", "id_municipio"))


def ingest_saved_seed(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_sigef_reserva_semente``: saved-seed declarations with both ids."""
    staged = staged or stage_saved_seed(lake)
    return staged.loadable(mode).select(*SAVED_SEED_COLUMNS)


# ------------------------------------------------------------------------ NDVI

NDVI_COLUMNS = ["id_municipio", "ano", "ndvi_max_safra", "ndvi_mean_safra"]


def stage_ndvi(lake: Landing) -> Staged:
    lines = lake.lines("ndvi_safra", ["codigo_ibge", "ano", "ndvi_max_safra", "ndvi_mean_safra"])
    cleaned = lines.select(
        "source_file",
        "line_no",
        trim_ws(F.col("codigo_ibge")).alias("codigo_ibge"),
        parse_int(F.col("ano")).alias("ano"),
        parse_decimal_point(F.col("ndvi_max_safra")).alias("ndvi_max_safra"),
        parse_decimal_point(F.col("ndvi_mean_safra")).alias("ndvi_mean_safra"),
    )
    cleaned = attach_municipality_by_code(
        cleaned, "codigo_ibge", lake.dim_municipio, lookup=lake.municipality_codes
    )
    staged = with_failures(cleaned, CONTRACTS["ndvi"]).withColumn(RESOLVED, _all_present("id_municipio"))
    return Staged("ndvi_safra", "ndvi", staged, NDVI_COLUMNS, has_crop=False, required_ids=("id_municipio",))


def ingest_ndvi(lake: Landing, mode: str = "quarantine", staged: Staged | None = None) -> DataFrame:
    """Fact ``fato_ndvi_satelite``: first resolved line per (municipality, year) in file order."""
    staged = staged or stage_ndvi(lake)
    rows = staged.loadable(mode).select(*NDVI_COLUMNS, "source_file", "line_no")
    return first_per_key(rows, ["id_municipio", "ano"], ["source_file", "line_no"]).select(*NDVI_COLUMNS)


# ----------------------------------------------------------------- survey (PAM)

SURVEY_COLUMNS = [
    "id_cultura", "id_municipio", "ano", "area_plantada_ha", "area_colhida_ha", "qtde_produzida_ton",
    "valor_producao_mil_reais",
]


def stage_municipal_production(lake: Landing) -> DataFrame:
    """Wide survey rows with ids and contract failures (one row per survey group)."""
    wide = pivot_measures(decode_survey_json(lake.raw("sidra_responses")))
    cleaned = wide.select(
        F.col("d1c").alias("cod_municipio_ibge"),
        F.col("categoria_nome"),
        parse_int(F.col("d3n")).alias("ano"),
        "area_plantada_ha",
        "area_colhida_ha",
        "qtde_produzida_ton",
        "valor_producao_mil_reais",
    )
    cleaned = attach_crop_id(
        cleaned, "categoria_nome", lake.dim_cultura, lookup=lake.crop_lookup("sidra_responses", "categoria_nome"),
        text_out="cultura",
    )
    cleaned = attach_municipality_by_code(
        cleaned, "cod_municipio_ibge", lake.dim_municipio, lookup=lake.municipality_codes
    )
    return with_failures(cleaned, CONTRACTS["sidra"])


def ingest_municipal_production(lake: Landing, mode: str = "quarantine") -> DataFrame:
    """Fact ``fato_producao_pam``: one row per municipality, crop and year group.

    The survey contract is checked before groups without both ids are dropped.
    """
    staged = enforce(stage_municipal_production(lake), CONTRACTS["sidra"], mode)
    return staged.where(_all_present("id_cultura", "id_municipio")).select(*SURVEY_COLUMNS)


# --------------------------------------------------------------------- weather

WEATHER_COLUMNS = [
    "id_municipio", "data", "precipitacao_total_mm", "temp_max_c", "temp_min_c", "temp_media_c", "umidade_media",
    "estacao_id",
]


def ingest_weather(lake: Landing, mode: str = "quarantine") -> DataFrame:
    """Fact ``fato_meteorologia``: one row per municipality and day.

    Overlapping fetches are resolved per (municipality, day) in favour of the
    latest ``fetched_at`` (ties to the higher ``response_id``) with a max-by
    aggregate, which combines partially before the shuffle, so a
    municipality fetched far more often than others does not load one task.
    It sorts the days of a task, so many responses are dealt out first.
    """
    days = decode_weather_json(spread_responses(lake.raw("open_meteo_responses")))
    typed = days.select(
        "response_id",
        "fetched_at",
        "codigo_ibge",
        parse_iso_date(F.col("dia")).alias("data"),
        F.col("precipitation_sum").alias("precipitacao_total_mm"),
        F.col("temperature_2m_max").alias("temp_max_c"),
        F.col("temperature_2m_min").alias("temp_min_c"),
        F.col("temperature_2m_mean").alias("temp_media_c"),
    )
    typed = attach_municipality_by_code(
        typed, "codigo_ibge", lake.dim_municipio, lookup=lake.municipality_codes
    )
    checked = enforce(with_failures(typed, CONTRACTS["open_meteo"]), CONTRACTS["open_meteo"], mode)
    usable = checked.where(_all_present("data", "id_municipio"))
    measures = ["precipitacao_total_mm", "temp_max_c", "temp_min_c", "temp_media_c"]
    latest = usable.groupBy("id_municipio", "data").agg(
        F.max_by(F.struct(*measures), F.struct("fetched_at", "response_id")).alias("m")
    )
    return latest.select(
        "id_municipio",
        "data",
        *[F.col("m").getField(c).alias(c) for c in measures],
        F.lit(None).cast("double").alias("umidade_media"),
        F.lit("OPEN-METEO").alias("estacao_id"),
    )


# ----------------------------------------------------------------- the stages

STAGES = {
    "zarc_risk": stage_climate_risk,
    "conab_levantamento": stage_crop_estimates,
    "conab_precos": lambda lake: stage_prices(lake, None),
    "rnc_cultivares": stage_cultivars,
    "agrofit_produtos": stage_pesticides,
    "sipeagro_estabelecimentos": stage_fertilizer_sites,
    "sigef_producao": stage_seed_fields,
    "sigef_reserva": stage_saved_seed,
    "ndvi_safra": stage_ndvi,
}


def line_stages(lake: Landing, sources: tuple[str, ...] | None = None) -> list[Staged]:
    """Staged rows of the given landed line sources (all of them by default), in a fixed order."""
    lake.with_crop_names(*(STAGES if sources is None else sources))
    return [replace(build(lake), absent=lake.absent(name)) for name, build in STAGES.items() if sources is None or name in sources]


def quarantine_of(staged: Staged) -> DataFrame:
    """Failing lines with their failure arrays."""
    return staged.quarantine().select("source_file", "line_no", FAILURES)


# ------------------------------------------------------------------------ jobs

def _job(fn):
    def run(spark, root: str, mode: str = "quarantine") -> DataFrame:
        return fn(Landing.of(spark, root), mode)

    run.__name__ = fn.__name__ + "_job"
    run.__doc__ = fn.__doc__
    return run


ingest_climate_risk_job = _job(ingest_climate_risk)
ingest_crop_estimates_job = _job(ingest_crop_estimates)
ingest_monthly_prices_job = _job(ingest_monthly_prices)
ingest_weekly_prices_job = _job(ingest_weekly_prices)
ingest_cultivars_job = _job(ingest_cultivars)
ingest_pesticides_job = _job(ingest_pesticides)
ingest_fertilizer_sites_job = _job(ingest_fertilizer_sites)
ingest_seed_fields_job = _job(ingest_seed_fields)
ingest_saved_seed_job = _job(ingest_saved_seed)
ingest_ndvi_job = _job(ingest_ndvi)
ingest_municipal_production_job = _job(ingest_municipal_production)
ingest_weather_job = _job(ingest_weather)


# ------------------------------------------------------- reference SQL (DuckDB)

DAILY_WEATHER_SQL = Q.WEATHER_FACT

FERTILIZER_SITES_SQL = Q.FERTILIZER_SITES

NDVI_SQL = f"""
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM ndvi_safra),
dim AS ({Q.DIM_MUNICIPIO}),
c AS (SELECT source_file, line_no, {Q.wtrim('codigo_ibge')} AS codigo_ibge, {Q.integer('ano')} AS ano,
             {Q.decimal_point('ndvi_max_safra')} AS mx, {Q.decimal_point('ndvi_mean_safra')} AS mn FROM l),
ok AS (SELECT * FROM c WHERE codigo_ibge IS NOT NULL AND ano IS NOT NULL AND ano > 1900
         AND (mx IS NULL OR mx BETWEEN -1 AND 1) AND (mn IS NULL OR mn BETWEEN -1 AND 1)),
j AS (SELECT ok.*, dim.id_municipio FROM ok JOIN dim ON dim.codigo_ibge = {Q.code_key('ok.codigo_ibge')}),
r AS (SELECT *, row_number() OVER (PARTITION BY id_municipio, ano ORDER BY source_file, line_no) AS rn FROM j)
SELECT id_municipio, ano, mx AS ndvi_max_safra, mn AS ndvi_mean_safra FROM r WHERE rn = 1
"""

PESTICIDES_SQL = Q.PESTICIDES

CROP_ESTIMATES_SQL = Q.CROP_ESTIMATES

MONTHLY_PRICES_SQL = Q.MONTHLY_PRICES

WEEKLY_PRICES_SQL = Q.WEEKLY_PRICES

SEED_FIELDS_SQL = Q.SEED_FIELDS

SAVED_SEED_SQL = Q.SAVED_SEED

CLIMATE_RISK_SQL = Q.RISK_FACT

CULTIVARS_SQL = Q.CULTIVARS

MUNICIPAL_PRODUCTION_SQL = Q.MUNICIPAL_PRODUCTION
