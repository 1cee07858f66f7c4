"""Listings answered from the stored facts of a lakehouse, and published beside them.

A request filters the stored table itself: a crop prunes the folders of the risk fact, a municipality code and dates
reach the scans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ws
from ..sources import lakehouse as L
from . import listings as LS
from .lake import Landing
from .refresh import lakehouse_for

#: Columns that the listings read of each fact, for facts that have no rows yet and so no table.
LISTED_FACTS = {
    "fato_producao_pam": "id_cultura int, id_municipio int, ano int, area_plantada_ha double, area_colhida_ha double, qtde_produzida_ton double, valor_producao_mil_reais double",
    "fato_producao_conab": "dataset string, uf string, ano_agricola string, safra string, area_plantada_mil_ha double, producao_mil_t double, produtividade_t_ha double, id_cultura int",
    "fato_sigef_producao": "safra string, especie string, categoria string, area_ha double, producao_bruta_t double, producao_est_t double, id_cultura int, id_municipio int",
    "fato_sigef_reserva_semente": "tipo_periodo string, periodo string, especie string, area_total_ha double, area_plantada_ha double, area_estimada_ha double, "
    "quantidade_reservada_t double, id_cultura int, id_municipio int",
    "fato_ndvi_satelite": "id_municipio int, ano int, ndvi_max_safra double, ndvi_mean_safra double",
    "fato_agrofit": "nr_registro string, marca_comercial string, classe string, praga_comum string, id_cultura int",
    "fato_fertilizantes_estabelecimentos": "uf string, municipio string, nr_registro_estabelecimento string, razao_social string, area_atuacao string, atividade string",
    "fato_meteorologia": "id_municipio int, data date, precipitacao_total_mm double, temp_media_c double, umidade_media double",
    "fato_risco_zarc": "id_cultura int, id_municipio int, tipo_solo string, periodo_plantio string, risco_climatico string",
}


@dataclass(frozen=True)
class Listing:
    """How a listing reads its fact, and its filters by equality: parameter to (column, case that requests are brought to)."""

    function: Callable[..., DataFrame]
    fact: str | None
    filters: dict[str, tuple[str, str]]
    named: dict | None = None  # how with_names() reads the fact


_CROP, _STATE, _CODE = ("cultura", "lower"), ("uf", "upper"), ("codigo_ibge", "")
LISTINGS = {
    "list_crops": Listing(lambda lake, _, **f: LS.list_crops(lake.dim_cultura, **f), None, {"cultura": ("nome_padronizado", "lower")}),
    "list_municipalities": Listing(lambda lake, _, **f: LS.list_municipalities(lake.dim_municipio, **f), None, {"uf": _STATE, "codigo_ibge": _CODE}),
    "list_municipal_production": Listing(LS.list_municipal_production, "fato_producao_pam", {"cultura": _CROP, "uf": _STATE, "ano": ("ano", "")}, {}),
    "list_crop_estimates": Listing(LS.list_crop_estimates, "fato_producao_conab", {"cultura": _CROP, "uf": _STATE, "ano_agricola": ("ano_agricola", "")}, {"places": None}),
    "list_seed_fields": Listing(LS.list_seed_fields, "fato_sigef_producao", {"cultura": _CROP, "uf": _STATE, "safra": ("safra", "")}, {}),
    "list_saved_seed": Listing(LS.list_saved_seed, "fato_sigef_reserva_semente", {"cultura": _CROP, "uf": _STATE, "periodo": ("periodo", "")}, {}),
    "list_ndvi": Listing(LS.list_ndvi, "fato_ndvi_satelite", {"codigo_ibge": _CODE}, {"crops": False}),
    "list_pesticides": Listing(LS.list_pesticides, "fato_agrofit", {"cultura": _CROP, "classe": ("classe", "any")}, {"places": None}),
    "list_fertilizer_sites": Listing(
        lambda lake, fact, **f: LS.list_fertilizer_sites(fact, **f), "fato_fertilizantes_estabelecimentos", {"uf": ("uf", "any"), "atividade": ("atividade", "any")},
        {"crops": False, "places": None},
    ),
    "list_weather": Listing(LS.list_weather, "fato_meteorologia", {"codigo_ibge": _CODE}, {"crops": False}),
    "list_climate_risk": Listing(LS.list_climate_risk, "fato_risco_zarc", {"codigo_ibge": _CODE, "cultura": _CROP, "id_solo": ("tipo_solo", "")}, {}),
}


def _stored(spark: SparkSession, lake_root: str, name: str) -> tuple[Landing, DataFrame | None]:
    """The dimensions of a lakehouse and the fact that a listing reads."""
    dims = {d: L.read_table(spark, f"{lake_root}/{d}") for d in ("dim_cultura", "dim_municipio")}
    fact = LISTINGS[name].fact
    table = L.read_table(spark, f"{lake_root}/{fact}") if fact else None
    return Landing(spark, lake_root, **dims), spark.createDataFrame([], LISTED_FACTS[fact]) if fact and table is None else table


def stored_listing(spark: SparkSession, lake_root: str, name: str, **filters) -> DataFrame:
    """The listing ``name`` (a key of LISTINGS) with the given filters, read from stored facts and dimensions only."""
    return LISTINGS[name].function(*_stored(spark, lake_root, name), **filters)


def _requested(column: str, case: str, numeric: bool) -> Column:
    """The parameter value that finds a row by ``column``, or null if none does.

    case: ``lower`` or ``upper`` where requests are brought to that case and stored texts are not, ``any`` where both are upper-cased.
    """
    held = F.upper(column) if case == "any" else F.col(column).cast("string")
    asked = trim_ws({"lower": F.lower, "upper": F.upper, "any": F.upper}.get(case, lambda x: x)(held))
    return F.when((held == asked) & (asked != ("0" if numeric else "")), asked)


def filter_values(spark: SparkSession, lake_root: str, name: str) -> DataFrame:
    """(``listagem``, ``filtro``, ``valor``, ``linhas``): rows that each request with one filter finds, from one pass over the fact."""
    listing, (lake, fact) = LISTINGS[name], _stored(spark, lake_root, name)
    if fact is None:
        rows = lake.dim_cultura if name == "list_crops" else lake.dim_municipio
    else:
        rows = LS.with_names(lake, fact if name != "list_crop_estimates" else fact.where(F.col("dataset") == LS.LISTED_ESTIMATES), **listing.named)
    columns = list(dict.fromkeys(column for column, _ in listing.filters.values()))
    rows = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("linhas"))  # few rows are left to deal out to the filters
    pairs = [F.struct(F.lit(k).alias("filtro"), _requested(*by, dict(rows.dtypes)[by[0]] == "int").alias("valor")) for k, by in listing.filters.items()]
    counts = rows.select("linhas", F.inline(F.array(*pairs))).where(F.col("valor").isNotNull()).groupBy("filtro", "valor").agg(F.sum("linhas").alias("linhas"))
    return counts.select(F.lit(name).alias("listagem"), "filtro", "valor", "linhas")


def publish_listings(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write each listing as a table of the lakehouse, named after it; return what requests with one filter find.

    A new snapshot replaces the one before, also where a listing has no rows any more.
    """
    found = None
    for name in LISTINGS:
        L.write_snapshot(stored_listing(spark, lake_root, name), f"{lake_root}/{name}", keep_empty=True)
        part = filter_values(spark, lake_root, name)
        found = part if found is None else found.unionByName(part)
    return found


def publish_listings_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new lakehouse from the landed tables and publish its listings."""
    return publish_listings(spark, lakehouse_for(spark, root))
