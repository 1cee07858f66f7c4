"""Reports computed from the stored facts of a lakehouse and published beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import lakehouse as L
from . import aggregates as A
from . import reports as R
from .lake import Landing
from .refresh import lakehouse_for

#: Columns that the reports read of each fact, for facts that have no rows yet and so no table.
REPORT_FACTS = {
    "fato_producao_pam": "id_cultura int, id_municipio int, ano int, area_plantada_ha double, area_colhida_ha double, qtde_produzida_ton double",
    "fato_risco_zarc": "id_cultura int, id_municipio int, risco_climatico string",
    "fato_producao_conab": "dataset string, ano_agricola string, safra string, uf string, producao_mil_t double, id_cultura int",
    "fato_precos_conab_mensal": "dataset string, uf string, ano int, valor_kg double, nivel_comercializacao string, id_cultura int",
    "fato_registro_cultivares": "nr_registro string, id_cultura int, situacao string",
    "fato_agrofit": "marca_comercial string, praga_comum string, id_cultura int",
    "fato_fertilizantes_estabelecimentos": "uf string, status_registro string",
    "fato_sigef_producao": "producao_bruta_t double, id_cultura int",
    "fato_meteorologia": "id_municipio int, data date, precipitacao_total_mm double, temp_media_c double, umidade_media double",
}


def stored_reports(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """The five cross-source reports over all keys, from the stored facts and dimensions of a lakehouse."""
    lake = Landing(
        spark, lake_root, dim_cultura=L.read_table(spark, f"{lake_root}/dim_cultura"), dim_municipio=L.read_table(spark, f"{lake_root}/dim_municipio")
    )

    def fact(name: str) -> DataFrame:
        table = L.read_table(spark, f"{lake_root}/{name}")
        return spark.createDataFrame([], REPORT_FACTS[name]) if table is None else table

    harvest, weather = fact("fato_producao_pam"), fact("fato_meteorologia")
    by_state = A.state_production(harvest, lake.dim_municipio)
    return {
        "municipal_profile": R.municipal_profile(harvest, fact("fato_risco_zarc"), weather, lake),
        "input_dossier": R.input_dossier(fact("fato_registro_cultivares"), fact("fato_sigef_producao"), fact("fato_agrofit"), lake),
        "economic_viability": R.economic_viability(by_state, A.mean_price(fact("fato_precos_conab_mensal")), lake),
        "application_window": R.application_window(weather, fact("fato_fertilizantes_estabelecimentos"), lake),
        "estimate_audit": R.estimate_audit(A.state_estimates(fact("fato_producao_conab")), by_state, lake),
    }


def publish_reports(spark: SparkSession, lake_root: str) -> DataFrame:
    """Write each report as a table of the lakehouse, named after it; return its name and row count.

    A new snapshot replaces the one before, also where the report has no rows any more.
    """
    rows = []
    for name, report in stored_reports(spark, lake_root).items():
        L.write_snapshot(report, f"{lake_root}/{name}", keep_empty=True)
        rows.append((name, L.read_table(spark, f"{lake_root}/{name}").count()))
    return spark.createDataFrame(rows, "relatorio string, linhas long")


def publish_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new lakehouse from the landed tables and publish its reports."""
    return publish_reports(spark, lakehouse_for(spark, root))
