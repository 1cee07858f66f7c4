# All rows in these tests are made up for the test.
import pytest
from pyspark.sql import functions as F

from lavoura.operators.reshape import pivot_measures, split_by_crop, unpivot_periods
from lavoura.plans import aggregates as A
from lavoura.plans import reports as R
from lavoura.plans.listings import page_bounds, paginate


def test_pivot_averages_and_drops_empty_groups(spark):
    rows = [
        ("1200013", "Mun A - AC", "Área plantada ou destinada à colheita", "2022", "1", "Soja"),
        ("1200013", "Mun A - AC", "Área plantada ou destinada à colheita", "2022", "3", "Soja"),
        ("1200013", "Mun A - AC", "Área colhida", "2022", "-", "Soja"),
        ("1200013", "Mun A - AC", "Quantidade produzida", "2022", "...", "Soja"),
        ("1200054", "Mun B - AC", "Área colhida", "2022", "-", "Trigo"),
        ("1200054", "Mun B - AC", "Outra medida", "2022", "5", "Trigo"),
        (None, "Mun C - AC", "Área colhida", "2022", "5", "Trigo"),
    ]
    df = spark.createDataFrame(rows, "d1c string, d1n string, d2n string, d3n string, v string, categoria_nome string")
    out = pivot_measures(df).collect()
    assert len(out) == 1
    assert out[0]["area_plantada_ha"] == 2.0 and out[0]["area_colhida_ha"] is None


def test_unpivot_keeps_zero_and_drops_blank(spark):
    df = spark.createDataFrame([("f", 1, "20", " 0 ", "", None)], "source_file string, line_no long, dec1 string, dec2 string, dec3 string, dec4 string")
    out = sorted(tuple(r) for r in unpivot_periods(df, ["source_file", "line_no"]).collect())
    assert out == [("f", 1, "dec1", "20"), ("f", 1, "dec2", "0")]


def test_split_by_crop_routes_to_every_keyword(spark):
    df = spark.createDataFrame([("Soja e Milho",), ("Cana-de-Açúcar",), ("Cana de Acucar",), (None,)], "nome_cultura string")
    out = sorted((r["nome_cultura"], r["crop"]) for r in split_by_crop(df, ("soja", "milho", "cana-de-acucar")).collect())
    assert out == [("Cana-de-Açúcar", "cana-de-acucar"), ("Soja e Milho", "milho"), ("Soja e Milho", "soja")]


class FakeLanding:
    """Dimensions only, built in the test."""

    def __init__(self, spark):
        self.dim_cultura = spark.createDataFrame([(1, "soja"), (2, "milho")], "id_cultura int, nome_padronizado string")
        self.dim_municipio = spark.createDataFrame(
            [(1, "1100001", "A", "RO"), (2, "1100002", "B", None)], "id_municipio int, codigo_ibge string, nome string, uf string"
        )


def test_municipal_profile_failure_flag(spark):
    lake = FakeLanding(spark)
    pam = spark.createDataFrame(
        [(1, 1, 2020, 100.0, 99.0), (1, 1, 2021, 100.0, 100.0), (1, 1, 2022, 0.0, 5.0), (2, 1, 2020, 100.0, None),
         (2, 1, 2021, 100.0, 500.0), (2, 1, 2021, 50.0, 10.0)],
        "id_municipio int, id_cultura int, ano int, area_plantada_ha double, qtde_produzida_ton double",
    )
    risk = spark.createDataFrame([(1, 1, "20"), (1, 1, "30"), (1, 1, "30"), (1, 1, "20"), (1, 1, "40")],
                                 "id_municipio int, id_cultura int, risco_climatico string")
    weather = spark.createDataFrame([(1, "2020-01-01", 1.234, 20.005, None)],
                                    "id_municipio int, data string, precipitacao_total_mm double, temp_media_c double, umidade_media double")
    weather = weather.withColumn("data", F.to_date("data"))
    out = {(r["id_municipio"], r["ano"]): r for r in R.municipal_profile(pam, risk, weather, lake).collect()}
    assert [out[(1, y)]["ocorreu_quebra_safra"] for y in (2020, 2021, 2022)] == [True, False, True]
    assert out[(2, 2020)]["ocorreu_quebra_safra"] is None
    assert out[(2, 2021)]["resultado_safra"]["area_plantada_ha"] == 50.0
    assert out[(1, 2020)]["risco_zarc_predominante"] == "20"
    assert out[(1, 2020)]["resumo_climatico"]["precipitacao_anual_mm"] == 1.23
    assert out[(2, 2020)]["uf"] == ""


@pytest.mark.parametrize("n,grade", [(29, "Baixo"), (30, "Médio"), (99, "Médio"), (100, "Alto")])
def test_technology_grade(spark, n, grade):
    lake = FakeLanding(spark)
    pest = spark.createDataFrame([(1, f"B{i % 25}", f"P{i % 12}") for i in range(n)], "id_cultura int, marca_comercial string, praga_comum string")
    empty_cult = spark.createDataFrame([], "id_cultura int, situacao string, nr_registro string")
    empty_seed = spark.createDataFrame([], "id_cultura int, producao_bruta_t double")
    out = {r["id_cultura"]: r for r in R.input_dossier(empty_cult, empty_seed, pest, lake).collect()}
    assert out[1]["grau_de_tecnologia"] == grade
    assert out[2]["grau_de_tecnologia"] == "Baixo" and out[2]["defensivos_recomendados"] == []
    assert len(out[1]["defensivos_recomendados"]) <= 20 and len(out[1]["principais_pragas_alvo"]) <= 10


def test_economic_viability_examples(spark):
    lake = FakeLanding(spark)
    prod = spark.createDataFrame([(1, "RO", 2020, 3000.0, 1000.0), (1, "RO", 2021, 1234.0, 100.0), (1, "RO", 2022, 4.0, 1.0)],
                                 "id_cultura int, uf string, ano int, toneladas double, area_ha double")
    prices = spark.createDataFrame([(1, "RO", 2020, 2.0), (1, "RO", 2021, 1.0), (1, "RO", 2022, 1.0), (2, "SP", 2020, 3.0)],
                                   "id_cultura int, uf string, ano int, preco_kg double")
    out = {(r["id_cultura"], r["ano"]): r for r in R.economic_viability(prod, prices, lake).collect()}
    r = out[(1, 2020)]
    assert (r["preco_medio_anual_ton"], r["valor_teto_atingido"], r["vgb_apurado_milhoes"], r["renda_media_hectare"]) == (2000.0, 2400.0, 6.0, 6000.0)
    assert (out[(1, 2021)]["vgb_apurado_milhoes"], out[(1, 2021)]["renda_media_hectare"]) == (1.23, 12300.0)
    assert (out[(1, 2022)]["vgb_apurado_milhoes"], out[(1, 2022)]["renda_media_hectare"]) == (0.0, None)
    assert out[(2, 2020)]["producao_total_ton"] is None


def test_application_window_bands(spark):
    lake = FakeLanding(spark)
    days = [(1, "2020-01-01", 50.0), (1, "2020-02-01", 200.0), (1, "2020-03-01", 200.01), (1, "2020-04-01", None)]
    weather = spark.createDataFrame(days, "id_municipio int, data string, precipitacao_total_mm double").withColumn("data", F.to_date("data"))
    sites = spark.createDataFrame([("RO", "ATIVO")] * 3 + [("RO", "Cancelado")], "uf string, status_registro string")
    out = {r["mes"]: r for r in R.application_window(weather, sites, lake).collect()}
    assert [out[m]["janela_perfeita_aplicacao"] for m in (1, 2, 3, 4)] == [True, True, False, None]
    assert out[1]["capacidade_de_atendimento"] == "Baixa" and out[1]["mes_referencia"] == "2020-01"


def test_estimate_audit_bands(spark):
    lake = FakeLanding(spark)
    est = spark.createDataFrame([(1, "RO", f"{2000 + i}/{i:02d}", 100.0) for i in range(5)] + [(1, "RO", "x/1", 1.0)],
                                "id_cultura int, uf string, ano_agricola string, estimativa_mil_t double")
    tonnes = [105000.0, 115000.0, 70000.0, 131000.0, 0.0]
    prod = spark.createDataFrame([(1, "ro ", 2000 + i, t, 1.0) for i, t in enumerate(tonnes)],
                                 "id_cultura int, uf string, ano int, toneladas double, area_ha double")
    out = {r["ano_safra"]: r for r in R.estimate_audit(est, prod, lake).collect()}
    assert "x/1" not in out
    got = [(out[f"{2000 + i}/{i:02d}"]["variacao_margem_erro"], out[f"{2000 + i}/{i:02d}"]["acuracidade_relatorio"]) for i in range(5)]
    assert got == [(5.0, "Excelente (≤5%)"), (15.0, "Boa (5–15%)"), (-30.0, "Regular (15–30%)"), (31.0, "Fraca (>30%)"), (None, None)]


def test_pages_tile_the_listing(spark):
    listing = spark.createDataFrame([(i, f"{1100000 + i}", f"M{i}", "RO") for i in range(45)],
                                    "id_municipio int, codigo_ibge string, nome string, uf string")
    page = paginate(listing, ["codigo_ibge"], 3, 20).first()
    assert (page["total"], page["total_pages"], [x["id_municipio"] for x in page["items"]]) == (45, 3, list(range(40, 45)))
    seen = []
    for p in (1, 2, 3, 4):
        seen += [x["id_municipio"] for x in paginate(listing, ["codigo_ibge"], p, 20).first()["items"]]
    assert seen == list(range(45))
    empty = paginate(listing.limit(0), ["codigo_ibge"], 1, 20).first()
    assert (empty["total"], empty["total_pages"], empty["items"]) == (0, 0, [])
    assert page_bounds(0, 0) == (1, 10) and page_bounds(2, 500) == (2, 100)


def test_modal_risk_ties_to_smallest(spark):
    risk = spark.createDataFrame([(1, 1, "30"), (1, 1, "20"), (1, 1, "20%"), (1, 1, "30"), (1, 1, "20")],
                                 "id_municipio int, id_cultura int, risco_climatico string")
    assert A.modal_risk(risk).first()["risco"] == "20"


def test_write_by_crop_keeps_all_columns(spark, scratch):
    from lavoura.operators.reshape import write_by_crop

    df = spark.createDataFrame([("f", 1, "Soja e Milho", "x"), ("f", 2, "Trigo", "y"), ("f", 3, None, "z")],
                               "source_file string, line_no long, nome_cultura string, extra string")
    write_by_crop(df, ("soja", "milho", "trigo"), f"{scratch}/split")
    back = spark.read.parquet(f"{scratch}/split")
    assert sorted((r["crop"], r["line_no"], r["extra"]) for r in back.collect()) == [
        ("milho", 1, "x"), ("soja", 1, "x"), ("trigo", 2, "y")
    ]
