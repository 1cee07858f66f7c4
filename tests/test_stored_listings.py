"""Requests to stored facts: what they find and what they read. All rows are made up for the tests."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from lavoura.plans import listings
from lavoura.plans.stored_listings import LISTED_FACTS, LISTINGS, filter_values, publish_listings, stored_listing
from lavoura.sources import lakehouse as L

DAY = dt.date(2024, 5, 1)
ROWS = {
    "dim_cultura": [(1, "soja"), (2, "milho"), (3, "Trigo")],
    "dim_municipio": [(10, "5107925", "Sorriso", "MT"), (11, "4104808", "Cascavel", "PR"), (12, "4100000", "Outra", "pr")],
    "fato_producao_pam": [(1, 10, 2020, 1.0, 1.0, 2.0, 3.0), (1, 11, 2021, 1.0, 1.0, 2.0, 3.0), (2, 12, 0, 1.0, 1.0, 2.0, 3.0), (9, 10, 2020, 1.0, 1.0, 2.0, 3.0)],
    "fato_producao_conab": [("producao_estimativa", "MT", "2023/24", "a", 1.0, 1.0, 1.0, 1), ("producao_historica", "MT", "2022/23", "a", 1.0, 1.0, 1.0, 1)],
    "fato_agrofit": [("1", "A", "Herbicida", "x", 1), ("2", "B", "HERBICIDA", "y", 2), ("3", "C", " Fungicida", None, 2), ("4", "D", None, None, 3)],
    "fato_fertilizantes_estabelecimentos": [("MT", "Sorriso", "1", "A", "x", "Produtor"), ("mt", None, "2", "B", "x", "PRODUTOR"), (None, None, "3", "C", "x", "")],
    "fato_meteorologia": [(10, DAY, 1.0, 2.0, 3.0), (10, dt.date(2023, 1, 1), 1.0, 2.0, 3.0), (11, DAY, 1.0, 2.0, 3.0)],
    "fato_risco_zarc": [(1, 10, "1", "dec1", "20"), (1, 10, "1", "dec2", "20"), (2, 11, "2", "dec1", "30")],
}
DIMENSIONS = {"dim_cultura": "id_cultura int, nome_padronizado string", "dim_municipio": "id_municipio int, codigo_ibge string, nome string, uf string"}
PARTITIONS = {"fato_risco_zarc": ["id_cultura"], "fato_meteorologia": ["ano"]}


@pytest.fixture()
def lake_root(spark, scratch):
    for name, rows in ROWS.items():
        table = spark.createDataFrame(rows, (DIMENSIONS | LISTED_FACTS)[name])
        table = table.withColumn("ano", F.year("data")) if name == "fato_meteorologia" else table
        L.write_snapshot(table, f"{scratch}/{name}", PARTITIONS.get(name))
    return scratch


def scans(df):
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_counts_are_what_requests_find(spark, lake_root):
    got = {}
    for name in LISTINGS:
        got |= {(name, r.filtro, r.valor): r.linhas for r in filter_values(spark, lake_root, name).collect()}
    for (name, key, value), n in got.items():
        asked = int(value) if key == "ano" else f" {value.swapcase()} " if key in ("cultura", "uf", "classe", "atividade") else value
        assert stored_listing(spark, lake_root, name, **{key: asked}).count() == n, (name, key, value)
    assert {k[1:]: n for k, n in got.items() if k[0] == "list_pesticides"} == {("cultura", "soja"): 1, ("cultura", "milho"): 2, ("classe", "HERBICIDA"): 2}
    assert {k[1:]: n for k, n in got.items() if k[0] == "list_municipal_production"} == {
        ("cultura", "soja"): 2, ("cultura", "milho"): 1, ("uf", "MT"): 1, ("uf", "PR"): 1, ("ano", "2020"): 1, ("ano", "2021"): 1,
    }
    assert {k[1:]: n for k, n in got.items() if k[0] == "list_fertilizer_sites"} == {("uf", "MT"): 2, ("atividade", "PRODUTOR"): 2}


def test_requests_read_only_what_they_ask_for(spark, lake_root, monkeypatch):
    risk = stored_listing(spark, lake_root, "list_climate_risk", cultura="Soja")
    assert re.search(r"PartitionFilters: \[[^]]*id_cultura#\d+ = 1\)", scans(risk)) and risk.count() == 2
    asked = {"codigo_ibge": "5107925", "data_inicio": "2024-01-01", "data_fim": DAY}
    assert [(r.data, r.municipio_nome) for r in stored_listing(spark, lake_root, "list_weather", **asked).collect()] == [(DAY, "Sorriso")]
    monkeypatch.setattr(listings, "numbered", lambda rows, id_col: rows)  # numbering stores the rows, which hides the scan
    plan = scans(stored_listing(spark, lake_root, "list_weather", **asked))
    assert re.search(r"PartitionFilters: \[[^]]*ano#\d+ >= 2024", plan)
    assert re.search(r"PushedFilters: \[[^]]*EqualTo\(id_municipio,10\)", plan) and "GreaterThanOrEqual(data,2024-01-01)" in plan and "LessThanOrEqual(data,2024-05-01)" in plan


def test_publishing_again_gives_the_same_tables(spark, lake_root):
    first = sorted(map(tuple, publish_listings(spark, lake_root).collect()))
    tables = {n: sorted(map(str, L.read_table(spark, f"{lake_root}/{n}").collect())) for n in LISTINGS}
    assert len(tables["list_municipal_production"]) == 3 and not tables["list_ndvi"]
    assert sorted(map(tuple, publish_listings(spark, lake_root).collect())) == first
    assert {n: sorted(map(str, L.read_table(spark, f"{lake_root}/{n}").collect())) for n in LISTINGS} == tables
