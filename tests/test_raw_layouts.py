"""Raw files in several layouts, absent columns and folded text. All rows are made up for the tests."""

import gzip
import os
import sys
import unicodedata

from pyspark.sql import functions as F

from lavoura.functions.text import normalize_text
from lavoura.plans.audit import validate_contract_job
from lavoura.sources.layouts import LAYOUTS, read_layout, read_risk_files, read_seed_files, risk_headers


def _write(path, text, packed=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open if packed else open)(path, "wb") as f:
        f.write(text.encode())


def test_only_the_first_code_header_is_renamed():
    assert risk_headers(["Município", "GEOCODIGO", "Código IBGE", "Cod-Solo"]) == ["municipio", "cod_municipio_ibge", "codigo_ibge", "cod_solo"]
    assert risk_headers([" cd-mun ", "Safra ini"]) == ["cod_municipio_ibge", "safra_ini"]


def test_risk_files_read_alike_whether_compressed_or_not(spark, scratch):
    text = 'GEOCODIGO;Nome cultura;UF\n1234567; Soja ;\n;"a;""b""\nc";SP\n'
    _write(f"{scratch}/r/plain.csv", text)
    _write(f"{scratch}/r/packed.csv", text, packed=True)
    rows = read_risk_files(spark, f"{scratch}/r")
    assert rows.columns == ["cod_municipio_ibge", "nome_cultura", "uf"]
    assert sorted(map(str, rows.collect())) == sorted(2 * [str(r) for r in spark.createDataFrame([("1234567", " Soja ", None), (None, 'a;"b"\nc', "SP")], rows.schema).collect()])


def test_both_seed_dialects_give_one_schema(spark, scratch):
    _write(f"{scratch}/p/a.csv", "DS_SAFRA;DS_ESPECIE;NR_AREA;SOURCE_FILE;LINE_NO\n2020/2021;SOJA;1,5;a;1\n")
    _write(f"{scratch}/p/b.csv", "Area; Safra ;Especie;Data do Plantio;Source_File;Line_No\n2,5;2021/2022;MILHO;01/02/2021;b;2\n")
    _write(f"{scratch}/s/c.csv", "DATAPLANTIA;ESPECIE;SOURCE_FILE;LINE_NO\n03/04/2021;TRIGO;c;3\n")
    rows = read_seed_files(spark, {"campos_producao": f"{scratch}/p", "reserva_semente": f"{scratch}/s"}).orderBy("line_no").collect()
    assert [(r.dataset, r.safra, r.especie, r.area_ha, r.data_plantio, r.quantidade_reservada_t) for r in rows] == [
        ("campos_producao", "2020/2021", "SOJA", "1,5", None, None),
        ("campos_producao", "2021/2022", "MILHO", "2,5", "01/02/2021", None),
        ("reserva_semente", None, "TRIGO", None, "03/04/2021", None),
    ]


def test_missing_value_texts_are_null_in_variety_files_only(spark, scratch):
    _write(f"{scratch}/v/a.csv", "CULTIVAR,NOME_COMUM,SOURCE_FILE,LINE_NO\nNA,-,a,1\n")
    _write(f"{scratch}/n/a.csv", "CODIGO_IBGE,ANO\nNA,-\n")
    assert read_layout(spark, f"{scratch}/v", LAYOUTS["rnc_cultivares"]).first()[:2] == (None, None)
    assert read_layout(spark, f"{scratch}/n", LAYOUTS["ndvi_safra"]).first()[:2] == ("NA", "-")


def test_an_absent_column_fails_its_contract_once(spark, sf001, scratch):
    for name in (*LAYOUTS, "municipios_ibge"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.drop("ano") if name == "ndvi_safra" else table).write.parquet(f"{scratch}/{name}.parquet")
    found = validate_contract_job(spark, scratch).where("contrato = 'ndvi' AND coluna = 'ano'").collect()
    assert [(r.source_file, r.line_no, r.regra, r.valor) for r in found] == [(None, None, "missing_column", None)]


def test_every_character_folds_like_compatibility_decomposition(spark):
    codes = [c for c in range(1, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000 and unicodedata.normalize("NFKD", chr(c)) != chr(c)]
    rows = [(c, chr(c), unicodedata.normalize("NFKD", chr(c))) for c in codes]
    df = spark.createDataFrame(rows, "code int, composed string, decomposed string")
    odd = df.where(~normalize_text(F.concat(F.lit("x"), "composed", F.lit("x"))).eqNullSafe(normalize_text(F.concat(F.lit("x"), "decomposed", F.lit("x")))))
    assert odd.count() == 0
    got = spark.createDataFrame([("① ㎡ ʰ ª º 각 ÉÇ",)], "t string").select(normalize_text("t")).first()[0]
    assert got == "1 m2 h a o " + unicodedata.normalize("NFKD", "각") + " ec"
