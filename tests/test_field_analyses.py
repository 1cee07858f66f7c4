"""Rankings, planting windows, seed-field weather, the extended dimension and published reports on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from lavoura.operators.dimensions import extend_municipality_dimension
from lavoura.plans.field_analyses import planting_windows, production_ranking, seed_field_weather
from lavoura.plans.listings import paginate
from lavoura.sources import lakehouse as L


def test_equal_harvests_share_a_position(spark):
    pam = spark.createDataFrame([(1, 2020, 1, 5.0), (1, 2020, 1, 5.0), (1, 2020, 2, 10.0), (1, 2020, 3, 20.0), (1, 2020, 4, None), (2, 2020, 1, 0.0)],
                                "id_cultura int, ano int, id_municipio int, qtde_produzida_ton double")
    dim = spark.createDataFrame([(1, "SP"), (2, "SP"), (3, "MG"), (4, "MG")], "id_municipio int, uf string")
    got = {(r.id_cultura, r.id_municipio): r[4:] for r in production_ranking(pam, dim).collect()}
    assert got == {(1, 1): (10.0, 2, 0.5, 0.25), (1, 2): (10.0, 2, 0.5, 0.25), (1, 3): (20.0, 1, 1.0, 0.5), (2, 1): (0.0, 1, None, None)}


def test_windows_are_runs_of_periods(spark):
    risks = {28: "20", 29: "20 ", 30: "20", 33: "20", 36: "30", 1: "30"}
    lines = spark.createDataFrame([(1, 1, None, " I ", None)] * 2, "id_municipio int, id_cultura int, tipo_solo string, grupo string, safra_ini string")
    lines = lines.withColumns({f"dec{i}": F.lit(risks.get(i)).cast("string") for i in range(1, 37)})
    got = planting_windows(lines).collect()
    assert {(r.grupo, r.safra) for r in got} == {("I", None)}
    assert sorted((r.risco, r.inicio, r.fim, r.periodos) for r in got) == [("20", 28, 30, 3), ("20", 33, 33, 1), ("30", 1, 1, 1), ("30", 36, 36, 1)]


def test_weather_between_planting_and_harvest(spark):
    day = lambda m, d: dt.date(2024, m, d)
    fields = [("f", 1, 1, 1, day(1, 31), day(2, 2)), ("f", 2, 1, 1, day(2, 2), day(1, 31)), ("f", 3, 1, 1, None, day(2, 2)),
              ("f", 4, 1, 2, day(1, 1), day(3, 1)), ("f", 5, 1, 1, dt.date(1, 1, 1), dt.date(9999, 1, 1)), ("f", 6, 1, 1, day(1, 31), day(2, 2))]
    weather = [(1, day(1, 30), 8.0, 1.0), (1, day(1, 31), 1.0, None), (1, day(2, 1), None, 20.0), (1, day(2, 2), 2.0, 30.0), (1, day(3, 3), 4.0, 40.0)]
    got = seed_field_weather(
        spark.createDataFrame(fields, "source_file string, line_no long, id_cultura int, id_municipio int, data_plantio date, data_colheita date"),
        spark.createDataFrame(weather, "id_municipio int, data date, precipitacao_total_mm double, temp_media_c double"),
    )
    none, three = (0, None, None), (3, 3.0, 25.0)
    assert {r.line_no: r[6:] for r in got.collect()} == {1: three, 2: none, 3: none, 4: none, 5: (5, 15.0, 22.75), 6: three}


def test_later_sources_only_add_municipalities(spark, sf001):
    official = spark.read.parquet(f"{sf001}/municipios_ibge.parquet").orderBy("id").limit(1)
    known = str(official.first().id)
    survey = spark.createDataFrame([(2, 1, "9000002", "Late - SP"), (1, 1, " 9000002x", "A - B - SP"), (1, 2, known, "Other - SP"), (1, 3, "9000001", "Plain"), (1, 4, " ", "No")],
                                   "response_id long, pos int, d1c string, d1n string")
    risk = spark.createDataFrame([("f", 2, "8000000", "Second", "MG"), ("f", 1, "8000000", "First", "MG"), ("f", 3, "9000001", "Other", "RJ"), ("f", 4, None, "No", "RJ")],
                                 "source_file string, line_no long, geocodigo string, municipio string, uf string")
    rows = extend_municipality_dimension(official, survey, risk)
    got = sorted(map(tuple, rows.collect()))
    assert got[0][1] == known and got[0][4] == "oficial"
    assert got[1:] == [(2, "9000001", "Plain", None, "pam"), (3, "9000002", "A - B", "SP", "pam"), (4, "8000000", "First", "MG", "zarc")]
    again = extend_municipality_dimension(official, survey, risk, existing=rows.where("codigo_ibge <> '9000001'"))
    assert {r.codigo_ibge: r.id_municipio for r in again.collect()} == {known: 1, "9000001": 5, "9000002": 3, "8000000": 4}


def test_pages_of_a_listing(spark):
    listing = spark.range(45).select(F.col("id").cast("string").alias("code"), "id")
    page = paginate(listing, ["id"], 3, 20).first()
    assert (page.total, page.total_pages, [r.id for r in page["items"]]) == (45, 3, [40, 41, 42, 43, 44])
    assert paginate(listing, ["id"], 4, 20).first()["items"] == []
    assert paginate(listing.where("id < 0"), ["id"]).first().total_pages == 0


def test_an_empty_snapshot_replaces_only_on_request(spark, scratch):
    rows, path = spark.range(3), f"{scratch}/t"
    L.write_snapshot(rows, path)
    L.write_snapshot(rows.where("id > 5"), path)
    assert L.read_table(spark, path).count() == 3
    L.write_snapshot(rows.where("id > 5").withColumn("part", F.lit(1)), path, ["part"], keep_empty=True)
    assert L.read_table(spark, path).count() == 0
