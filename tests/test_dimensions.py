# All rows in these tests are made up for the test.
from pyspark.sql import functions as F

from lavoura.operators.dimensions import build_municipality_dimension, upsert_dim_crop, upsert_dim_maintainer
from lavoura.operators.numbering import first_per_key, number_rows


def test_crop_upsert_keeps_ids(spark):
    first = upsert_dim_crop(spark, ["Soja", "Milho", "Trigo"])
    second = upsert_dim_crop(spark, ["SOJA", "Arroz", "arroz"], existing=first)
    assert sorted(map(tuple, second.collect())) == [(1, "soja"), (2, "milho"), (3, "trigo"), (4, "arroz")]
    again = upsert_dim_crop(spark, ["soja", "arroz"], existing=second)
    assert again.count() == 4


def test_municipality_dimension_ids_and_rerun(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/municipios_ibge.parquet")
    dim = build_municipality_dimension(raw).checkpoint()
    rows = dim.orderBy("id_municipio").collect()
    assert [r["id_municipio"] for r in rows] == list(range(1, len(rows) + 1))
    assert [int(r["codigo_ibge"]) for r in rows] == sorted(int(r["codigo_ibge"]) for r in rows)
    partial = dim.where(F.col("id_municipio") % 3 == 0)
    rebuilt = build_municipality_dimension(raw, existing=partial)
    kept = {r["codigo_ibge"]: r["id_municipio"] for r in partial.collect()}
    rebuilt_ids = {r["codigo_ibge"]: r["id_municipio"] for r in rebuilt.collect()}
    assert all(rebuilt_ids[c] == i for c, i in kept.items())
    assert sorted(rebuilt_ids.values()) == sorted(set(rebuilt_ids.values()))
    assert rebuilt.count() == raw.count()


def test_municipality_state_fallback(spark):
    schema = (
        "id long, nome string, microrregiao struct<mesorregiao:struct<uf:struct<sigla:string>>>, "
        "regiao_imediata struct<regiao_intermediaria:struct<uf:struct<sigla:string>>>"
    )
    # made-up municipality records
    rows = [
        (1100001, "A", {"mesorregiao": {"uf": {"sigla": "ro"}}}, None),
        (1100002, "B", None, {"regiao_intermediaria": {"uf": {"sigla": "AC"}}}),
        (1100003, "C", {"mesorregiao": {"uf": {"sigla": ""}}}, {"regiao_intermediaria": {"uf": {"sigla": "am"}}}),
        (1100004, "D", None, None),
    ]
    dim = build_municipality_dimension(spark.createDataFrame(rows, schema))
    assert {r["nome"]: r["uf"] for r in dim.collect()} == {"A": "RO", "B": "AC", "C": "AM", "D": "XX"}


def test_maintainers_in_file_order(spark):
    # made-up registration lines
    lines = spark.createDataFrame(
        [("Empresa B ", "f1", 2), ("Empresa A", "f1", 1), ("Empresa B", "f2", 1), (None, "f1", 3), ("  ", "f1", 4),
         ("EMBRAPA Soja", "f1", 5)],
        "mantenedor string, source_file string, line_no long",
    )
    dim = upsert_dim_maintainer(lines)
    assert sorted(map(tuple, dim.collect())) == [
        (1, "Empresa A", "Privado"), (2, "Empresa B", "Privado"), (3, "EMBRAPA Soja", "Público")
    ]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = number_rows(df.repartition(7), ["k"], "n").collect()
    assert sorted((r["n"], r["k"]) for r in out) == [(i + 1, i) for i in range(5000)]


def test_first_per_key_picks_file_order(spark):
    df = spark.createDataFrame(
        [("x", "f1", 3, "c"), ("x", "f1", 1, "a"), ("x", "f2", 0, "b"), (None, "f1", 9, "n1"), (None, "f1", 8, "n2")],
        "k string, source_file string, line_no long, v string",
    )
    got = {r["k"]: r["v"] for r in first_per_key(df, ["k"], ["source_file", "line_no"]).collect()}
    assert got == {"x": "a", None: "n2"}


def test_number_rows_spreads_identical_rows(spark):
    df = spark.range(0, 4000).select(F.lit("same").alias("k"))
    out = number_rows(df, ["k"], "n")
    assert sorted(r["n"] for r in out.collect()) == list(range(1, 4001))


def test_weather_plan_takes_the_first_coordinates_of_each_code(spark):
    from lavoura.plans.tables import plan_weather_windows

    dim = spark.createDataFrame([(1, "1100015", "A", "RO"), (2, "1100023", "B", "RO"), (3, "1100031", "C", "RO")], "id_municipio int, codigo_ibge string, nome string, uf string")
    lines = [("1100015", "-9.5", "-60.5", "f", 2), (" 1100015 ", "-9.0", "-60.0", "f", 1), ("1100023", "-", "-62.0", "f", 3)]
    coords = spark.createDataFrame(lines, "codigo_ibge string, latitude string, longitude string, source_file string, line_no long")
    got = sorted((r.id_municipio, r.latitude, r.longitude, str(r.data_fim)) for r in plan_weather_windows(dim, coords, "2024-05-10").collect())
    assert got == [(1, -9.0, -60.0, "2024-05-08"), (2, None, -62.0, "2024-05-08")]
