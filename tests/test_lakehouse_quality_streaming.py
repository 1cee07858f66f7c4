# All rows in these tests are made up for the test.
import gzip
import os

import pytest
from pyspark.sql import functions as F

from lavoura.operators.quality import CONTRACTS, ContractViolation, enforce, failure_report, with_failures
from lavoura.plans import ingest as I
from lavoura.plans.audit import cleaning_profile
from lavoura.operators.reshape import read_by_crop, write_by_crop
from lavoura.plans.lake import Landing
from lavoura.plans.tables import split_by_crop_job
from lavoura.session import temporary_tables
from lavoura.sources import files
from lavoura.sources import lakehouse as L
from lavoura.streaming.risk_stream import deal_by_landing, incremental_risk_ingest, incremental_risk_ingest_job, read_fact


def test_contract_failures_and_modes(spark):
    df = spark.createDataFrame([("soja", "MT", 2024, -0.5), ("milho", "PR", 0, 1.0), ("soja", "SP", 2020, None)],
                               "cultura string, uf string, ano int, valor_kg double").withColumn("extra", F.lit(1))
    df = df.withColumn("source_file", F.lit("f")).withColumn("line_no", F.monotonically_increasing_id())
    staged = with_failures(df, CONTRACTS["conab_precos"])
    report = {(r["coluna"], r["valor"]) for r in failure_report(staged, CONTRACTS["conab_precos"]).collect()}
    assert report == {("valor_kg", "-0.5"), ("ano", "0")}
    assert enforce(staged, CONTRACTS["conab_precos"], "quarantine").count() == 1
    with pytest.raises(ContractViolation):
        enforce(staged, CONTRACTS["conab_precos"], "strict")
    missing = with_failures(df.drop("valor_kg"), CONTRACTS["conab_precos"])
    rows = failure_report(missing, CONTRACTS["conab_precos"]).where("regra = 'missing_column'").collect()
    assert [(r["coluna"], r["line_no"]) for r in rows] == [("valor_kg", None)]
    empty = with_failures(df.limit(0), CONTRACTS["conab_precos"])
    assert enforce(empty, CONTRACTS["conab_precos"], "strict").count() == 0


def test_snapshot_replaces_and_keeps_on_empty(spark, scratch):
    table = f"{scratch}/fato_teste"
    a = spark.createDataFrame([(1, "a"), (2, "b")], "id int, val string")
    b = spark.createDataFrame([(3, "c")], "id int, val string")
    assert L.write_snapshot(a, table) == 1
    assert L.write_snapshot(b, table) == 2
    assert sorted(map(tuple, L.read_table(spark, table).collect())) == [(3, "c")]
    assert L.write_snapshot(b.limit(0), table) is None
    assert sorted(map(tuple, L.read_table(spark, table).collect())) == [(3, "c")]


def test_scan_lakehouse_sql_finds_tables(spark, scratch):
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, val string").write.parquet(f"{scratch}/fato_teste")
    os.makedirs(f"{scratch}/9bad")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/not-a-name")
    L.write_snapshot(spark.createDataFrame([(1,), (2,), (3,)], "x int"), f"{scratch}/dim_x")
    got = {r["tabela"]: r["linhas"] for r in L.scan_lakehouse_sql(spark, scratch).collect()}
    assert got == {"fato_teste": 2, "dim_x": 3}
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/fato_novo")
    assert "fato_novo" in {r["tabela"] for r in L.scan_lakehouse_sql(spark, scratch).collect()}


def test_scan_delimited_latin1(spark, scratch):
    # made-up establishment lines
    text = 'UF;MUNICIPIO;NOME\n MT;Sorriso  ;"A;B"\nSP;  São Paulo;\n'
    with open(f"{scratch}/a.csv", "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    rows = [tuple(r) for r in files.scan_delimited(spark, f"{scratch}/a.csv").collect()]
    assert rows == [("MT", "Sorriso  ", "A;B"), ("SP", "São Paulo", None)]


def test_scan_skip_bad_lines(spark, scratch):
    with open(f"{scratch}/b.csv", "w") as fh:
        fh.write("a;b;c\n1;2\n1;2;3\n1;2;3;4\n")
    rows, skipped = files.scan_skip_bad_lines(spark, f"{scratch}/b.csv")
    assert sorted((tuple(r) for r in rows.collect()), key=str) == [("1", "2", "3"), ("1", "2", None)]
    assert skipped.first()[0] == 1


def test_scan_null_tokens(spark, scratch):
    with open(f"{scratch}/c.csv", "w") as fh:
        fh.write('a,b,c\n"NA","x","--"\n"N/A", "-",null\n"ok","",#N/A\n')
    rows = [tuple(r) for r in files.scan_null_tokens(spark, f"{scratch}/c.csv").collect()]
    assert rows == [(None, "x", None), (None, None, None), ("ok", None, None)]


def test_scan_gzip_sniffed(spark, scratch):
    body = "k;v\n1;a\n2;b\n"
    with open(f"{scratch}/p1.csv", "wb") as fh:
        fh.write(gzip.compress(body.encode()))
    with open(f"{scratch}/p2.csv", "w") as fh:
        fh.write("k;v\n3;c\n")
    rows = sorted(tuple(r) for r in files.scan_gzip_sniffed(spark, scratch).collect())
    assert rows == [("1", "a"), ("2", "b"), ("3", "c")]


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf001, scratch):
    lake = Landing(spark, sf001)
    src = f"{scratch}/landed"
    raw = spark.read.parquet(f"{sf001}/zarc_risk.parquet")
    files_written = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    for i, name in enumerate(files_written):
        raw.where(F.col("source_file") == name).write.parquet(f"{src}/part{i}")
    os.makedirs(f"{src}/all", exist_ok=True)
    for i, _ in enumerate(files_written):
        for f in os.listdir(f"{src}/part{i}"):
            if f.endswith(".parquet"):
                os.link(f"{src}/part{i}/{f}", f"{src}/all/{i}-{f}")
    # a copy of some lines landing again in a later file
    raw.limit(50).write.parquet(f"{src}/copies")
    for f in os.listdir(f"{src}/copies"):
        if f.endswith(".parquet"):
            os.link(f"{src}/copies/{f}", f"{src}/all/zz-{f}")
    table, ckpt = f"{scratch}/fato", f"{scratch}/ckpt"
    incremental_risk_ingest(spark, f"{src}/all", table, ckpt, lake.dim_cultura, lake.dim_municipio)
    streamed = read_fact(spark, table)
    batch = I.ingest_climate_risk(lake)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    before = streamed.count()
    incremental_risk_ingest(spark, f"{src}/all", table, ckpt, lake.dim_cultura, lake.dim_municipio)
    assert read_fact(spark, table).count() == before


def test_dealt_lines_stream_in_order_of_landing(spark, sf001, scratch):
    lake, name = Landing(spark, sf001), "spark.sql.streaming.stateStore.providerClass"
    lines, before = spark.read.parquet(f"{sf001}/zarc_risk.parquet"), spark.conf.get(name)
    assert deal_by_landing(lines, f"{scratch}/landed", lines.count() // 3) >= 3
    totals = incremental_risk_ingest(spark, f"{scratch}/landed", f"{scratch}/fato", f"{scratch}/ckpt", lake.dim_cultura, lake.dim_municipio)
    assert totals.count() >= 3 and spark.conf.get(name) == before
    batch, streamed = I.ingest_climate_risk(lake), read_fact(spark, f"{scratch}/fato")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    files = sorted((os.path.getmtime(f), f) for f in (f"{scratch}/landed/{n}" for n in os.listdir(f"{scratch}/landed")) if f.endswith(".parquet"))
    ends = [spark.read.parquet(f).agg(F.min("landed_at"), F.max("landed_at")).first() for _, f in files]
    assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))


def test_an_empty_risk_table(spark, sf001, scratch):
    for table in ("zarc_risk", "municipios_ibge"):
        rows = spark.read.parquet(f"{sf001}/{table}.parquet")
        (rows.limit(0) if table == "zarc_risk" else rows).write.parquet(f"{scratch}/{table}.parquet")
    assert incremental_risk_ingest_job(spark, scratch).count() == 0
    assert split_by_crop_job(spark, scratch).count() == 0


def test_one_folder_for_each_crop_with_all_columns(spark, scratch):
    # made-up lines
    rows = [("f", 1, "Soja", "x"), ("f", 2, "Milho e SOJÁ", "y"), ("f", 3, None, "z"), ("f", 4, "Pera", "z"), ("f", 5, "Cana-de-Açúcar", None)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, nome_cultura string, dec1 string")
    write_by_crop(lines, ("soja", "milho", "trigo", "cana-de-acucar"), f"{scratch}/crops")
    assert sorted(n for n in os.listdir(f"{scratch}/crops") if "=" in n) == ["crop=cana-de-acucar", "crop=milho", "crop=soja"]
    got = sorted((r.crop, *r[:4]) for r in read_by_crop(lines, f"{scratch}/crops").collect())
    assert got == [("cana-de-acucar", *rows[4]), ("milho", *rows[1]), ("soja", *rows[0]), ("soja", *rows[1])]


def test_run_summary_statuses(spark):
    from lavoura.plans.refresh import OUTCOME_SCHEMA, run_summary

    # made-up run outcomes
    rows = [
        ("r1", "a", "t_a", True, 5, None, None), ("r1", "b", "t_b", True, 0, None, None),
        ("r2", "a", "t_a", True, 5, None, None), ("r2", "b", "t_b", False, None, "boom", None),
        ("r3", "a", "t_a", False, None, "x", None), ("r3", "b", "t_b", False, None, "y", None),
    ]
    out = {r["run_id"]: r for r in run_summary(spark.createDataFrame(rows, OUTCOME_SCHEMA)).collect()}
    assert (out["r1"]["status"], out["r1"]["avisos"], out["r1"]["erros"]) == ("SUCCESS", ["b"], 0)
    assert (out["r2"]["status"], out["r2"]["sucesso"], out["r2"]["falha"]) == ("PARTIAL_FAILURE", ["a"], ["b"])
    assert (out["r3"]["status"], out["r3"]["erros"]) == ("FAILURE", 2)


def test_refresh_is_idempotent(spark, sf001, scratch):
    from lavoura.plans.refresh import full_lakehouse_refresh, manifest_passes, lakehouse_manifest

    lake_root = f"{scratch}/lake"
    first = {r["tabela"]: r["linhas"] or 0 for r in full_lakehouse_refresh(spark, sf001, lake_root, run_id="a").collect()}
    dims = {t: sorted(map(tuple, L.read_table(spark, f"{lake_root}/{t}").collect()))
            for t in ("dim_cultura", "dim_municipio", "dim_mantenedor")}
    second = {r["tabela"]: r["linhas"] or 0 for r in full_lakehouse_refresh(spark, sf001, lake_root, run_id="b").collect()}
    assert first == second and len(first) == 15
    for t, rows in dims.items():
        assert sorted(map(tuple, L.read_table(spark, f"{lake_root}/{t}").collect())) == rows
    manifest = {r["tabela"]: r for r in lakehouse_manifest(spark, lake_root).collect()}
    # the smallest table set leaves some facts without rows, and an empty input writes no table
    assert all(r["status"] == ("ok" if r["linhas"] else "missing") for r in manifest.values()), manifest
    assert manifest_passes(lakehouse_manifest(spark, lake_root)) == all(r["linhas"] for r in manifest.values())
    lake = Landing(spark, sf001)
    assert first["fato_risco_zarc"] == I.ingest_climate_risk(lake).count()
    profile = lambda rows: sorted(tuple(r[c] for c in ("fonte", "linhas", "linhas_distintas", "quarentena", "sem_id", "culturas")) for r in rows)
    written = spark.read.schema("fonte string, linhas long, linhas_distintas long, quarentena long, sem_id long, culturas long").json(f"{lake_root}/_runs/profile/run_id=a")
    assert profile(written.collect()) == profile(cleaning_profile(lake, I.line_stages(lake)).collect())
    failed = {r[0]: r[3] for r in profile(written.collect())}
    for source, n in failed.items():
        assert spark.read.parquet(f"{lake_root}/_quarantine/run_id=a/{source}").count() == n


def test_tables_of_a_run_are_removed_with_it(spark):
    with temporary_tables(spark) as store:
        kept = store(spark.range(3))
        folder = kept.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
        assert kept.count() == 3 and os.path.isdir(folder)
    assert not os.path.exists(folder)


def test_approximate_count_within_bound(spark, sf01):
    from lavoura.plans import aggregates as A

    lake = Landing.of(spark, sf01)
    cultivars = I.ingest_cultivars(lake)
    exact = {r[0]: r[1] for r in A.active_cultivars(cultivars).collect()}
    approx = {r[0]: r[1] for r in A.approx_active_cultivars(cultivars).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] + 2 for k in exact)
