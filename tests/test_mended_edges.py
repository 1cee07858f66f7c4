"""Edge cases: lines that land between jobs, tiny and huge amounts, long quoted fields. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from lavoura.plans import aggregates as A
from lavoura.plans.ingest import ingest_pesticides_job
from lavoura.sources.files import scan_skip_bad_lines


def test_a_line_landed_between_two_jobs_is_loaded(spark, sf001, scratch):
    for name in ("municipios_ibge", "agrofit_produtos"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = ingest_pesticides_job(spark, scratch).count()
    line = spark.read.parquet(f"{sf001}/agrofit_produtos.parquet").where("nr_registro IS NOT NULL").limit(1)
    line.withColumns({"cultura": F.lit("  soja de teste  "), "source_file": F.lit("later"), "line_no": F.lit(1).cast("long")}).write.mode("append").parquet(f"{scratch}/agrofit_produtos.parquet")
    assert ingest_pesticides_job(spark, scratch).count() == before + 1


def test_rain_sums_keep_tiny_and_huge_amounts(spark):
    rows = [(1, dt.date(2024, 1, d), v) for d, v in ((1, 4e-10), (2, 4e-10))] + [(2, dt.date(2024, 1, 1), 1e30)]
    got = {r.id_municipio: r[3] for r in A.monthly_rain(spark.createDataFrame(rows, "id_municipio int, data date, precipitacao_total_mm double")).collect()}
    assert got == {1: 8e-10, 2: 1e30}


def test_long_quoted_fields_and_leading_spaces_survive(spark, scratch):
    long = "x;y " * 5000
    with open(os.path.join(scratch, "a.csv"), "w", encoding="latin-1") as f:
        f.write(f'a|b|c\n  1|"{long}|""q"""|3\n4|5\n1|2|3|4\n"{long}"|2|3|4\n')
    rows, skipped = scan_skip_bad_lines(spark, scratch, sep="|")
    assert sorted(map(tuple, rows.collect())) == [("  1", f'{long}|"q"', "3"), ("4", "5", None)]
    assert skipped.first()[0] == 2
