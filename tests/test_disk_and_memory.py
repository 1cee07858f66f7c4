"""Lines, stored tables and folders take no more disk and memory than they need."""

import contextlib
import io
import time
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lavoura.operators.reshape import write_by_crop
from lavoura.plans import ingest as I
from lavoura.plans.lake import Landing
from lavoura.session import materialize
from lavoura.sources import lakehouse as L
from lavoura.sources.landed import distinct_lines


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def shuffle_files(spark) -> int:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return sum(files.apply(i).getName().startswith("shuffle_") for i in range(files.size()))


@F.udf(StringType())
def open_folders(_):
    return TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters")


def test_lines_are_compared_with_their_periods_in_one_text(spark):
    # Control characters in period texts are made up for the test.
    rows = [
        ("a", 1, "20", None, ""), ("a", 1, "20", None, ""), ("a", 2, None, None, None), ("a", 3, "\x1e", "x\x1fy", None),
        ("a", 3, "\x1e", "x\x1fy", None), ("a", 4, "", "20", None), ("a", 4, "20", "", None), (None, None, "1", "2", "3"),
    ]
    lines = distinct_lines(spark.createDataFrame(rows, "source_file string, line_no long, dec1 string, dec2 string, dec3 string"))
    assert lines.columns == ["source_file", "line_no", "dec1", "dec2", "dec3"]
    assert sorted(map(tuple, lines.collect()), key=repr) == sorted(set(rows), key=repr)
    assert "dec2" not in next(x for x in plan(lines).splitlines() if "hashpartitioning" in x)


def test_large_tables_are_dealt_out_before_their_lines_are_compared(spark):
    line = F.col("id") % 1_100_000
    landed = spark.range(1_200_000).select((line % 3).cast("string").alias("source_file"), line.alias("line_no"))
    lines = distinct_lines(landed)
    before_shuffle = plan(lines).split("Exchange hashpartitioning")[1]
    assert "Aggregate" not in before_shuffle
    assert lines.count() == 1_100_000


def test_many_weather_bodies_are_dealt_out_before_their_days_are_sorted(spark, scratch):
    # Weather made up for the test: every municipality is fetched 300 times, and the newest response has the most rain.
    body = F.format_string('{"daily": {"time": ["2024-01-01", "2024-01-02"], "precipitation_sum": [%d.0, null]}}', "id")
    code = F.when(F.col("id") % 4 == 0, "1100015").when(F.col("id") % 4 == 1, "1100023").when(F.col("id") % 4 == 2, "1100031").otherwise("1100049")
    fetched = F.timestamp_seconds(F.col("id") + 1_700_000_000)
    responses = spark.range(0, 1200, 1, 1).select(F.col("id").alias("response_id"), code.alias("codigo_ibge"), fetched.alias("fetched_at"), body.alias("body"))
    responses.write.parquet(f"{scratch}/open_meteo_responses.parquet")
    towns = spark.createDataFrame([(1, "1100015"), (2, "1100023"), (3, "1100031"), (4, "1100049")], "id_municipio int, codigo_ibge string")
    weather = I.ingest_weather(Landing(spark, scratch, dim_municipio=towns))
    scan_to_aggregate = plan(weather).split("SortAggregate")[-1]
    assert "hashpartitioning(response_id" in scan_to_aggregate
    rain = {(r.id_municipio, r.data.day): r.precipitacao_total_mm for r in weather.collect()}
    assert rain == {(i, 1): 1195.0 + i for i in range(1, 5)} | {(i, 2): None for i in range(1, 5)}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    stored = materialize(spark.range(1000).groupBy(F.col("id") % 7).count())
    until = time.time() + 10
    while shuffle_files(spark) > before and time.time() < until:
        time.sleep(0.2)
    assert shuffle_files(spark) <= before
    assert stored.count() == 7


def test_folders_are_written_without_sorting_all_rows(spark, scratch):
    rows = spark.range(20).select((F.col("id") % 3).alias("part"), open_folders("id").alias("open"))
    L.write_snapshot(rows, f"{scratch}/facts", ["part"])
    assert {r.open for r in L.read_table(spark, f"{scratch}/facts").collect()} == {"100"}
    lines = spark.createDataFrame([("soja",), ("Milho",)], "nome_cultura string")
    write_by_crop(lines.withColumn("open", open_folders("nome_cultura")), ("soja", "milho"), f"{scratch}/crops")
    assert {(r.crop, r.open) for r in spark.read.parquet(f"{scratch}/crops").collect()} == {("soja", "100"), ("milho", "100")}
