"""The full lakehouse refresh, its manifest and its run summary.

The refresh upserts the dimensions first (reading the current ones back so
ids never change), then runs every ingestion job and writes each fact as a
new snapshot.  A failing source is recorded and does not stop the others.
Each source of lines is cleaned and checked once and stored for the run:
its facts, the lines that fail their contract (below ``_quarantine``) and
its cleaning profile (below ``_runs/profile``) all come from there.
Each run appends its per-source outcomes to a run table; the run summary
and the manifest are computed from the written lakehouse and saved next to
it as JSON (and CSV for the summary).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import build_municipality_dimension, upsert_dim_crop, upsert_dim_maintainer
from ..session import shared_dir, temporary_tables
from ..sources import lakehouse as L
from . import ingest as I
from .audit import cleaning_profile
from .lake import Landing
from .listings import list_crops

DIMENSIONS = ("dim_cultura", "dim_municipio", "dim_mantenedor")

# Fact tables, the job that loads each, the landed source it reads and its partition columns.
FACTS = (
    ("fato_producao_pam", I.ingest_municipal_production, "sidra_responses", None),
    ("fato_risco_zarc", I.ingest_climate_risk, "zarc_risk", ["id_cultura"]),
    ("fato_producao_conab", I.ingest_crop_estimates, "conab_levantamento", None),
    ("fato_precos_conab_mensal", I.ingest_monthly_prices, "conab_precos_mensal", None),
    ("fato_precos_conab_semanal", I.ingest_weekly_prices, "conab_precos_semanal", None),
    ("fato_registro_cultivares", I.ingest_cultivars, "rnc_cultivares", None),
    ("fato_agrofit", I.ingest_pesticides, "agrofit_produtos", None),
    ("fato_fertilizantes_estabelecimentos", I.ingest_fertilizer_sites, "sipeagro_estabelecimentos", None),
    ("fato_sigef_producao", I.ingest_seed_fields, "sigef_producao", None),
    ("fato_sigef_reserva_semente", I.ingest_saved_seed, "sigef_reserva", None),
    ("fato_meteorologia", I.ingest_weather, "open_meteo_responses", ["ano"]),
    ("fato_ndvi_satelite", I.ingest_ndvi, "ndvi_safra", None),
)

# Landed tables of sources that are named otherwise in the run table.
LANDED_AS = {"conab_precos_mensal": "conab_precos", "conab_precos_semanal": "conab_precos"}

OUTCOME_SCHEMA = "run_id string, fonte string, tabela string, ok boolean, linhas bigint, erro string, at timestamp_ntz"


def _count_current(spark: SparkSession, path: str) -> int:
    df = L.read_table(spark, path)
    return 0 if df is None else df.count()


def refresh_dimensions(spark: SparkSession, landing_root: str, lake_root: str) -> Landing:
    """Add new crops and municipalities to the stored dimensions; the landing, reading its ids from them."""
    L.write_snapshot(upsert_dim_crop(spark, existing=L.read_table(spark, f"{lake_root}/dim_cultura")), f"{lake_root}/dim_cultura")
    municipios = spark.read.parquet(f"{landing_root.rstrip('/')}/municipios_ibge.parquet")
    dim_mun = build_municipality_dimension(municipios, existing=L.read_table(spark, f"{lake_root}/dim_municipio"))
    L.write_snapshot(dim_mun, f"{lake_root}/dim_municipio")
    return Landing(
        spark,
        landing_root,
        dim_cultura=L.read_table(spark, f"{lake_root}/dim_cultura"),
        dim_municipio=L.read_table(spark, f"{lake_root}/dim_municipio"),
    )


def _stage(lake: Landing, source: str, lake_root: str, store: Callable[[DataFrame], DataFrame]) -> I.Staged:
    """Cleaned and checked lines of a source, stored once for its facts, its quarantine and its profile."""
    if source == "rnc_cultivares":
        existing = L.read_table(lake.spark, f"{lake_root}/dim_mantenedor")
        L.write_snapshot(upsert_dim_maintainer(lake.lines(source, ["mantenedor"]), existing=existing), f"{lake_root}/dim_mantenedor")
        staged = I.stage_cultivars(lake, L.read_table(lake.spark, f"{lake_root}/dim_mantenedor"))
    else:
        staged = I.STAGES[source](lake)
    return replace(staged, rows=store(staged.rows))


def full_lakehouse_refresh(spark: SparkSession, landing_root: str, lake_root: str,
                           run_id: str | None = None) -> DataFrame:
    """Run the whole ingestion into ``lake_root``; return (``tabela``, ``linhas``) per written table."""
    run_id = run_id or dt.datetime.now(dt.UTC).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    lake = refresh_dimensions(spark, landing_root, lake_root)

    outcomes, stages = [], {}
    now = lambda: dt.datetime.now(dt.UTC).replace(tzinfo=None)
    with temporary_tables(spark) as store:
        for table, job, source, parts in FACTS:
            started, landed = now(), LANDED_AS.get(source, source)
            try:
                if landed in I.STAGES:
                    stages[landed] = stages.get(landed) or _stage(lake, landed, lake_root, store)
                    fact = job(lake, staged=stages[landed])
                else:
                    fact = job(lake)
                if table == "fato_meteorologia":
                    fact = fact.withColumn("ano", F.year("data"))
                written = L.write_snapshot(fact, f"{lake_root}/{table}", parts)
                rows = 0 if written is None else _count_current(spark, f"{lake_root}/{table}")
                outcomes.append((run_id, source, table, True, rows, None, started))
            except Exception as exc:
                outcomes.append((run_id, source, table, False, None, f"{type(exc).__name__}: {exc}", started))

        for source, staged in stages.items():
            try:
                I.quarantine_of(staged).write.mode("errorifexists").parquet(f"{lake_root}/_quarantine/run_id={run_id}/{source}")
                cleaning_profile(lake, [staged]).write.mode("append").json(f"{lake_root}/_runs/profile/run_id={run_id}")
            except Exception as exc:
                outcomes.append((run_id, source, f"_quarantine/{source}", False, None, f"{type(exc).__name__}: {exc}", now()))

    runs = spark.createDataFrame(outcomes, OUTCOME_SCHEMA)
    runs.write.mode("append").json(f"{lake_root}/_runs/outcomes")
    summary = run_summary(spark.read.schema(OUTCOME_SCHEMA).json(f"{lake_root}/_runs/outcomes")).where(
        F.col("run_id") == run_id
    )
    summary.write.mode("errorifexists").json(f"{lake_root}/_runs/summary/run_id={run_id}/json")
    summary.select(
        "run_id", "status", F.array_join("sucesso", "|").alias("sucesso"), F.array_join("falha", "|").alias("falha"),
        "erros", F.array_join("avisos", "|").alias("avisos"),
    ).write.mode("errorifexists").option("header", True).csv(f"{lake_root}/_runs/summary/run_id={run_id}/csv")
    manifest = lakehouse_manifest(spark, lake_root)
    manifest.write.mode("errorifexists").json(f"{lake_root}/_runs/manifest/run_id={run_id}")
    return manifest.select("tabela", F.when(F.col("status") == "missing", 0).otherwise(F.col("linhas")).cast("long").alias("linhas"))


def run_summary(outcomes: DataFrame) -> DataFrame:
    """One row per run: status, sources succeeded and failed, error count and zero-row warnings.

    ``SUCCESS`` when no source failed, ``PARTIAL_FAILURE`` when some failed
    and some succeeded, else ``FAILURE``.  Lists are sorted.
    """
    per_run = outcomes.groupBy("run_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("ok"), F.col("fonte")))).alias("sucesso"),
        F.sort_array(F.collect_set(F.when(~F.col("ok"), F.col("fonte")))).alias("falha"),
        F.count_if(~F.col("ok")).alias("erros"),
        F.sort_array(F.collect_set(F.when(F.col("ok") & (F.col("linhas") == 0), F.col("fonte")))).alias("avisos"),
    )
    status = (
        F.when(F.size("falha") == 0, F.lit("SUCCESS"))
        .when(F.size("sucesso") > 0, F.lit("PARTIAL_FAILURE"))
        .otherwise(F.lit("FAILURE"))
    )
    return per_run.select("run_id", status.alias("status"), "sucesso", "falha", F.col("erros").cast("long"), "avisos")


MANIFEST_SCHEMA = "tabela string, tipo string, linhas bigint, arquivos bigint, bytes bigint, status string"


def lakehouse_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Kind, rows, data files, bytes and status of every expected table.

    Status is ``ok`` (rows), ``empty`` (no rows), ``missing`` (no data) or
    ``error`` (unreadable).  File counts and sizes come from a
    ``binaryFile`` listing that never reads file contents.
    """
    expected = [(t, "dimensao") for t in DIMENSIONS] + [(t, "fato") for t, *_ in FACTS]
    rows = []
    for table, kind in expected:
        path = L.current_path(spark, f"{lake_root}/{table}")
        if path is None:
            rows.append((table, kind, None, None, None, "missing"))
            continue
        try:
            n = spark.read.parquet(path).count()
            files = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.parquet")
                .load(path)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"))
                .first()
            )
            rows.append((table, kind, n, files["n"], files["b"] or 0, "ok" if n > 0 else "empty"))
        except Exception:
            rows.append((table, kind, None, None, None, "error"))
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def manifest_passes(manifest: DataFrame) -> bool:
    """Whether every expected table is ``ok``."""
    return manifest.where(F.col("status") != "ok").isEmpty()


def assert_manifest(manifest: DataFrame) -> None:
    """Raise when any expected table is not ``ok``."""
    bad = manifest.where(F.col("status") != "ok").select("tabela", "status").collect()
    if bad:
        raise RuntimeError("lakehouse tables not ok: " + ", ".join(f"{r['tabela']}={r['status']}" for r in bad))


# ------------------------------------------------------------------ jobs

def stored_crops(spark: SparkSession, landing_root: str) -> DataFrame:
    """Crop dimension of a new lakehouse after two loads; the second finds every crop there and adds none."""
    lake_root = f"{shared_dir(spark).rstrip('/')}/lavoura-lake-{uuid.uuid4().hex}"
    refresh_dimensions(spark, landing_root, lake_root)
    return refresh_dimensions(spark, landing_root, lake_root).dim_cultura.select("id_cultura", "nome_padronizado")


def list_stored_crops(spark: SparkSession, landing_root: str, cultura: str | None = None) -> DataFrame:
    """Crops of the stored dimension, all or the one named."""
    return list_crops(stored_crops(spark, landing_root), cultura)


def lakehouse_for(spark: SparkSession, landing_root: str) -> str:
    """A lakehouse refreshed from ``landing_root`` in a new folder of the shared checkpoint folder."""
    lake_root = f"{shared_dir(spark).rstrip('/')}/lavoura-lake-{uuid.uuid4().hex}"
    full_lakehouse_refresh(spark, landing_root, lake_root)
    return lake_root


def full_lakehouse_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a new lakehouse from the landed tables; rows per written table."""
    lake_root = f"{shared_dir(spark).rstrip('/')}/lavoura-lake-{uuid.uuid4().hex}"
    return full_lakehouse_refresh(spark, root, lake_root)


def lakehouse_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of a lakehouse refreshed from the landed tables; fails when a table is not ``ok``."""
    manifest = lakehouse_manifest(spark, lakehouse_for(spark, root))
    assert_manifest(manifest)
    return manifest


def run_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Summary of the refresh run of a lakehouse built from the landed tables."""
    lake_root = lakehouse_for(spark, root)
    return run_summary(spark.read.schema(OUTCOME_SCHEMA).json(f"{lake_root}/_runs/outcomes"))


def scan_lakehouse_sql_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables of a lakehouse refreshed from the landed tables, each with its row count by SQL."""
    return L.scan_lakehouse_sql(spark, lakehouse_for(spark, root))


def write_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the vegetation-index fact as a snapshot table and read it back."""
    table = f"{shared_dir(spark).rstrip('/')}/lavoura-snapshot-{uuid.uuid4().hex}/fato_ndvi_satelite"
    L.write_snapshot(I.ingest_ndvi(Landing.of(spark, root)), table)
    return L.read_table(spark, table)
