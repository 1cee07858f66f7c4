"""Data-quality audit jobs: contract failures, cleaning profile, landing freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.quality import FAILURES
from . import ingest as I
from .lake import Landing
from .. import sql_fragments as Q

# Sources whose cleaned lines are checked against a contract in the failure report.
VALIDATED = ("conab_levantamento", "conab_precos", "sigef_producao", "sigef_reserva", "ndvi_safra",
             "agrofit_produtos", "rnc_cultivares")


def validate_contract(stages: list[I.Staged]) -> DataFrame:
    """Every failing (contract, line, column, rule) of the given staged sources, with the value as text."""
    out = None
    for st in stages:
        part = st.failures()
        out = part if out is None else out.unionByName(part)
    return out


def validate_contract_job(spark: SparkSession, root: str) -> DataFrame:
    """Contract failures of the cleaned lines of every validated landed source."""
    lake = Landing.of(spark, root)
    return validate_contract(I.line_stages(lake, VALIDATED))


def cleaning_profile(lake: Landing, stages: list[I.Staged]) -> DataFrame:
    """Rows through each cleaning stage, one row per landed source.

    ``linhas`` all landed rows, ``linhas_distintas`` distinct lines,
    ``quarentena`` lines failing the contract, ``sem_id`` passing lines
    dropped for lack of a required id, ``culturas`` distinct crops kept
    (null for sources without crops).  Each source is one aggregate over
    its staged lines; the landed row count is a separate count of the scan.
    """
    out = None
    for st in stages:
        landed = lake.raw(st.source).count()
        failed = F.size(F.col(FAILURES)) > 0
        resolved = F.lit(True)
        for c in st.required_ids:
            resolved = resolved & F.col(c).isNotNull()
        crop = F.col("id_cultura") if st.has_crop else F.lit(None).cast("int")
        counts = st.rows.agg(
            F.count(F.lit(1)).alias("linhas_distintas"),
            F.count_if(failed).alias("quarentena"),
            F.count_if(~failed & ~resolved).alias("sem_id"),
            F.count_distinct(F.when(~failed & resolved, crop)).alias("culturas"),
        )
        row = counts.select(
            F.lit(st.source).alias("fonte"),
            F.lit(landed).cast("long").alias("linhas"),
            "linhas_distintas",
            "quarentena",
            "sem_id",
            (F.col("culturas") if st.has_crop else F.lit(None)).cast("long").alias("culturas"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def cleaning_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning profile of every landed line source."""
    lake = Landing.of(spark, root)
    return cleaning_profile(lake, I.line_stages(lake))


# Age limits in days: weekly price datasets, seed sources, everything else.
WEEKLY_LIMIT_DAYS = 7
SEED_LIMIT_DAYS = 15
DEFAULT_LIMIT_DAYS = 30
SEED_SOURCES = ("sigef_producao", "sigef_reserva")
WEEKLY_PRICE_DATASETS = ("precos_uf_semanal", "precos_mun_semanal")

FRESHNESS_SOURCES = ("zarc_risk", "conab_levantamento", "conab_precos", "rnc_cultivares", "agrofit_produtos",
                     "sipeagro_estabelecimentos", "sigef_producao", "sigef_reserva", "ndvi_safra",
                     "sidra_responses", "open_meteo_responses")


def landing_freshness(lake: Landing, as_of: dt.datetime) -> DataFrame:
    """Newest landing per source at ``as_of``, its age limit and whether it is stale.

    Price quotes are split by dataset, each named by its dataset.  A source is stale when it has no
    landing at or before ``as_of`` or when the newest one is strictly more
    than its limit in days older than ``as_of``.
    """
    at = F.lit(as_of).cast("timestamp_ntz")
    out = None
    for name in FRESHNESS_SOURCES:
        df = lake.raw(name)
        stamp = "fetched_at" if "fetched_at" in df.columns else "landed_at"
        if name == "conab_precos":
            part = df.groupBy(F.col("dataset").alias("fonte")).agg(
                F.max(F.when(F.col(stamp) <= at, F.col(stamp))).alias("ultimo")
            )
            limit = F.when(F.col("fonte").endswith("semanal"), F.lit(WEEKLY_LIMIT_DAYS)).otherwise(
                F.lit(DEFAULT_LIMIT_DAYS)
            )
        else:
            part = df.agg(F.max(F.when(F.col(stamp) <= at, F.col(stamp))).alias("ultimo")).select(
                F.lit(name).alias("fonte"), "ultimo"
            )
            limit = F.lit(SEED_LIMIT_DAYS if name in SEED_SOURCES else DEFAULT_LIMIT_DAYS)
        part = part.select("fonte", F.col("ultimo").cast("timestamp_ntz").alias("ultimo"), limit.alias("limite_dias"))
        out = part if out is None else out.unionByName(part)
    stale = F.col("ultimo").isNull() | (at - F.col("ultimo") > F.make_dt_interval(F.col("limite_dias")))
    return out.select("fonte", "ultimo", F.col("limite_dias").cast("int").alias("limite_dias"), stale.alias("velho"))


def latest_landing(lake: Landing) -> dt.datetime:
    """The newest landing or fetch time over every landed source (one aggregate over all of them)."""
    stamps = None
    for name in FRESHNESS_SOURCES:
        df = lake.raw(name)
        stamp = "fetched_at" if "fetched_at" in df.columns else "landed_at"
        part = df.select(F.col(stamp).cast("timestamp_ntz").alias("ts"))
        stamps = part if stamps is None else stamps.unionByName(part)
    return stamps.agg(F.max("ts")).first()[0]


def landing_freshness_job(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness of every landed source; ``as_of`` defaults to the newest landing in the root."""
    lake = Landing.of(spark, root)
    return landing_freshness(lake, as_of if as_of is not None else latest_landing(lake))


# ------------------------------------------------------- reference SQL (DuckDB)

CONTRACT_FAILURES_SQL = Q.CONTRACT_FAILURES

LANDING_FRESHNESS_SQL = """
WITH s AS (
  SELECT 'zarc_risk' AS fonte, landed_at AS ts FROM zarc_risk
  UNION ALL SELECT 'conab_levantamento', landed_at FROM conab_levantamento
  UNION ALL SELECT dataset, landed_at FROM conab_precos
  UNION ALL SELECT 'rnc_cultivares', landed_at FROM rnc_cultivares
  UNION ALL SELECT 'agrofit_produtos', landed_at FROM agrofit_produtos
  UNION ALL SELECT 'sipeagro_estabelecimentos', landed_at FROM sipeagro_estabelecimentos
  UNION ALL SELECT 'sigef_producao', landed_at FROM sigef_producao
  UNION ALL SELECT 'sigef_reserva', landed_at FROM sigef_reserva
  UNION ALL SELECT 'ndvi_safra', landed_at FROM ndvi_safra
  UNION ALL SELECT 'sidra_responses', fetched_at FROM sidra_responses
  UNION ALL SELECT 'open_meteo_responses', fetched_at FROM open_meteo_responses),
a AS (SELECT max(ts) AS as_of FROM s),
u AS (SELECT fonte, max(ts) FILTER (WHERE ts <= a.as_of) AS ultimo, any_value(a.as_of) AS as_of FROM s, a GROUP BY fonte),
l AS (SELECT *, CAST(CASE WHEN fonte LIKE '%semanal' THEN 7 WHEN fonte IN ('sigef_producao', 'sigef_reserva') THEN 15
                          ELSE 30 END AS INTEGER) AS limite_dias FROM u)
SELECT fonte, ultimo, limite_dias,
       ultimo IS NULL OR epoch_us(as_of) - epoch_us(ultimo) > limite_dias * 86400000000 AS velho
FROM l
"""

CLEANING_PROFILE_SQL = Q.CLEANING_PROFILE
