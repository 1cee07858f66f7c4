"""Incremental climate-risk ingestion as a Structured Streaming job.

Landed risk files are read as a file stream (oldest first, one or more
files per micro-batch) with ``trigger(availableNow=True)``, so a run
processes everything landed so far in bounded batches and stops.  Copies of
a line are dropped with streaming de-duplication on the line key, whose
state lives in RocksDB on the executors' disks and in the checkpoint, so it
needs no executor memory and a copy arriving in a later batch is still
dropped.  Each micro-batch runs the same cleaning, resolution and unpivot
as the batch ingestion and writes its rows to ``batch_id=<n>`` of the fact,
partitioned by crop.  A batch that runs again after a restart replaces what
its first run left, so it adds no rows.

Lines that lie in a table instead of files are first dealt into files in
order of landing (:func:`deal_by_landing`).
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.quality import CONTRACTS, passing, with_failures
from ..operators.reshape import unpivot_periods
from ..operators.resolve import attach_crop_id, attach_municipality_by_code, municipality_code_lookup
from ..session import OPEN_FOLDERS, settings
from ..sources import lakehouse as L
from ..functions.text import trim_ws

FACT_SCHEMA = "id_cultura int, id_municipio int, tipo_solo string, periodo_plantio string, risco_climatico string"
TOTALS_SCHEMA = "batch_id long, linhas long, linhas_fato long"
#: State of the streaming de-duplication.
STATE_PROVIDER = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
#: Lines that one dealt file holds on average, and files of a batch, which are read side by side.
LINES_PER_FILE = 500_000
FILES_PER_BATCH = 12
FACT_COLUMNS = ["id_cultura", "id_municipio", "tipo_solo", "periodo_plantio", "risco_climatico"]


def _clean_batch(batch: DataFrame, dim_crop: DataFrame, dim_mun: DataFrame, codes: DataFrame) -> DataFrame:
    periods = [c for c in batch.columns if c.startswith("dec") and c[3:].isdigit()]
    cleaned = batch.select(
        F.col("geocodigo").alias("cod_municipio_ibge"),
        "nome_cultura",
        trim_ws(F.col("cod_solo")).alias("tipo_solo"),
        *periods,
    )
    cleaned = attach_crop_id(cleaned, "nome_cultura", dim_crop, text_out="cultura")
    cleaned = attach_municipality_by_code(cleaned, "cod_municipio_ibge", dim_mun, lookup=codes)
    ok = passing(with_failures(cleaned, CONTRACTS["zarc"]))
    ok = ok.where(F.col("id_cultura").isNotNull() & F.col("id_municipio").isNotNull())
    return unpivot_periods(ok, ["id_cultura", "id_municipio", "tipo_solo"]).select(*FACT_COLUMNS)


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """A file stream needs a folder or a glob; a single landed file is given as a one-file glob."""
    fs, p = L._fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def incremental_risk_ingest(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    checkpoint_path: str,
    dim_crop: DataFrame,
    dim_mun: DataFrame,
    files_per_batch: int = 1,
    schema: StructType | None = None,
) -> DataFrame:
    """Ingest every landed risk file under ``source_dir`` not yet processed; return per-batch totals.

    ``table_path`` receives the fact (``batch_id=<n>/id_cultura=<k>/``) and
    ``table_path + '/_totals'`` one row per committed batch with its line and
    row counts.  Stopping and rerunning with the same ``checkpoint_path``
    continues where the last committed batch ended.  ``schema`` is that of the files, and must be
    given where there may be none yet.
    """
    schema = spark.read.parquet(source_dir).schema if schema is None else schema
    codes = municipality_code_lookup(dim_mun)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")  # a file that lands late counts too
        .parquet(_as_stream_path(spark, source_dir))
        .select("source_file", "line_no", "geocodigo", "nome_cultura", "cod_solo", *(c for c in schema.names if c.startswith("dec") and c[3:].isdigit()))
        .dropDuplicates(["source_file", "line_no"])
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again after a stop replaces what its first run left.
        target = f"{table_path}/batch_id={batch_id}"
        batch.persist()
        try:
            rows = _clean_batch(batch, dim_crop, dim_mun, codes)
            with settings(batch.sparkSession, OPEN_FOLDERS):
                rows.write.mode("overwrite").option("compression", "zstd").partitionBy("id_cultura").parquet(target)
            total = spark.read.parquet(target).count() if L.has_parquet(spark, target) else 0
            spark.createDataFrame(
                [(int(batch_id), int(batch.count()), int(total))], TOTALS_SCHEMA
            ).write.mode("overwrite").json(f"{table_path}/_totals/of={batch_id}")
        finally:
            batch.unpersist()

    name, provider = STATE_PROVIDER
    before = spark.conf.get(name)
    spark.conf.set(name, provider)  # a query takes its settings when it starts
    try:
        query = (
            stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(name, before)
    query.awaitTermination()
    totals = f"{table_path}/_totals"
    return spark.read.schema(TOTALS_SCHEMA).json(f"{totals}/*") if L.exists(spark, totals) else spark.createDataFrame([], TOTALS_SCHEMA)


def read_fact(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested fact across all committed batches; no rows before the first."""
    if not L.has_parquet(spark, table_path):
        return spark.createDataFrame([], FACT_SCHEMA)
    return spark.read.parquet(table_path).select(*FACT_COLUMNS)


def deal_by_landing(lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE) -> int:
    """Write ``lines`` as files that follow each other in order of ``landed_at``; return their number.

    Each file gets the time of its last line as its modification time, by which a file stream orders files. A store
    that keeps no such times streams the files in another order, with the same result.
    """
    spark, total = lines.sparkSession, lines.count()
    if not total:
        return 0
    lines.repartitionByRange(-(-total // lines_per_file), "landed_at").write.parquet(folder)
    landed = spark.read.parquet(folder).groupBy(F.input_file_name().alias("file")).agg(F.unix_millis(F.max(F.col("landed_at").cast("timestamp"))).alias("at")).collect()
    for row in landed:
        fs, path = L._fs(spark, unquote(row["file"]))
        fs.setTimes(path, row["at"], -1)
    return len(landed)


def incremental_risk_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed risk lines of ``root`` into a new fact folder and read the fact back."""
    from ..plans.lake import Landing
    from ..session import shared_dir
    from ..sources.landed import landed_path

    lake = Landing.of(spark, root)
    lines = spark.read.parquet(landed_path(root, "zarc_risk"))
    base = f"{shared_dir(spark).rstrip('/')}/lavoura-stream-{uuid.uuid4().hex}"
    if deal_by_landing(lines, f"{base}/landed"):
        incremental_risk_ingest(
            spark, f"{base}/landed", f"{base}/fato_risco_zarc", f"{base}/_checkpoint", lake.dim_cultura, lake.dim_municipio, FILES_PER_BATCH, lines.schema
        )
    return read_fact(spark, f"{base}/fato_risco_zarc")
