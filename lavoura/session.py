"""Session helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lavoura") -> SparkSession:
    """A local session tuned for development and tests.

    Adaptive execution is on (partition coalescing and skew-join splitting),
    the web UI is off, and a checkpoint folder is set only when none is.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lavoura-ckpt-"))
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must cut lineage or keep intermediate tables write below it,
    never to a machine-local temporary folder.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return found


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Give session settings other values for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


#: A write by folder keeps one file open for each of so many folders. It sorts only the rows of further ones; without this, each task sorts all its rows.
OPEN_FOLDERS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}
#: Shuffle files of a write go as soon as it ends; what it stored is read instead.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table to the new folder ``path``, free the disk that this took besides, and read the table back."""
    with settings(df.sparkSession, FREE_SHUFFLES):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input only
    once, and the stored copy is columnar, so later reads prune columns and
    row counts come from file footers.  The copy survives executor loss.
    """
    spark = df.sparkSession
    return write_once(df, f"{shared_dir(spark).rstrip('/')}/lavoura-tables/{uuid.uuid4().hex}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that stores frames like :func:`materialize`, in a new folder that is removed at the end.

    For jobs that write all their results before they return.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark).rstrip('/')}/lavoura-run-{uuid.uuid4().hex}")

    def store(df: DataFrame) -> DataFrame:
        return write_once(df, f"{path.toString()}/{uuid.uuid4().hex}")

    try:
        yield store
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
