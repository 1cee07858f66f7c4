"""The Parquet lakehouse: snapshot writes, reads and table discovery.

Each table is a folder of snapshots, ``<table>/snapshot=<n>/``, written with
Zstandard-compressed Parquet.  A write adds the next snapshot and readers
take the newest committed one (the one holding ``_SUCCESS``), so replacing a
table never deletes the previous data first: a write that fails leaves the
last good snapshot readable, and an empty input writes nothing.  Folders of
plain Parquet files (no snapshots) are read as they are.

File system access goes through Hadoop's ``FileSystem`` on the JVM, so any
cluster file system URL works.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from ..session import FREE_SHUFFLES, OPEN_FOLDERS, settings

TABLE_NAME = re.compile(r"^[a-zA-Z_][a-zA-Z0-9_]*$")
SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def has_parquet(spark: SparkSession, path: str) -> bool:
    """Whether any ``.parquet`` file lies below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def committed_snapshots(spark: SparkSession, table_path: str) -> list[int]:
    """Snapshot numbers of ``table_path`` whose write committed, ascending."""
    out = []
    for name in subfolders(spark, table_path):
        m = SNAPSHOT.match(name)
        if m and exists(spark, f"{table_path}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def current_path(spark: SparkSession, table_path: str) -> str | None:
    """Folder holding the current data of a table, or ``None`` when it has none."""
    snaps = committed_snapshots(spark, table_path)
    if snaps:
        return f"{table_path}/snapshot={snaps[-1]}"
    if has_parquet(spark, table_path) and not any(SNAPSHOT.match(n) for n in subfolders(spark, table_path)):
        return table_path
    return None


def read_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current snapshot of a table (``None`` when there is none)."""
    path = current_path(spark, table_path)
    return None if path is None else spark.read.parquet(path)


def write_snapshot(df: DataFrame, table_path: str, partition_by: list[str] | None = None, keep_empty: bool = False) -> int | None:
    """Replace the table's data with ``df`` as a new snapshot; return its number.

    The data is computed once and written to the next snapshot folder.
    When it turns out to hold no rows, that folder (made by this call) is
    removed and the previous snapshot stays current; ``None`` is returned.
    With ``keep_empty`` it replaces the data all the same.
    """
    spark = df.sparkSession
    snaps = [int(SNAPSHOT.match(n).group(1)) for n in subfolders(spark, table_path) if SNAPSHOT.match(n)]
    number = (max(snaps) + 1) if snaps else 1
    target = f"{table_path}/snapshot={number}"
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by and not (keep_empty and df.isEmpty()):  # a partitioned write of no rows leaves no file to read
        writer = writer.partitionBy(*partition_by)
    with settings(spark, FREE_SHUFFLES | OPEN_FOLDERS):
        writer.parquet(target)
    if keep_empty:
        return number
    written = spark.read.parquet(target).count() if has_parquet(spark, target) else 0
    if written == 0:
        fs, p = _fs(spark, target)
        fs.delete(p, True)
        return None
    return number


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables under a lakehouse root.

    A table is a direct subfolder whose name is a valid identifier and that
    holds at least one Parquet file; anything else is ignored.  The folder
    is listed on every call, so new and removed tables show at once.
    """
    return [n for n in subfolders(spark, root) if TABLE_NAME.match(n) and current_path(spark, f"{root}/{n}")]


def register_tables(spark: SparkSession, root: str) -> list[str]:
    """Create or replace a temporary view per table of the lakehouse; return their names."""
    names = list_tables(spark, root)
    for name in names:
        spark.read.parquet(current_path(spark, f"{root}/{name}")).createOrReplaceTempView(name)
    return names


def query(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over the registered tables."""
    return spark.sql(sql, args=params or None)


def scan_lakehouse_sql(spark: SparkSession, root: str) -> DataFrame:
    """Each table of the lakehouse with its row count, found by a parameterised count by name."""
    rows = []
    for name in register_tables(spark, root):
        n = query(spark, "SELECT count(*) AS n FROM IDENTIFIER(:table)", table=name).first()["n"]
        rows.append((name, int(n)))
    return spark.createDataFrame(rows, "tabela string, linhas bigint")
