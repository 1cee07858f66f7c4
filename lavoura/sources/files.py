"""Readers for landed delimited text files.

All readers return every column as a string and never infer types; the
cleaning jobs parse values explicitly.
"""

from __future__ import annotations

import csv
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from . import lakehouse as L

GZIP_MAGIC = b"\x1f\x8b"

# Field texts that the variety files use for a missing value.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "nan", "NaN", "-NaN", "-nan", "NULL", "null", "None", "<NA>", "#N/A", "#N/A N/A",
    "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN", "-", "--",
)


def _csv(spark: SparkSession, sep: str, encoding: str = "UTF-8"):
    return (
        spark.read.option("sep", sep)
        .option("header", True)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("recursiveFileLookup", True)
    )


def _skip_leading_spaces(df: DataFrame) -> DataFrame:
    """Drop leading U+0020 spaces of every field; a field left empty is null."""
    cols = []
    for c in df.columns:
        v = F.regexp_replace(F.col(f"`{c}`"), "^ +", "")
        cols.append(F.when(v != "", v).alias(c.strip().lower()))
    return df.select(*cols)


def scan_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "ISO-8859-1") -> DataFrame:
    """Read ``;``-separated Latin-1 files with a header as all-string columns.

    Leading spaces of a field are skipped (trailing white space stays),
    empty fields are null, quoted fields may hold separators, quotes and
    line breaks.  Column names are the header names in lower case.
    """
    return _skip_leading_spaces(_csv(spark, sep, encoding).csv(path))


def scan_null_tokens(spark: SparkSession, path: str, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read comma-separated UTF-8 files where a field equal to one of ``tokens`` is null.

    Spaces before a field are skipped, also before an opening quote.
    """
    df = _skip_leading_spaces(_csv(spark, ",").option("ignoreLeadingWhiteSpace", True).csv(path))
    nulls = F.array(*[F.lit(t) for t in tokens])
    return df.select(*[F.when(~F.array_contains(nulls, F.col(c)), F.col(c)).alias(c) for c in df.columns])


def _fields_outside_quotes(line, sep: str) -> F.Column:
    """Number of fields of a raw line, separators inside quotes not counted.

    A doubled quote ends one quoted part and starts the next, so no
    alternation is needed and long fields don't deepen the match.
    """
    unquoted = F.regexp_replace(line, r'"[^"]*+"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit(""))) + 1


def scan_skip_bad_lines(spark: SparkSession, path: str, sep: str = ";") -> tuple[DataFrame, DataFrame]:
    """Read ``;`` files whose lines may have too many or too few fields.

    Lines with more fields than the header are skipped entirely; shorter
    lines are padded with nulls at the end.  Returns the rows and a one-row
    frame with the number of skipped lines.
    """
    header = _csv(spark, sep).csv(path).columns
    schema = ", ".join(f"`{c}` string" for c in header) + ", `__raw` string"
    df = (
        _csv(spark, sep)
        .schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "__raw")
        .csv(path)
    )
    # Spark refuses plans that read only the corrupt-record column, so the
    # flag also reads the first data column.
    too_long = (
        F.col("__raw").isNotNull()
        & (_fields_outside_quotes(F.col("__raw"), sep) > len(header))
        & (F.col(f"`{header[0]}`").isNull() | F.col(f"`{header[0]}`").isNotNull())
    )
    flagged = df.withColumn("__skip", too_long)
    rows = flagged.where(~F.col("__skip")).drop("__raw", "__skip")
    rows = rows.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c.strip().lower()) for c in rows.columns])
    skipped = flagged.agg(F.count_if(F.col("__skip")).alias("linhas_ignoradas"))
    return rows, skipped


def _named_as_gzip(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths of gzip files, copied to the shared folder under a ``.gz`` name where theirs doesn't say what they are.

    Spark tells a compressed file by its name alone. Copies stream the packed bytes in small blocks, whatever the file's size.
    """
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    folder, out = f"{shared_dir(spark).rstrip('/')}/lavoura-packed/{uuid.uuid4().hex}", []
    for i, path in enumerate(paths):
        if not path.endswith(".gz"):
            (fs, source), (shared, copy) = L._fs(spark, path), L._fs(spark, f"{folder}/{i}.gz")
            hadoop.FileUtil.copy(fs, source, shared, copy, False, conf)
            path = copy.toString()
        out.append(path)
    return out


def read_header(spark: SparkSession, path: str, sep: str) -> tuple[bool, tuple[str, ...]]:
    """Whether a file is gzip-compressed, and its header names. Only the first block of the file is read.

    A file is gzip exactly when its first two bytes are ``1f 8b``.
    """
    java = spark.sparkContext._jvm.java
    fs, p = L._fs(spark, path)
    stream = java.io.BufferedInputStream(fs.open(p))
    try:
        stream.mark(2)
        packed = bytes(max(stream.read(), 0) for _ in range(2)) == GZIP_MAGIC
        stream.reset()
        text = java.util.zip.GZIPInputStream(stream) if packed else stream
        line = java.io.BufferedReader(java.io.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()
    return packed, tuple(next(csv.reader([line.removeprefix("\ufeff")], delimiter=sep), []))


def read_files(spark: SparkSession, paths: list[str], names: list[str], sep: str = ";", packed: bool = False) -> DataFrame:
    """Files that share a header, as text columns called ``names``; ``packed`` if they are gzip-compressed.

    A compressed file is one task, as gzip can't be split.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return _csv(spark, sep).schema(schema).csv(_named_as_gzip(spark, paths) if packed else paths)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files below ``folder`` (hidden and marker files skipped)."""
    fs, p = L._fs(spark, folder)
    files = fs.listFiles(p, True)
    out = []
    while files.hasNext():
        st = files.next().getPath()
        if not st.getName().startswith((".", "_")):
            out.append(st.toString())
    return sorted(out)


def scan_gzip_sniffed(spark: SparkSession, folder: str, sep: str = ";") -> DataFrame:
    """Read delimited text files that may be gzip-compressed whatever their names say, every column as text."""
    groups: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    for path in list_files(spark, folder):
        groups.setdefault(read_header(spark, path, sep), []).append(path)
    parts = [read_files(spark, paths, list(header), sep, packed) for (packed, header), paths in groups.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else spark.createDataFrame([], "value string")
