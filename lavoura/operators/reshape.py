"""Reshaping: long survey records to wide rows, period columns to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.numbers import parse_decimal_point
from ..functions.text import fold_accents, trim_ws
from ..operators.numbering import first_per_key
from ..session import FREE_SHUFFLES, OPEN_FOLDERS, settings
from ..sources.lakehouse import has_parquet

# Survey measure labels (matched as substrings) and the column each feeds.
SURVEY_MEASURES = (
    ("Área plantada", "area_plantada_ha"),
    ("Área colhida", "area_colhida_ha"),
    ("Quantidade produzida", "qtde_produzida_ton"),
    ("Valor da produção", "valor_producao_mil_reais"),
)

PERIOD_COLUMNS = tuple(f"dec{i}" for i in range(1, 37))

SURVEY_KEYS = ("d1c", "d1n", "d3n", "categoria_nome")


def pivot_measures(records: DataFrame, measures=SURVEY_MEASURES) -> DataFrame:
    """One wide row per (``d1c``, ``d1n``, ``d3n``, ``categoria_nome``), averaging repeats.

    ``v`` parses as a plain number (``-``, ``...``, ``X`` are null); the
    measure is chosen by label substring of ``d2n``.  Groups with a null key
    part or with every measure null vanish.  Conditional averages in one
    aggregate replace a pivot, so there is no extra pass to find pivot values
    and partial aggregation runs before the shuffle.
    """
    value = parse_decimal_point(F.col("v"))
    label = F.col("d2n")
    aggs = [F.avg(F.when(label.contains(text), value)).alias(name) for text, name in measures]
    names = [name for _, name in measures]
    keyed = records.where(F.col("d1c").isNotNull() & F.col("d1n").isNotNull() & F.col("d3n").isNotNull()
                          & F.col("categoria_nome").isNotNull())
    wide = keyed.groupBy(*SURVEY_KEYS).agg(*aggs)
    return wide.where(F.greatest(*[F.col(n).isNotNull() for n in names]))


def unpivot_periods(lines: DataFrame, keep: list[str], periods=PERIOD_COLUMNS) -> DataFrame:
    """One row per line and period column with a non-empty trimmed risk value.

    ``periodo_plantio`` is the column name and ``risco_climatico`` the trimmed
    text (zero kept).  ``keep`` columns are carried along.
    """
    present = [p for p in periods if p in lines.columns]
    pairs = ", ".join(f"'{p}', `{p}`" for p in present)
    stacked = lines.select(
        *keep, F.expr(f"stack({len(present)}, {pairs}) as (periodo_plantio, __risk)")
    ).withColumn("risco_climatico", trim_ws(F.col("__risk").cast("string")))
    return stacked.where(F.col("risco_climatico").isNotNull() & (F.col("risco_climatico") != "")).drop("__risk")


def crop_fold(col) -> F.Column:
    """Lower-case, decompose and keep ASCII only (for crop keyword routing)."""
    return F.regexp_replace(fold_accents(F.lower(col)), r"[^\x00-\x7F]", "")


def split_by_crop(lines: DataFrame, crops: tuple[str, ...]) -> DataFrame:
    """One row per (line, crop keyword) that the folded crop text contains.

    A line may reach several crops or none; a null crop text reaches none.
    """
    names = F.array(*[F.lit(c) for c in crops])
    folded = lines.withColumn("__folded", crop_fold(F.col("nome_cultura")))  # a step of its own, so that each text is folded once
    return folded.withColumn("crop", F.explode(F.filter(names, lambda k: F.col("__folded").contains(k)))).drop("__folded")


def write_by_crop(lines: DataFrame, crops: tuple[str, ...], out: str) -> None:
    """Write every line, with all its columns, into one folder per crop keyword it names (``crop=<k>``)."""
    with settings(lines.sparkSession, FREE_SHUFFLES | OPEN_FOLDERS):
        split_by_crop(lines, crops).write.mode("errorifexists").option("compression", "zstd").partitionBy("crop").parquet(out)


def read_by_crop(lines: DataFrame, folder: str) -> DataFrame:
    """What :func:`write_by_crop` wrote of ``lines``, with the column ``crop``; no rows where no line names a crop."""
    schema = StructType([*lines.schema.fields, StructField("crop", StringType())])
    spark = lines.sparkSession
    return spark.read.schema(schema).parquet(folder) if has_parquet(spark, folder) else spark.createDataFrame([], schema)


def distinct_municipalities(lines: DataFrame) -> DataFrame:
    """One (code, name, state) per 7-character code: the first line in file order."""
    t = trim_ws(F.col("geocodigo"))
    coded = lines.select(
        F.when(t.isNotNull(), F.substring(t, 1, 7)).alias("codigo_ibge"),
        "municipio",
        "uf",
        "source_file",
        "line_no",
    ).where(F.col("codigo_ibge").isNotNull())
    return first_per_key(coded, ["codigo_ibge"], ["source_file", "line_no"]).select("codigo_ibge", "municipio", "uf")
