"""Reading landed raw tables.

Each landed table is one Parquet dataset named after its source under a
landing root.  Line-oriented tables carry ``source_file``, ``line_no`` and
``landed_at``; a loader retry can repeat a line exactly, so readers drop such
copies.  The line key has one value per line, so the de-duplication shuffle
spreads evenly even when one file holds a large share of all lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_KEY = ("source_file", "line_no")

#: Columns of planting periods, and what stands between their texts and for a null when they are joined.
PERIOD = re.compile(r"^dec\d+$")
BETWEEN, MISSING = "\x1f", "\x1e"

#: Tables with more rows are dealt out before copies are removed, in parts of ``PART_ROWS``. Spark writes up to ``DIRECT_PARTS``
#: parts without holding rows in memory, so there are more only where they would pass ``MOST_PART_ROWS``.
WHOLE_ROWS, PART_ROWS, MOST_PART_ROWS, DIRECT_PARTS = 1_000_000, 100_000, 2_000_000, 200

#: The same for fetched bodies, each of which holds the records of months or years.
WHOLE_BODIES, PART_BODIES, MOST_PART_BODIES = 1_000, 200, 4_000

# Landed sources that arrive as files of lines.
LINE_SOURCES = (
    "zarc_risk",
    "conab_levantamento",
    "conab_precos",
    "rnc_cultivares",
    "agrofit_produtos",
    "sipeagro_estabelecimentos",
    "sigef_producao",
    "sigef_reserva",
    "ndvi_safra",
)

# Landed sources that arrive as fetched API bodies.
RESPONSE_SOURCES = ("sidra_responses", "open_meteo_responses")


def landed_path(root: str, name: str, suffix: str = ".parquet") -> str:
    """Location of landed table ``name`` under ``root`` (any Hadoop file system URL)."""
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table as stored, copies included."""
    return spark.read.parquet(landed_path(root, name))


def distinct_lines(df: DataFrame) -> DataFrame:
    """Keep one copy of each (``source_file``, ``line_no``) line.

    A retry repeats a line exactly, landing columns included, so copies are
    equal in every column and ``distinct`` over the selected columns keeps
    exactly one row per line.  It plans as a hash aggregate, where a key-only
    de-duplication would need a sort aggregate carrying every column.

    The planting periods of a line (``dec1``, ``dec2``, ...) travel as one text, as three dozen short texts of their own
    take several times the room. Lines with a control character that this text needs keep their periods in an array.
    """
    texts = {name for name, kind in df.dtypes if kind == "string"}
    periods = [c for c in df.columns if PERIOD.match(c) and c in texts]
    if len(periods) < 2:
        return _distinct(df, df)
    every = F.concat_ws("", *periods)
    plain = ~(every.contains(BETWEEN) | every.contains(MISSING))
    joined = F.concat_ws(BETWEEN, *(F.coalesce(c, F.lit(MISSING)) for c in periods))
    others = [c for c in df.columns if c not in periods]
    packed = _distinct(df.select(*others, F.when(plain, joined).alias("__joined"), F.when(~plain, F.array(*periods)).alias("__periods")), df)
    split = F.transform(F.split("__joined", BETWEEN), lambda text: F.when(text != MISSING, text))
    lines = packed.select(*others, F.coalesce("__periods", split).alias("__periods"))
    return lines.select(*(F.col("__periods")[periods.index(c)].alias(c) if c in periods else c for c in df.columns))


def _distinct(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Distinct ``rows``, of which there are as many as in ``landed``, in the memory of one part.

    ``distinct`` alone first collects the different rows of each file split. Lines hardly repeat within a split, and a split
    of a well compressed table has millions of them, so a large table is dealt out by its rows first.
    """
    n = landed.count()
    if n <= WHOLE_ROWS:
        return rows.distinct()
    return rows.repartition(_parts(n, PART_ROWS, MOST_PART_ROWS), *rows.columns).distinct()


def _parts(n: int, size: int, most: int) -> int:
    """Number of parts for ``n`` rows: of ``size`` rows each while Spark writes them directly, of up to ``most`` beyond that."""
    return max(min(DIRECT_PARTS, -(-n // size)), -(-n // most))


def spread_responses(responses: DataFrame) -> DataFrame:
    """Fetched responses, dealt out by their id if there are many.

    Bodies compress well, so one file split holds thousands of them, and an aggregate over their records would keep the
    records of the whole split in the memory of one task.
    """
    n = responses.count()
    return responses if n <= WHOLE_BODIES else responses.repartition(_parts(n, PART_BODIES, MOST_PART_BODIES), "response_id")
