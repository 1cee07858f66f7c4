"""Distributed row numbering and first-row selection.

``row_number() over (order by ...)`` without a partition pulls a whole table
into one task.  :func:`number_rows` instead range-partitions by the order,
sorts each partition, and adds to each row the number of rows in all earlier
partitions.  The per-partition counts are one row per partition, so the
table of offsets that is broadcast is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_PID = "__part"
_LOCAL = "__local"


def _sort_keys(order: list[Column | str]) -> list[Column]:
    out = []
    for c in order:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col)
    return out


def number_rows(df: DataFrame, order: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name`` = ``start``, ``start + 1``, ... following ``order``.

    ``order`` entries are column names (ascending, nulls first) or sort
    expressions.  Ties keep an arbitrary but single order.  The sorted rows
    are written, with their partition and position, to the shared
    checkpoint folder, so the count pass and the numbering pass read the
    same stored values even if tasks are retried on other executors.
    """
    keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    # A random last key only orders rows that tie on every key, so many
    # identical rows still spread over several range partitions.
    spread = [*keys, F.rand(seed=17)]
    tagged = materialize(
        df.repartitionByRange(*spread)
        .sortWithinPartitions(*spread)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33),
        )
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), _PID).withColumn(
        name, (F.col("__offset") + F.col(_LOCAL) + F.lit(start)).cast("long")
    )
    return numbered.drop(_PID, _LOCAL, "__offset")


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per ``keys`` (null is one group), the row that is first by ``order``.

    A max-by aggregate over a struct of the row, so partial aggregation
    runs before the shuffle and a hot key never gathers all its rows in one
    task.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    agg = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in others]), ordering).alias("__row"))
    return agg.select(*keys, *[F.col("__row").getField(c).alias(c) for c in others]).select(*df.columns)
