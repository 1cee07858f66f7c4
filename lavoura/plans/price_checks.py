"""Price quotes that stand far from the other quotes of their crop, state and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from . import ingest as I
from .lake import Landing
from .. import sql_fragments as Q

GROUP = ["id_cultura", "uf", "ano", "mes"]


def price_outliers(quotes: DataFrame, limit: float = 3.5) -> DataFrame:
    """Quotes whose modified z-score is beyond ``limit``, or that differ from a median that most quotes equal.

    The score is 0.6745 times the distance from the group's median, over the median of all such distances. Quotes without
    a price, a state or a month from 1 to 12 are ignored. Both medians are exact: they count equal values, first
    within each partition, so a group with very many quotes moves as few different prices.
    """
    usable = quotes.withColumn("uf", F.upper("uf")).where("valor_kg IS NOT NULL AND uf <> '' AND mes BETWEEN 1 AND 12")
    usable = materialize(usable.select("source_file", "line_no", "dataset", *GROUP, "valor_kg"))
    prices = usable.groupBy(*GROUP, "valor_kg").agg(F.count("*").alias("n"))
    median = lambda value: F.expr(f"percentile({value}, 0.5, n)")
    middle = prices.groupBy(*GROUP).agg(median("valor_kg").alias("mediana_kg"), F.sum("n").alias("cotacoes"))
    spread = prices.join(middle, GROUP).groupBy(*GROUP, "mediana_kg", "cotacoes").agg(median("abs(valor_kg - mediana_kg)").alias("m"))
    score = F.when(F.col("m") > 0, 0.6745 * (F.col("valor_kg") - F.col("mediana_kg")) / F.col("m"))
    scored = usable.join(spread, GROUP).withColumn("escore", score)
    far = scored.where((F.abs("escore") > limit) | ((F.col("m") == 0) & (F.col("valor_kg") != F.col("mediana_kg"))))
    return far.select("source_file", "line_no", "dataset", *GROUP, "valor_kg", "mediana_kg", "cotacoes", "escore")


def price_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    """Outliers among the monthly and weekly quotes of every trade level."""
    return price_outliers(I.stage_prices(Landing.of(spark, root), I.MONTHLY_DATASETS + I.WEEKLY_DATASETS).loadable())


# ------------------------------------------------------- reference SQL (DuckDB)

PRICE_OUTLIERS_SQL = f"""
WITH q AS (SELECT * REPLACE (upper(uf) AS uf) FROM ({Q.prices(I.MONTHLY_DATASETS + I.WEEKLY_DATASETS, False, line=True)})
           WHERE valor_kg IS NOT NULL AND uf <> '' AND mes BETWEEN 1 AND 12),
a AS (SELECT *, median(valor_kg) OVER g AS mediana_kg, count(*) OVER g AS cotacoes FROM q WINDOW g AS (PARTITION BY id_cultura, uf, ano, mes)),
b AS (SELECT *, median(abs(valor_kg - mediana_kg)) OVER (PARTITION BY id_cultura, uf, ano, mes) AS m FROM a)
SELECT source_file, line_no, dataset, id_cultura, uf, ano, mes, valor_kg, mediana_kg, cotacoes,
       CASE WHEN m > 0 THEN 0.6745 * (valor_kg - mediana_kg) / m END AS escore
FROM b WHERE CASE WHEN m > 0 THEN abs(0.6745 * (valor_kg - mediana_kg) / m) > 3.5 ELSE valor_kg <> mediana_kg END
"""
