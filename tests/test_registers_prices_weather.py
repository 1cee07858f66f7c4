"""Registration versions, available varieties, price outliers and nearest weather on rows made up for the test."""

import datetime as dt
import math
import random

from lavoura.plans.price_checks import price_outliers


def test_outliers_by_distance_from_the_median(spark):
    quote = lambda i, crop, price, uf="sp", month=1: ("f", i, "d", crop, uf, 2024, month, price)
    rows = [quote(i, 1, p) for i, p in enumerate([1.0, 2.0, 3.0, 4.0, 100.0])] + [quote(i, 2, p, "SP") for i, p in enumerate([5.0, 5.0, 5.0, 6.0], 10)]
    rows += [quote(20, 1, 900.0, "SP", 13), quote(21, 1, None), quote(22, 1, 900.0, None), quote(23, 1, 900.0, "")]
    quotes = spark.createDataFrame(rows, "source_file string, line_no long, dataset string, id_cultura int, uf string, ano int, mes int, valor_kg double")
    got = {r.line_no: (r.uf, r.mediana_kg, r.cotacoes, r.escore) for r in price_outliers(quotes).collect()}
    assert got == {4: ("SP", 3.0, 5, 0.6745 * 97), 13: ("SP", 5.0, 4, None)}
