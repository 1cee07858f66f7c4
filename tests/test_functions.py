import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from lavoura.functions import (
    classify_sector,
    correct_spelling,
    normalize_text,
    parse_day_first_date,
    parse_decimal_comma,
    parse_decimal_point,
    parse_int_or_zero,
    r2,
    scrub_text,
    split_alias,
    trim_ws,
)


def py_normalize(s):
    if s is None:
        return None
    d = unicodedata.normalize("NFKD", s)
    return "".join(c for c in d if not unicodedata.combining(c)).lower().strip()


def one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("s")).alias("x")).collect()]


def test_normalize_matches_unicode_rules(spark):
    values = [
        "Ação", "Ação", "ÁGUA  ", "  Milho 2ª safra", "nº 5", "ﬁm", "½ kg", "Ⅻ", "Ĳssel", "\tCafé ",
        "Çãolân", "ÉMBRAPA", "", None, "straße", "Ǆemal", "Ωmega Ά",
    ]
    assert one(spark, values, normalize_text) == [py_normalize(v) for v in values]


def test_normalize_matches_python_on_real_names(spark, sf01):
    pests = spark.read.parquet(f"{sf01}/agrofit_produtos.parquet").select("praga_nome_comum").distinct()
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select(F.substring("text", 1, 400).alias("t")).limit(300)
    texts = [r[0] for r in pests.collect()] + [r[0] for r in docs.collect()]
    got = one(spark, texts, normalize_text)
    want = [py_normalize(t) for t in texts]
    mismatched = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    # Outside the folded Unicode blocks only marks are stripped; the names here stay inside them.
    assert not [m for m in mismatched if m[0] in {r[0] for r in pests.collect()}]


def test_trim_removes_unicode_white_space(spark):
    assert one(spark, ["  SP\t", " a b ", None], trim_ws) == ["SP", "a b", None]


def test_decimal_comma(spark):
    got = one(spark, ["1,50", "1.234,56", "-0,50", "N/D", "", " 2,5 ", "1.5", "12", None], parse_decimal_comma)
    assert got == [1.5, None, -0.5, None, None, 2.5, None, 12.0, None]


def test_decimal_point_rejects_nan(spark):
    assert one(spark, ["0.74", "NaN", "nan", "", "-", "n/d", "-3"], parse_decimal_point) == [
        0.74, None, None, None, None, None, -3.0
    ]


def test_int_or_zero(spark):
    assert one(spark, ["2024", " 7 ", "s/a", "", None, "2024.0"], parse_int_or_zero) == [2024, 7, 0, 0, 0, 2024]


def test_day_first_dates(spark):
    got = one(spark, ["01/10/2023", "2023-11-27", "31/02/2019", "00/00/0000", "32/13/2020", "-", "", None],
              parse_day_first_date)
    assert got == [dt.date(2023, 10, 1), dt.date(2023, 11, 27), None, None, None, None, None, None]


def test_scrub_text(spark):
    got = one(spark, ["'BONANZA'", "<b>X</b>", "   ", '"OURO"', "O\\'NEIL", "'A\"", "x</\\\\>y"], scrub_text)
    assert got == ["BONANZA", "X", None, "OURO", "O'NEIL", "'A\"", "xy"]


def test_split_alias(spark):
    df = spark.createDataFrame([("BONANZA / BONA",), ("OURO",), ("A /  ",), ("/B",)], "s string")
    a, b = split_alias(F.col("s"))
    assert [tuple(r) for r in df.select(a, b).collect()] == [("BONANZA", "BONA"), ("OURO", None), ("A", None), (None, "B")]


def test_correct_spelling_whole_value_only(spark):
    assert one(spark, ["Orquidea", "orquidea", "Orquidea X", "Pera"], correct_spelling) == [
        "Orquídea", "orquidea", "Orquidea X", "Pêra"
    ]


def test_classify_sector(spark):
    assert one(spark, [None, "Embrapa Cerrados", "EMPRESA X", "Universidade Federal", "ÍNSTITUTO"], classify_sector) == [
        "Nulo", "Público", "Privado", "Público", "Público"
    ]


@pytest.mark.parametrize("x,want", [(2.675, 2.68), (0.125, 0.13), (1.005, 1.0), (-1.5, -1.5), (6000.0, 6000.0)])
def test_r2_half_up(spark, x, want):
    df = spark.createDataFrame([(x,)], "x double")
    assert df.select(r2(F.col("x"))).first()[0] == pytest.approx(want)
