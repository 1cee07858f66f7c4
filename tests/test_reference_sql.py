import math

import duckdb
import pytest
from lavoura.plans import ingest as I
from lavoura.plans import tables as T
from lavoura.plans.lake import Landing
from lavoura.plans.listings import list_municipalities

TABLES = ("municipios_ibge", "conab_precos", "sigef_producao", "zarc_risk", "sidra_responses", "open_meteo_responses",
          "rnc_cultivares", "sipeagro_estabelecimentos", "ndvi_safra", "conab_levantamento", "agrofit_produtos",
          "sigef_reserva", "municipios_coords")


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return f"{v:.6g}" if isinstance(v, float) else v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=lambda r: repr(_key(r)))


def _same(a, b):
    """Equal values, doubles up to the rounding of sums in another order."""
    if isinstance(a, (tuple, list)) and isinstance(b, (tuple, list)):
        return len(a) == len(b) and all(map(_same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b


def test_listing_matches_dimension_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW municipios_ibge AS SELECT * FROM read_parquet('{sf001}/municipios_ibge.parquet')")
    want = _rows(con.execute(T.MUNICIPALITY_DIMENSION_SQL).fetchall())
    got = _rows(list_municipalities(Landing(spark, sf001).dim_municipio).collect())
    assert got == want
