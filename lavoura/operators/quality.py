"""Data contracts and their row-level checks.

A contract lists the columns a cleaned source must have and checks on their
values.  The checks of a row are evaluated together into an array of
failures (column, rule, offending value), so validation is a narrow
projection: the failing lines, the passing lines and the failure report all
come from the same pass with no join.  Range checks ignore nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILURES = "__failures"

FAILURE_TYPE = "array<struct<coluna:string,regra:string,valor:string>>"


@dataclass(frozen=True)
class Check:
    """A value rule on one column: ``fails`` is true when the value breaks it."""

    column: str
    rule: str
    kind: str
    low: float | None = None
    high: float | None = None

    def fails(self) -> Column:
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "min":
            return F.coalesce(c < F.lit(self.low), F.lit(False))
        if self.kind == "gt":
            return F.coalesce(c <= F.lit(self.low), F.lit(False))
        if self.kind == "between":
            return F.coalesce((c < F.lit(self.low)) | (c > F.lit(self.high)), F.lit(False))
        raise ValueError(self.kind)


def not_null(column: str) -> Check:
    return Check(column, "not_null", "not_null")


def at_least(column: str, low: float) -> Check:
    return Check(column, f">= {low:g}", "min", low)


def above(column: str, low: float) -> Check:
    return Check(column, f"> {low:g}", "gt", low)


def within(column: str, low: float, high: float) -> Check:
    return Check(column, f"in [{low:g}, {high:g}]", "between", low, high)


@dataclass(frozen=True)
class Contract:
    """Columns a cleaned source must carry and the checks on their values."""

    name: str
    columns: tuple[str, ...]
    checks: tuple[Check, ...] = field(default_factory=tuple)

    def missing_columns(self, df: DataFrame) -> list[str]:
        present = set(df.columns)
        return [c for c in self.columns if c not in present]

    def failures(self, df: DataFrame) -> Column:
        """Array of (coluna, regra, valor) for the checks this row fails."""
        present = set(df.columns)
        items = [
            F.when(
                ch.fails(),
                F.struct(
                    F.lit(ch.column).alias("coluna"),
                    F.lit(ch.rule).alias("regra"),
                    F.col(ch.column).cast("string").alias("valor"),
                ),
            )
            for ch in self.checks
            if ch.column in present
        ]
        if not items:
            return F.array().cast(FAILURE_TYPE)
        return F.filter(F.array(*items), lambda x: x.isNotNull())


# The contracts of the cleaned sources.
CONTRACTS = {
    "conab_producao": Contract(
        "conab_producao",
        ("cultura", "uf", "area_plantada_mil_ha", "producao_mil_t", "produtividade_t_ha"),
        (
            not_null("cultura"),
            at_least("area_plantada_mil_ha", 0),
            at_least("producao_mil_t", 0),
            at_least("produtividade_t_ha", 0),
        ),
    ),
    "conab_precos": Contract(
        "conab_precos",
        ("cultura", "uf", "ano", "valor_kg"),
        (not_null("cultura"), above("ano", 1900), at_least("valor_kg", 0)),
    ),
    "sidra": Contract(
        "sidra",
        (
            "cod_municipio_ibge",
            "cultura",
            "ano",
            "area_plantada_ha",
            "area_colhida_ha",
            "qtde_produzida_ton",
            "valor_producao_mil_reais",
        ),
        (not_null("cod_municipio_ibge"), not_null("cultura")),
    ),
    "zarc": Contract("zarc", ("cod_municipio_ibge", "cultura"), (not_null("cod_municipio_ibge"), not_null("cultura"))),
    "agrofit": Contract("agrofit", ("nr_registro", "marca_comercial", "cultura"), (not_null("cultura"),)),
    "cultivares": Contract("cultivares", ("cultivar", "cultura"), (not_null("cultivar"), not_null("cultura"))),
    "fertilizantes": Contract("fertilizantes", ("uf", "municipio", "nr_registro_estabelecimento")),
    "sigef_producao": Contract("sigef_producao", ("cultura", "area_ha"), (not_null("cultura"), at_least("area_ha", 0))),
    "sigef_reserva": Contract(
        "sigef_reserva", ("cultura", "area_total_ha"), (not_null("cultura"), at_least("area_total_ha", 0))
    ),
    "open_meteo": Contract(
        "open_meteo",
        ("data", "id_municipio", "temp_max_c", "temp_min_c", "precipitacao_total_mm"),
        (not_null("data"), not_null("id_municipio")),
    ),
    "ndvi": Contract(
        "ndvi",
        ("codigo_ibge", "ano", "ndvi_max_safra", "ndvi_mean_safra"),
        (
            not_null("codigo_ibge"),
            not_null("ano"),
            above("ano", 1900),
            within("ndvi_max_safra", -1, 1),
            within("ndvi_mean_safra", -1, 1),
        ),
    ),
}


class ContractViolation(Exception):
    """Raised in strict mode when a cleaned source breaks its contract."""


def with_failures(df: DataFrame, contract: Contract) -> DataFrame:
    """Add the failure array of each row under :data:`FAILURES`."""
    return df.withColumn(FAILURES, contract.failures(df))


def failure_report(staged: DataFrame, contract: Contract) -> DataFrame:
    """One row per failing (line, column, rule): ``contrato, source_file, line_no, coluna, regra, valor``.

    A listed column that is absent gives one failure with a null line.
    """
    spark = staged.sparkSession
    rows = staged.select(
        F.lit(contract.name).alias("contrato"),
        "source_file",
        "line_no",
        F.explode(FAILURES).alias("f"),
    ).select("contrato", "source_file", "line_no", "f.coluna", "f.regra", "f.valor")
    missing = contract.missing_columns(staged)
    if missing:
        absent = spark.createDataFrame(
            [(contract.name, None, None, c, "missing_column", None) for c in missing],
            "contrato string, source_file string, line_no bigint, coluna string, regra string, valor string",
        )
        rows = rows.unionByName(absent)
    return rows


def passing(staged: DataFrame) -> DataFrame:
    """Rows with no failed check."""
    return staged.where(F.size(FAILURES) == 0)


def failing(staged: DataFrame) -> DataFrame:
    """Rows with at least one failed check (the quarantine)."""
    return staged.where(F.size(FAILURES) > 0)


def enforce(staged: DataFrame, contract: Contract, mode: str) -> DataFrame:
    """Apply a contract in ``quarantine`` mode (keep passing rows) or ``strict`` mode.

    Strict mode raises :class:`ContractViolation` when any row fails or a
    listed column is missing, reporting every failure case; otherwise it
    returns the rows unchanged.
    """
    if mode == "quarantine":
        return passing(staged)
    if mode != "strict":
        raise ValueError(f"unknown mode {mode!r}")
    missing = contract.missing_columns(staged)
    bad = failure_report(staged, contract).groupBy("coluna", "regra").count().collect() if not missing else []
    if missing or bad:
        detail = "; ".join(f"{r['coluna']} {r['regra']}: {r['count']} row(s)" for r in bad)
        raise ContractViolation(f"{contract.name}: missing {missing} {detail}".strip())
    return staged
