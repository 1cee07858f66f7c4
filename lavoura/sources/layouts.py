"""Raw text files in their published layouts, read under one schema for each source.

Publishers change headers between files: other names, other case, accents, missing columns. Readers here look at the
header of every file, read files with equal headers together and map them to the columns of the landed table. Every
value stays text; empty text and absent columns are null. A file may be gzip-compressed whatever its name says.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import NULL_TOKENS, list_files, read_files, read_header

#: Parts of a risk-zoning header that mark the column with the municipality code.
CODE_HEADERS = ("ibge", "cd_mun", "codigo_mun", "geocodigo")
CODE_COLUMN = "cod_municipio_ibge"


def plain_header(name: str) -> str:
    """A header in lower case, with ``_`` for spaces and hyphens, and without accents and other non-ASCII characters."""
    folded = unicodedata.normalize("NFKD", name.strip().lower().replace(" ", "_").replace("-", "_"))
    return folded.encode("ascii", "ignore").decode()


def risk_headers(names: list[str]) -> list[str]:
    """Plain headers of a risk-zoning file; the first that looks like a municipality code becomes ``cod_municipio_ibge``."""
    plain = [plain_header(n) for n in names]
    code = next((i for i, n in enumerate(plain) if any(part in n for part in CODE_HEADERS)), None)
    return [CODE_COLUMN if i == code else n for i, n in enumerate(plain)]


@dataclass(frozen=True)
class Layout:
    """How one source publishes its files: columns of the landed table, other names of these, separator, null texts."""

    columns: tuple[str, ...]
    aliases: dict[str, str] = field(default_factory=dict)
    sep: str = ";"
    nulls: tuple[str, ...] = ("",)
    headers: Callable[[list[str]], list[str]] = lambda names: [plain_header(n) for n in names]

    def names(self, header: list[str]) -> list[str]:
        """Landed names for the header of a file; names that the layout doesn't know stay plain."""
        return [self.aliases.get(n, n) for n in self.headers(header)]


LINE = ("source_file", "line_no")
LAYOUTS = {
    "zarc_risk": Layout(
        ("geocodigo", "municipio", "uf", "nome_cultura", "cod_solo", "grupo", "safra_ini", "portaria", *(f"dec{i}" for i in range(1, 37))),
        {CODE_COLUMN: "geocodigo"}, headers=risk_headers,
    ),
    "conab_levantamento": Layout((
        "dataset", "ano_agricola", "dsc_safra_previsao", "uf", "produto", "area_plantada_mil_ha", "producao_mil_t", "produtividade_mil_ha_mil_t",
    )),
    "conab_precos": Layout((
        "dataset", "produto", "uf", "nom_municipio", "cod_ibge", "ano", "mes", "semana", "data_inicial_final_semana", "valor_produto_kg",
        "dsc_nivel_comercializacao",
    )),
    "rnc_cultivares": Layout((
        "cultivar", "nome_comum", "grupo_especie", "situacao", "mantenedor", "nr_formulario", "nr_registro", "data_registro", "data_validade",
    ), sep=",", nulls=NULL_TOKENS),
    "agrofit_produtos": Layout((
        "nr_registro", "marca_comercial", "ingrediente_ativo", "titular_de_registro", "classe", "situacao", "cultura", "praga_nome_comum",
    )),
    "sipeagro_estabelecimentos": Layout((
        "unidade_da_federacao", "municipio", "numero_registro_estabelecimento", "status_do_registro", "cnpj", "razao_social", "nome_fantasia",
        "area_atuacao", "atividade", "classificacao",
    )),
    "sigef_producao": Layout((
        "ds_safra", "ds_especie", "ds_categoria", "ds_cultivar", "ds_municipio", "ds_uf", "ds_status", "dt_plantio", "dt_colheita", "nr_area",
        "nr_producao_bruta", "nr_producao_est",
    ), {
        "safra": "ds_safra", "especie": "ds_especie", "categoria": "ds_categoria", "cultivar": "ds_cultivar", "municipio": "ds_municipio",
        "uf": "ds_uf", "status": "ds_status", "data_do_plantio": "dt_plantio", "data_de_colheita": "dt_colheita", "area": "nr_area",
        "producao_bruta": "nr_producao_bruta", "producao_estimada": "nr_producao_est",
    }),
    "sigef_reserva": Layout((
        "tipoperiodo", "periodo", "areatotal", "municipio", "uf", "especie", "cultivar", "areaplantada", "areaestimada", "quantreservada",
        "dataplantio",
    ), {"dataplantia": "dataplantio"}),
    "ndvi_safra": Layout(("codigo_ibge", "ano", "ndvi_max_safra", "ndvi_mean_safra"), sep=","),
}

#: One schema for seed files: landed columns of each dataset under their common names.
SEED_SCHEMAS = {
    "campos_producao": ("sigef_producao", {
        "safra": "ds_safra", "especie": "ds_especie", "categoria": "ds_categoria", "cultivar_raw": "ds_cultivar", "municipio": "ds_municipio",
        "uf": "ds_uf", "status": "ds_status", "data_plantio": "dt_plantio", "data_colheita": "dt_colheita", "area_ha": "nr_area",
        "producao_bruta_t": "nr_producao_bruta", "producao_est_t": "nr_producao_est",
    }),
    "reserva_semente": ("sigef_reserva", {
        "tipo_periodo": "tipoperiodo", "periodo": "periodo", "area_total_ha": "areatotal", "municipio": "municipio", "uf": "uf",
        "especie": "especie", "cultivar_raw": "cultivar", "area_plantada_ha": "areaplantada", "area_estimada_ha": "areaestimada",
        "quantidade_reservada_t": "quantreservada", "data_plantio": "dataplantio",
    }),
}


def _by_header(spark: SparkSession, folder: str, sep: str, names: Callable[[list[str]], list[str]]) -> list[DataFrame]:
    """One frame for each different header below folder, its columns named by names(header)."""
    groups: dict[tuple[bool, tuple[str, ...]], list[str]] = {}
    for path in list_files(spark, folder):
        groups.setdefault(read_header(spark, path, sep), []).append(path)
    return [read_files(spark, paths, names(list(header)), sep, packed) for (packed, header), paths in groups.items()]


def read_layout(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """All rows of the files below folder, with the layout's columns and the line key; repeated rows stay."""
    texts = [*layout.columns, "source_file"]

    def conformed(df: DataFrame) -> DataFrame:
        value = lambda c, nulls: F.when(~F.col(c).isin(*nulls), F.col(c)) if c in df.columns else F.lit(None).cast("string")
        return df.select(
            *[value(c, ("",) if c == "source_file" else layout.nulls).alias(c) for c in texts],
            (F.col("line_no") if "line_no" in df.columns else F.lit(None)).cast("long").alias("line_no"),
        )

    parts = _by_header(spark, folder, layout.sep, layout.names)
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in texts) + ", line_no long")
    return reduce(DataFrame.unionByName, map(conformed, parts))


def read_risk_files(spark: SparkSession, folder: str) -> DataFrame:
    """Risk-zoning files under plain headers, every column as text; see :func:`risk_headers`."""
    parts = _by_header(spark, folder, ";", risk_headers)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in rows.columns])


def read_seed_files(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Seed-production and saved-seed files (a folder for each dataset of SEED_SCHEMAS) under one schema."""
    common = list(dict.fromkeys(name for _, names in SEED_SCHEMAS.values() for name in names))

    def dataset(name: str) -> DataFrame:
        source, names = SEED_SCHEMAS[name]
        rows = read_layout(spark, folders[name], LAYOUTS[source])
        return rows.select(
            F.lit(name).alias("dataset"), *LINE, *[(F.col(names[c]) if c in names else F.lit(None).cast("string")).alias(c) for c in common]
        )

    return reduce(DataFrame.unionByName, map(dataset, folders))
