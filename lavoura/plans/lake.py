"""Access to one landing root: raw tables and the shared dimensions.

A :class:`Landing` is created per job.  The small dimensions are built once
per landing and checkpointed to the shared checkpoint folder so that every
fact that joins them reads the same ids without recomputing them.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dimensions import SEED_CROPS, build_municipality_dimension, upsert_dim_crop, upsert_dim_maintainer
from ..operators.resolve import dimension_digest, grow_crop_lookup, municipality_code_lookup, municipality_name_lookup
from ..session import materialize, shared_dir
from ..sources.landed import LINE_KEY, distinct_lines, read_raw
from ..sources.layouts import LAYOUTS

# Raw crop-name columns of every landed source.
CROP_NAME_COLUMNS = (
    ("zarc_risk", "nome_cultura"),
    ("conab_levantamento", "produto"),
    ("conab_precos", "produto"),
    ("rnc_cultivares", "nome_comum"),
    ("agrofit_produtos", "cultura"),
    ("sigef_producao", "ds_especie"),
    ("sigef_reserva", "especie"),
    ("sidra_responses", "categoria_nome"),
)


class Landing:
    """Landed raw tables under ``root`` plus the crop and municipality dimensions.

    ``Landing.of(spark, root)`` is made anew for every job, so its lookups
    are built from the same landed data that the job reads.
    """

    @classmethod
    def of(cls, spark: SparkSession, root: str, crops: tuple[str, ...] = SEED_CROPS) -> "Landing":
        return cls(spark, root, crops)

    def __init__(self, spark: SparkSession, root: str, crops: tuple[str, ...] = SEED_CROPS,
                 dim_cultura: DataFrame | None = None, dim_municipio: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self._lookups: dict = {}
        self.crops = crops
        if dim_cultura is not None:
            self.__dict__["dim_cultura"] = dim_cultura
        if dim_municipio is not None:
            self.__dict__["dim_municipio"] = dim_municipio

    def raw(self, name: str) -> DataFrame:
        """The landed table as stored; columns of its layout that it lacks are null."""
        df = read_raw(self.spark, self.root, name)
        return df.withColumns({c: F.lit(None).cast("string") for c in self._lacking(name, df)})

    def _lacking(self, name: str, df: DataFrame) -> list[str]:
        return [c for c in LAYOUTS[name].columns if c not in df.columns] if name in LAYOUTS else []

    def absent(self, name: str) -> tuple[str, ...]:
        """Columns of the layout of a line table that the landed table lacks."""
        return tuple(self._lacking(name, read_raw(self.spark, self.root, name)))

    def lines(self, name: str, columns: list[str] | None = None) -> DataFrame:
        """The landed line table with repeated copies of a line counted once."""
        df = self.raw(name)
        return distinct_lines(df if columns is None else df.select(*dict.fromkeys([*columns, *LINE_KEY])))

    def crop_texts(self, name: str, column: str) -> DataFrame:
        """Raw crop texts of one landed column (as ``raw``), straight from the scan.

        Copies of a line carry the same text, so the distinct texts can be
        taken without first removing copies.
        """
        return self.raw(name).select(F.col(column).alias("raw"))

    def crop_lookup(self, name: str, column: str) -> DataFrame:
        """Crop lookup that covers the distinct raw texts of one landed column.

        All jobs of a cluster share one stored lookup for each crop dimension; only texts that no job has seen are matched.
        """
        key = (name, column)
        if key not in self._lookups:
            self._lookups[key] = grow_crop_lookup(self.crop_texts(name, column), self.dim_cultura, self.crop_names_table)
        return self._lookups[key]

    def with_crop_names(self, *sources: str) -> "Landing":
        """This landing, after matching the crop texts of several sources in one go; jobs that read more than one source begin with it."""
        columns = [(name, column) for name, column in CROP_NAME_COLUMNS if name in sources]
        if columns:
            texts = reduce(DataFrame.unionByName, (self.crop_texts(*key) for key in columns))
            self._lookups |= dict.fromkeys(columns, grow_crop_lookup(texts, self.dim_cultura, self.crop_names_table))
        return self

    @cached_property
    def crop_names_table(self) -> str:
        """Folder of the stored crop lookup for this landing's crop dimension."""
        return f"{shared_dir(self.spark).rstrip('/')}/lavoura-crop-names/{dimension_digest(self.dim_cultura)}"

    @cached_property
    def municipality_codes(self) -> DataFrame:
        """Code-to-id lookup of the municipality dimension."""
        return municipality_code_lookup(self.dim_municipio)

    @cached_property
    def municipality_names(self) -> DataFrame:
        """(name, state)-to-id lookup of the municipality dimension, stored once."""
        return municipality_name_lookup(self.dim_municipio)

    @cached_property
    def dim_cultura(self) -> DataFrame:
        """Crop dimension seeded with :data:`SEED_CROPS` (ids 1..n in list order)."""
        return materialize(upsert_dim_crop(self.spark, self.crops))

    @cached_property
    def dim_mantenedor(self) -> DataFrame:
        """Variety-maintainer dimension from every registration line."""
        return materialize(upsert_dim_maintainer(self.lines("rnc_cultivares", ["mantenedor"])))

    @cached_property
    def dim_municipio(self) -> DataFrame:
        """Municipality dimension decoded from the official list."""
        return materialize(build_municipality_dimension(self.raw("municipios_ibge")))
