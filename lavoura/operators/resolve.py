"""Resolving raw names and codes to dimension ids.

Crop names are matched once per distinct raw text, never per row: the
distinct names (a partial aggregate, so a dominant crop costs nothing
extra) are matched against the crop dimension with equi-joins on word
n-grams, and the resulting small lookup is joined back to the facts.  Lookups
are stored tables without join hints, so Spark knows their size in bytes and
decides by it whether to broadcast them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import normalize_text, trim_ws
from ..session import materialize
from ..sources.lakehouse import exists, subfolders

# Botanical names and the common crop name they stand for, tried in order.
CROP_SYNONYMS = (
    ("glycine max", "soja"),
    ("zea mays", "milho"),
    ("triticum aestivum", "trigo"),
    ("gossypium hirsutum", "algodao"),
    ("avena strigosa", "aveia"),
    ("avena sativa", "aveia"),
    ("saccharum", "cana-de-acucar"),
)


def crop_key(col: Column) -> Column:
    """Matching form of a crop name: folded, lower-cased, trimmed, ``-``/``_`` as spaces."""
    return F.translate(normalize_text(col), "-_", "  ")


def _with_synonyms(key: Column, synonyms=CROP_SYNONYMS) -> Column:
    expr = None
    for botanical, common in synonyms:
        target = F.translate(F.lit(common), "-_", "  ")
        cond = key.contains(botanical)
        expr = F.when(cond, target) if expr is None else expr.when(cond, target)
    return key if expr is None else expr.otherwise(key)


def _ngrams(key: Column, max_len: Column | int | None) -> Column:
    """All contiguous runs of space-separated tokens of ``key`` (as text).

    ``' ' + a + ' '`` contains ``' ' + b + ' '`` exactly when the tokens of
    ``b`` are a contiguous run of the tokens of ``a``, so containment of
    space-padded names becomes equality with one of these runs.
    """
    tokens = F.split(key, " ", -1)
    n = F.size(tokens)
    cap = n if max_len is None else F.least(n, F.lit(max_len) if isinstance(max_len, int) else max_len)
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), n),
            lambda s: F.transform(
                F.sequence(F.lit(1), F.least(cap, n - s + 1)),
                lambda ln: F.array_join(F.slice(tokens, s, ln), " "),
            ),
        )
    )


def resolve_crop_names(names: DataFrame, dim_crop: DataFrame, synonyms=CROP_SYNONYMS,
                       longest: int | None = None) -> DataFrame:
    """Map each distinct raw crop text of column ``raw`` to an ``id_cultura``.

    First rule that answers wins: blank gives null; text equal to a
    dimension name gives its id; otherwise the matching form (with a
    botanical synonym replacing the whole name) is compared with each
    dimension name, and the lowest id whose space-padded name contains, or
    is contained in, the space-padded matching form wins.
    """
    distinct = names.select("raw").where(F.col("raw").isNotNull()).distinct()
    # folded in a step of its own: the synonym rules read it several times
    keyed = distinct.select("raw", crop_key(F.col("raw")).alias("folded")).select("raw", _with_synonyms(F.col("folded"), synonyms).alias("key"))

    dim = dim_crop.select("id_cultura", "nome_padronizado", crop_key(F.col("nome_padronizado")).alias("dkey"))
    if longest is None:
        longest = longest_crop_name(dim_crop)

    exact = dim.groupBy(F.col("nome_padronizado").alias("raw")).agg(F.min("id_cultura").alias("exact_id"))
    forward = (
        keyed.select("raw", F.explode(_ngrams(F.col("key"), longest)).alias("g"))
        .join(dim.select(F.col("dkey").alias("g"), "id_cultura"), "g")
        .select("raw", "id_cultura")
    )
    backward = (
        keyed.select("raw", F.col("key").alias("g"))
        .join(dim.select(F.explode(_ngrams(F.col("dkey"), None)).alias("g"), "id_cultura"), "g")
        .select("raw", "id_cultura")
    )
    fuzzy = forward.unionByName(backward).groupBy("raw").agg(F.min("id_cultura").alias("fuzzy_id"))
    return (
        keyed.join(exact, "raw", "left")
        .join(fuzzy, "raw", "left")
        .select(
            "raw",
            F.when(trim_ws(F.col("raw")) == "", F.lit(None))
            .otherwise(F.coalesce("exact_id", "fuzzy_id"))
            .cast("int")
            .alias("id_cultura"),
        )
    )


def longest_crop_name(dim_crop: DataFrame) -> int:
    """Number of words of the longest crop name in the dimension (at least 1)."""
    words = F.size(F.split(crop_key(F.col("nome_padronizado")), " ", -1))
    return dim_crop.agg(F.max(words).alias("m")).first()["m"] or 1


def crop_lookup(names: DataFrame, dim_crop: DataFrame, longest: int | None = None) -> DataFrame:
    """Stored lookup ``raw`` to (``id_cultura``, normalised ``cultura``) for distinct raw texts."""
    return materialize(_with_text(resolve_crop_names(names, dim_crop, longest=longest)))


def _with_text(resolved: DataFrame) -> DataFrame:
    return resolved.withColumn("cultura", normalize_text(F.col("raw")))


def dimension_digest(dim_crop: DataFrame) -> str:
    """A text that two crop dimensions share only if they have the same ids and names."""
    row = dim_crop.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id_cultura", "nome_padronizado").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def grow_crop_lookup(names: DataFrame, dim_crop: DataFrame, table: str) -> DataFrame:
    """The crop lookup kept in the folder ``table``, after matching the texts of ``names`` that it lacks.

    What a text stands for depends on the text and the dimension alone, so earlier matches stay right as long as
    ``table`` serves one dimension (see :func:`dimension_digest`). An anti-join finds the new texts, and only these are
    matched and added, in a subfolder of their own. Jobs that run at the same time may add a text twice, with equal rows.

    The result names the subfolders that it reads. Spark takes two scans of one path for the same, even if files came between
    them, and would reuse a lookup from before.
    """
    spark = dim_crop.sparkSession

    def stored() -> DataFrame | None:
        parts = [f"{table}/{name}" for name in subfolders(spark, table) if exists(spark, f"{table}/{name}/_SUCCESS")]
        return spark.read.schema("raw string, id_cultura int, cultura string").parquet(*parts).distinct() if parts else None

    new, known = names.select("raw").where(F.col("raw").isNotNull()).distinct(), stored()
    if known is not None:
        new = new.join(known.select("raw"), "raw", "left_anti")
        if new.isEmpty():
            return known
    _with_text(resolve_crop_names(new, dim_crop)).coalesce(1).write.parquet(f"{table}/{uuid.uuid4().hex}")
    return stored()


def attach_crop_id(
    df: DataFrame,
    raw_col: str,
    dim_crop: DataFrame,
    out: str = "id_cultura",
    names: DataFrame | None = None,
    text_out: str | None = None,
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``id_cultura`` for the raw crop text in ``raw_col``; rows are never added or lost.

    The lookup is built from the distinct raw texts of ``names`` (column
    ``raw``; by default the texts of ``df``), so crop matching and text
    normalisation run once per distinct text rather than once per row.
    With ``text_out`` the normalised crop text is attached as well.  A
    prepared ``lookup`` (see :func:`crop_lookup`) is used as given.
    """
    if lookup is None:
        names = df.select(F.col(raw_col).alias("raw")) if names is None else names
        lookup = crop_lookup(names, dim_crop)
    lookup = lookup.select(F.col("raw").alias("__craw"), F.col("id_cultura").alias(out), F.col("cultura").alias("__ctext"))
    joined = df.join(lookup, df[raw_col] == lookup["__craw"], "left").drop("__craw")
    if text_out is None:
        return joined.drop("__ctext")
    return joined.withColumnRenamed("__ctext", text_out)


def municipality_code_key(col: Column) -> Column:
    """First seven characters of the trimmed code text."""
    t = trim_ws(col)
    return F.when(F.length(t) >= 7, F.substring(t, 1, 7))


def municipality_code_lookup(dim_mun: DataFrame) -> DataFrame:
    """Lookup from the 7-character code to the municipality id."""
    return dim_mun.select(F.col("codigo_ibge").alias("__code"), F.col("id_municipio").alias("__mid"))


def attach_municipality_by_code(df: DataFrame, code_col: str, dim_mun: DataFrame, out: str = "id_municipio",
                                lookup: DataFrame | None = None) -> DataFrame:
    """Left-join the municipality id whose code equals the first 7 characters of ``code_col``.

    A prepared ``lookup`` (see :func:`municipality_code_lookup`) is used as given.
    """
    lookup = municipality_code_lookup(dim_mun) if lookup is None else lookup
    keyed = df.withColumn("__key", municipality_code_key(F.col(code_col)))
    joined = keyed.join(lookup, keyed["__key"] == lookup["__code"], "left").drop("__key", "__code")
    return joined.withColumnRenamed("__mid", out)


def municipality_name_lookup(dim_mun: DataFrame) -> DataFrame:
    """Stored lookup from (lower-cased trimmed name, state) to the highest municipality id."""
    return materialize(
        dim_mun.groupBy(F.lower(trim_ws(F.col("nome"))).alias("__name"), F.col("uf").alias("__uf")).agg(
            F.max("id_municipio").alias("__id")
        )
    )


def attach_municipality_by_name(
    df: DataFrame, name_col: str, state_col: str, dim_mun: DataFrame, out: str = "id_municipio",
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Left-join the municipality id by (trimmed lower-cased name, trimmed upper-cased state).

    Accents matter and case does not; a null part gives null.  When several
    municipalities share a key the highest id wins.  A prepared ``lookup``
    (see :func:`municipality_name_lookup`) is used as given.
    """
    lookup = municipality_name_lookup(dim_mun) if lookup is None else lookup
    keyed = df.withColumn("__kname", F.lower(trim_ws(F.col(name_col)))).withColumn(
        "__kuf", F.upper(trim_ws(F.col(state_col)))
    )
    joined = keyed.join(
        lookup, (keyed["__kname"] == lookup["__name"]) & (keyed["__kuf"] == lookup["__uf"]), "left"
    )
    return joined.withColumnRenamed("__id", out).drop("__kname", "__kuf", "__name", "__uf")


def attach_maintainer(df: DataFrame, name_col: str, dim_maint: DataFrame, out: str = "id_mantenedor") -> DataFrame:
    """Left-join the maintainer id by exact trimmed name (case and accents matter)."""
    lookup = dim_maint.select(F.col("nome").alias("__mname"), F.col("id_mantenedor").alias(out))
    keyed = df.withColumn("__mkey", trim_ws(F.col(name_col)))
    return keyed.join(lookup, keyed["__mkey"] == lookup["__mname"], "left").drop("__mkey", "__mname")


# Survey category ids of crops that no category name contains.
CONFIGURED_CATEGORIES = {"soja": 40124, "milho": 40122, "trigo": 40127, "algodao": 40100, "cana-de-acucar": 40111}


def resolve_survey_categories(categories: DataFrame, crops: list[str] | tuple[str, ...], configured: dict[str, int] = CONFIGURED_CATEGORIES) -> DataFrame:
    """Map each crop name to the smallest survey category id whose name contains it, else to its configured id.

    ``categories`` has ``categoria_id`` and ``categoria_nome``; names are
    normalised and cut before the first ``(``; hyphens count.  One aggregate computes a conditional
    minimum per crop, so no join or pairing of rows is needed.
    """
    cut = trim_ws(F.substring_index(normalize_text(F.col("categoria_nome")), "(", 1))
    cats = categories.select("categoria_id", cut.alias("cut"))
    mins = cats.agg(
        *[
            F.coalesce(F.min(F.when(F.col("cut").contains(c), F.col("categoria_id"))), F.lit(configured.get(c)).cast("int")).alias(f"c{i}")
            for i, c in enumerate(crops)
        ]
    )
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(crops))
    return mins.select(F.expr(f"stack({len(crops)}, {pairs}) as (cultura, categoria_id)")).select(
        "cultura", F.col("categoria_id").cast("int").alias("categoria_id")
    )
