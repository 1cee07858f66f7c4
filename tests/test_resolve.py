import unicodedata

from lavoura.operators.dimensions import upsert_dim_crop
from lavoura.operators.resolve import grow_crop_lookup, resolve_crop_names, resolve_survey_categories
from lavoura.plans.lake import Landing
from lavoura.plans.tables import CROP_NAME_COLUMNS


def resolve(spark, names, dim_df):
    df = spark.createDataFrame([(n,) for n in names], "raw string")
    return {r["raw"]: r["id_cultura"] for r in resolve_crop_names(df, dim_df).collect()}


def test_fixture_examples(spark):
    dim = spark.createDataFrame([(1, "soja"), (2, "milho"), (3, "cana-de-açúcar")], "id_cultura int, nome_padronizado string")
    got = resolve(spark, ["SOJA", "Cana de Acucar", "Milho Verdin", "Arroz"], dim)
    assert got == {"SOJA": 1, "Cana de Acucar": 3, "Milho Verdin": 2, "Arroz": None}


def test_boundary_examples(spark):
    dim = upsert_dim_crop(spark)
    names = ["Glycine max (L.) Merr.", "Avena strigosa", "Saccharum spp.", "cana", "soja,", "  ", "strigosa", "soja"]
    got = resolve(spark, names, dim)
    assert [got[n] for n in names] == [1, None, 5, 5, None, None, None, 1]


# Words that decide which seeded crop a landed text names; the first row with a word in the text answers.
SOYA, CORN, WHEAT, COTTON, CANE = 1, 2, 3, 4, 5
CROP_WORDS = (
    (SOYA, "soja", "glycine"), (CORN, "milho", "zea"), (WHEAT, "trigo", "triticum"), (COTTON, "algodao", "gossypium"), (CANE, "cana", "saccharum"),
)


def test_landed_names_get_the_crop_that_they_name(spark, sf01):
    names = set()
    for table, col in CROP_NAME_COLUMNS:
        names |= {r[0] for r in spark.read.parquet(f"{sf01}/{table}.parquet").select(col).distinct().collect() if r[0]}
    got = resolve(spark, sorted(names), upsert_dim_crop(spark))
    for name, crop in got.items():
        words = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode().lower().replace("-", " ").split()
        named = [k for k, *keys in CROP_WORDS if set(keys) & set(words)]
        assert crop == (min(named) if named else None), name


def test_odd_spellings(spark):
    # made-up spellings
    want = {"Milho  safrinha": 2, "soja-": 1, "_trigo_": 3, "ALGODÃO": 4, "algodao herbaceo": 4, "Cana": 5, "de": 5, "trigo mourisco": 3, "milhos": None, "Trigo/Soja": None, "Trigo Soja": 1}
    assert resolve(spark, [*want], upsert_dim_crop(spark)) == want


def test_stored_lookup_matches_only_new_texts(spark, scratch):
    dim, table = upsert_dim_crop(spark), f"{scratch}/names"
    texts = lambda *names: spark.createDataFrame([(n,) for n in names], "raw string")
    stored = lambda: sorted((r.raw, r.id_cultura, r.cultura) for r in spark.read.parquet(f"{table}/*").collect())
    grow_crop_lookup(texts("Soja", "Pera", None, "Soja"), dim, table)
    first = spark.read.parquet(f"{table}/*").inputFiles()
    assert stored() == [("Pera", None, "pera"), ("Soja", 1, "soja")]
    grow_crop_lookup(texts("Pera", "Soja", None), dim, table)
    assert spark.read.parquet(f"{table}/*").inputFiles() == first
    got = grow_crop_lookup(texts("Soja", "Milho Verde"), dim, table)
    assert stored() == sorted((r.raw, r.id_cultura, r.cultura) for r in got.collect()) == [("Milho Verde", 2, "milho verde"), ("Pera", None, "pera"), ("Soja", 1, "soja")]
    assert grow_crop_lookup(texts(None), dim, f"{scratch}/none").count() == 0


def test_lookups_of_one_query_each_have_their_texts(spark, scratch):
    dim, names = upsert_dim_crop(spark), [spark.createDataFrame([(n,)], "raw string") for n in ("Soja", "Milho", "Trigo")]
    lookups = [(n, grow_crop_lookup(n, dim, f"{scratch}/names")) for n in names]
    joined = [n.join(found, "raw", "left") for n, found in lookups]
    assert sorted(r.id_cultura for r in joined[0].union(joined[1]).union(joined[2]).collect()) == [1, 2, 3]


def test_lines_landed_between_two_jobs_get_their_crop(spark, sf001, scratch):
    schema = spark.read.parquet(f"{sf001}/zarc_risk.parquet").schema
    ids = lambda: {r.raw: r.id_cultura for r in Landing.of(spark, scratch).crop_lookup("zarc_risk", "nome_cultura").collect()}
    line = lambda name: spark.createDataFrame([tuple(name if f.name == "nome_cultura" else None for f in schema)], schema)
    line("Soja em teste").write.parquet(f"{scratch}/zarc_risk.parquet")
    assert ids()["Soja em teste"] == 1
    line("Trigo em teste").write.mode("append").parquet(f"{scratch}/zarc_risk.parquet")
    assert (ids()["Soja em teste"], ids()["Trigo em teste"]) == (1, 3)


def test_survey_categories(spark):
    cats = spark.createDataFrame(
        [(51001, "Soja (em grão)"), (51002, "Milho (em grão)"), (51003, "Cana-de-açúcar"), (51000, "Cana de açúcar"), (50999, "Milho verde (espiga)"), (50000, "Farelo (soja)")],
        "categoria_id int, categoria_nome string",
    )
    got = {r[0]: r[1] for r in resolve_survey_categories(cats, ("soja", "milho", "trigo", "algodao", "cana-de-acucar")).collect()}
    assert got == {"soja": 51001, "milho": 50999, "trigo": 40127, "algodao": 40100, "cana-de-acucar": 51003}
