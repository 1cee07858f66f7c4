"""Shared pieces of the DuckDB reference SQL kept beside the jobs.

The reference SQL states, in plain SQL over the landed tables (each
registered as a view under its table name), what some jobs return; tests
compare the jobs with it.  These fragments keep the repeated expressions
(white-space trimming, the municipality dimension, number patterns) the same
everywhere.
"""

# Characters Python's str.isspace() treats as white space, as an RE2 class.
WS_CLASS = r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def wtrim(expr: str) -> str:
    """SQL trimming leading and trailing white space of ``expr``."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


# The municipality dimension: ids 1, 2, ... in ascending code order.
DIM_MUNICIPIO = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS id_municipio, CAST(id AS VARCHAR) AS codigo_ibge, nome,
       upper(coalesce(nullif(microrregiao.mesorregiao.uf.sigla, ''),
                      nullif(regiao_imediata.regiao_intermediaria.uf.sigla, ''), 'XX')) AS uf
FROM municipios_ibge
"""


def code_key(expr: str) -> str:
    """First seven characters of the trimmed code text (null when shorter)."""
    t = wtrim(expr)
    return f"CASE WHEN length({t}) >= 7 THEN substr({t}, 1, 7) END"


DECIMAL_POINT_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def decimal_point(expr: str) -> str:
    """Plain decimal text to double; anything else null."""
    t = wtrim(expr)
    return f"CASE WHEN regexp_full_match({t}, '{DECIMAL_POINT_RE}') THEN CAST({t} AS DOUBLE) END"


def total(expr: str) -> str:
    return f"sum(CAST({expr} AS DOUBLE))"


def mean(expr: str) -> str:
    return f"avg(CAST({expr} AS DOUBLE))"


# Every position of the parallel daily arrays of every weather body.
WEATHER_DAYS = """
WITH b AS (
  SELECT response_id, codigo_ibge, fetched_at,
         CAST(json_extract(body, '$.daily.time') AS VARCHAR[]) AS t,
         CAST(json_extract(body, '$.daily.precipitation_sum') AS DOUBLE[]) AS p,
         CAST(json_extract(body, '$.daily.temperature_2m_max') AS DOUBLE[]) AS tmax,
         CAST(json_extract(body, '$.daily.temperature_2m_min') AS DOUBLE[]) AS tmin,
         CAST(json_extract(body, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS tmean
  FROM open_meteo_responses)
SELECT response_id, CAST(i - 1 AS INTEGER) AS i, codigo_ibge, fetched_at, t[i] AS dia,
       p[i] AS precipitation_sum, tmax[i] AS temperature_2m_max, tmin[i] AS temperature_2m_min,
       tmean[i] AS temperature_2m_mean
FROM b, generate_series(1, len(b.t)) g(i)
WHERE b.t IS NOT NULL
"""

# One weather row per municipality and day: the latest fetch wins, ties to the higher response id.
WEATHER_FACT = f"""
WITH d AS ({WEATHER_DAYS}),
dim AS ({DIM_MUNICIPIO}),
typed AS (
  SELECT d.*, CASE WHEN regexp_full_match({wtrim('dia')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(TRY_STRPTIME({wtrim('dia')}, '%Y-%m-%d') AS DATE) END AS data,
         dim.id_municipio
  FROM d LEFT JOIN dim ON dim.codigo_ibge = {code_key('d.codigo_ibge')}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_municipio, data ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM typed WHERE data IS NOT NULL AND id_municipio IS NOT NULL)
SELECT id_municipio, data, precipitation_sum AS precipitacao_total_mm, temperature_2m_max AS temp_max_c,
       temperature_2m_min AS temp_min_c, temperature_2m_mean AS temp_media_c,
       CAST(NULL AS DOUBLE) AS umidade_media, 'OPEN-METEO' AS estacao_id
FROM ranked WHERE rn = 1
"""


def quotes_stripped(expr: str) -> str:
    """``expr`` without one wrapping pair of the same quote character."""
    return (
        f"CASE WHEN length({expr}) >= 2 AND ((left({expr}, 1) = '''' AND right({expr}, 1) = '''') "
        f"OR (left({expr}, 1) = '\"' AND right({expr}, 1) = '\"')) THEN substr({expr}, 2, length({expr}) - 2) "
        f"ELSE {expr} END"
    )


def blank_null(expr: str) -> str:
    return f"nullif({wtrim(expr)}, '')"


def scrubbed(expr: str) -> str:
    """Variety-name scrubbing: trim, unquote, drop short tags and debris, fix escaped quotes, trim."""
    s = quotes_stripped(wtrim(expr))
    s = f"regexp_replace({s}, '<[^>]{{0,30}}>', '', 'g')"
    s = f"regexp_replace({s}, '</\\\\+>', '', 'g')"
    s = f"regexp_replace({s}, '\\\\+''', '''', 'g')"
    return blank_null(s)


def integer(expr: str) -> str:
    t = wtrim(expr)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.0*)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def day_first_date(expr: str) -> str:
    t = wtrim(expr)
    return (
        f"coalesce(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(TRY_STRPTIME({t}, '%d/%m/%Y') AS DATE) END, "
        f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(TRY_STRPTIME({t}, '%Y-%m-%d') AS DATE) END)"
    )


def r2(expr: str) -> str:
    return f"(floor(({expr}) * 100 + 0.5) / 100)"


SECTOR_PATTERN = "EMBRAPA|UNIVERSIDADE|INSTITUTO|EPAGRI|PESAGRO|IAPAR|SECRETARIA|FACULDADE"


def sector(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NULL THEN 'Nulo' "
        f"WHEN regexp_matches(strip_accents(upper({expr})), '{SECTOR_PATTERN}') THEN 'Público' ELSE 'Privado' END"
    )


# Fertiliser establishments: trimmed, matched to municipalities by name and state, first line per number.
FERTILIZER_SITES = f"""
WITH l AS (SELECT DISTINCT ON (source_file, line_no) * FROM sipeagro_estabelecimentos),
dim AS ({DIM_MUNICIPIO}),
names AS (SELECT lower({wtrim('nome')}) AS k, uf, max(id_municipio) AS id FROM dim GROUP BY 1, 2),
c AS (
  SELECT source_file, line_no, {wtrim('unidade_da_federacao')} AS uf, {wtrim('municipio')} AS municipio,
         {wtrim('numero_registro_estabelecimento')} AS nr_registro_estabelecimento,
         {wtrim('status_do_registro')} AS status_registro, {wtrim('cnpj')} AS cnpj,
         {wtrim('razao_social')} AS razao_social, {wtrim('nome_fantasia')} AS nome_fantasia,
         {wtrim('area_atuacao')} AS area_atuacao, {wtrim('atividade')} AS atividade,
         {wtrim('classificacao')} AS classificacao
  FROM l),
j AS (SELECT c.*, names.id AS id_municipio FROM c LEFT JOIN names ON names.k = lower(c.municipio) AND names.uf = upper(c.uf)),
r AS (SELECT *, row_number() OVER (PARTITION BY nr_registro_estabelecimento ORDER BY source_file, line_no) AS rn FROM j)
SELECT uf, municipio, nr_registro_estabelecimento, status_registro, cnpj, razao_social, nome_fantasia, area_atuacao,
       atividade, classificacao, CAST(id_municipio AS INTEGER) AS id_municipio
FROM r WHERE rn = 1
"""

ACTIVE_ESTABLISHMENTS = f"""
SELECT uf, count(*) FILTER (WHERE upper(status_registro) LIKE '%ATIVO%') AS ativos
FROM ({FERTILIZER_SITES}) f WHERE uf IS NOT NULL GROUP BY uf
"""

MONTHLY_RAIN = f"""
SELECT id_municipio, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
       {total('precipitacao_total_mm')} AS chuva_mm
FROM ({WEATHER_FACT}) w GROUP BY 1, 2, 3
"""


def normalized(expr: str) -> str:
    """Accent- and case-folded text (``ª``/``º`` read as ``a``/``o``)."""
    return wtrim(f"lower(strip_accents(replace(replace({expr}, 'ª', 'a'), 'º', 'o')))")


def crop_match_key(expr: str) -> str:
    return f"replace(replace({normalized(expr)}, '-', ' '), '_', ' ')"


CROP_DIM = (
    "SELECT * FROM (VALUES (1, 'soja'), (2, 'milho'), (3, 'trigo'), (4, 'algodao'), (5, 'cana-de-acucar')) "
    "t(id_cultura, nome_padronizado)"
)

CROP_SYNONYM_CASE = (
    "CASE WHEN contains({k}, 'glycine max') THEN 'soja' WHEN contains({k}, 'zea mays') THEN 'milho' "
    "WHEN contains({k}, 'triticum aestivum') THEN 'trigo' WHEN contains({k}, 'gossypium hirsutum') THEN 'algodao' "
    "WHEN contains({k}, 'avena strigosa') THEN 'aveia' WHEN contains({k}, 'avena sativa') THEN 'aveia' "
    "WHEN contains({k}, 'saccharum') THEN 'cana de acucar' ELSE {k} END"
)


def crop_ids(names_sql: str) -> str:
    """(raw, id_cultura, cultura) for the distinct non-null raw crop texts of ``names_sql`` (column ``raw``)."""
    key = CROP_SYNONYM_CASE.format(k=crop_match_key("raw"))
    return f"""
SELECT k.raw, CAST(CASE WHEN {wtrim('k.raw')} = '' THEN NULL ELSE coalesce(e.eid, m.fid) END AS INTEGER) AS id_cultura,
       {normalized('k.raw')} AS cultura
FROM (SELECT raw, {key} AS key FROM (SELECT DISTINCT raw FROM ({names_sql}) WHERE raw IS NOT NULL)) k
LEFT JOIN (SELECT nome_padronizado AS raw, min(id_cultura) AS eid FROM ({CROP_DIM}) GROUP BY 1) e ON e.raw = k.raw
LEFT JOIN (
  SELECT k2.raw, min(d.id_cultura) AS fid
  FROM (SELECT raw, {key} AS key FROM (SELECT DISTINCT raw FROM ({names_sql}) WHERE raw IS NOT NULL)) k2
  JOIN (SELECT id_cultura, {crop_match_key('nome_padronizado')} AS dkey FROM ({CROP_DIM})) d
    ON contains(' ' || k2.key || ' ', ' ' || d.dkey || ' ') OR contains(' ' || d.dkey || ' ', ' ' || k2.key || ' ')
  GROUP BY k2.raw) m ON m.raw = k.raw
"""


def decimal_comma(expr: str) -> str:
    t = wtrim(expr)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(,[0-9]+)?') THEN CAST(replace({t}, ',', '.') AS DOUBLE) END"


def integer_or_zero(expr: str) -> str:
    return f"coalesce({integer(expr)}, 0)"


def lines(table: str) -> str:
    return f"(SELECT DISTINCT ON (source_file, line_no) * FROM {table})"


PESTICIDES = f"""
WITH l AS {lines('agrofit_produtos')}, c AS ({crop_ids("SELECT cultura AS raw FROM agrofit_produtos")})
SELECT {wtrim('l.nr_registro')} AS nr_registro, {wtrim('l.marca_comercial')} AS marca_comercial,
       {wtrim('l.ingrediente_ativo')} AS ingrediente_ativo, {wtrim('l.titular_de_registro')} AS titular_registro,
       {wtrim('l.classe')} AS classe, {wtrim('l.situacao')} AS situacao, {wtrim('l.cultura')} AS cultura_raw,
       {wtrim('l.praga_nome_comum')} AS praga_comum, c.cultura, c.id_cultura
FROM l JOIN c ON c.raw = l.cultura WHERE c.id_cultura IS NOT NULL
"""

CROP_ESTIMATES = f"""
WITH l AS {lines('conab_levantamento')}, c AS ({crop_ids("SELECT produto AS raw FROM conab_levantamento")}),
x AS (
  SELECT {wtrim('l.dataset')} AS dataset, {wtrim('l.ano_agricola')} AS ano_agricola,
         {wtrim('l.dsc_safra_previsao')} AS safra, {wtrim('l.uf')} AS uf, c.cultura,
         {decimal_point('l.area_plantada_mil_ha')} AS area_plantada_mil_ha, {decimal_point('l.producao_mil_t')} AS producao_mil_t,
         {decimal_point('l.produtividade_mil_ha_mil_t')} AS produtividade_t_ha, c.id_cultura, CAST(NULL AS INTEGER) AS id_municipio
  FROM l JOIN c ON c.raw = l.produto)
SELECT * FROM x WHERE id_cultura IS NOT NULL AND cultura IS NOT NULL
  AND coalesce(area_plantada_mil_ha, 0) >= 0 AND coalesce(producao_mil_t, 0) >= 0 AND coalesce(produtividade_t_ha, 0) >= 0
"""


def prices(datasets: tuple[str, ...], weekly: bool, line: bool = False) -> str:
    listed = ", ".join(f"'{d}'" for d in datasets)
    extra = (f", {integer_or_zero('l.semana')} AS semana, {wtrim('l.data_inicial_final_semana')} AS data_referencia"
             if weekly else "") + (", l.source_file, l.line_no" if line else "")
    return f"""
WITH l AS {lines('conab_precos')}, c AS ({crop_ids("SELECT produto AS raw FROM conab_precos")}), dim AS ({DIM_MUNICIPIO}),
x AS (
  SELECT {wtrim('l.dataset')} AS dataset, c.cultura, {wtrim('l.uf')} AS uf, {integer_or_zero('l.ano')} AS ano,
         {integer_or_zero('l.mes')} AS mes, {decimal_comma('l.valor_produto_kg')} AS valor_kg,
         {wtrim('l.dsc_nivel_comercializacao')} AS nivel_comercializacao, {wtrim('l.cod_ibge')} AS cod_municipio_ibge,
         c.id_cultura, dim.id_municipio{extra}
  FROM l JOIN c ON c.raw = l.produto LEFT JOIN dim ON dim.codigo_ibge = {code_key('l.cod_ibge')}
  WHERE l.dataset IN ({listed}))
SELECT * FROM x WHERE id_cultura IS NOT NULL AND cultura IS NOT NULL AND ano > 1900 AND coalesce(valor_kg, 0) >= 0
"""


MONTHLY_PRICES = prices(("precos_uf_mensal", "precos_mun_mensal"), False)
WEEKLY_PRICES = prices(("precos_uf_semanal", "precos_mun_semanal"), True)

NAME_LOOKUP = f"SELECT lower({wtrim('nome')}) AS k, uf, max(id_municipio) AS id FROM ({DIM_MUNICIPIO}) GROUP BY 1, 2"

SEED_FIELDS = f"""
WITH l AS {lines('sigef_producao')}, c AS ({crop_ids("SELECT ds_especie AS raw FROM sigef_producao")}),
names AS ({NAME_LOOKUP}),
x AS (
  SELECT {wtrim('l.ds_safra')} AS safra, {wtrim('l.ds_especie')} AS especie, {wtrim('l.ds_categoria')} AS categoria,
         {wtrim('l.ds_cultivar')} AS cultivar_raw, {wtrim('l.ds_municipio')} AS municipio, {wtrim('l.ds_uf')} AS uf,
         {wtrim('l.ds_status')} AS status, c.cultura, {day_first_date('l.dt_plantio')} AS data_plantio,
         {day_first_date('l.dt_colheita')} AS data_colheita, {decimal_comma('l.nr_area')} AS area_ha,
         {decimal_comma('l.nr_producao_bruta')} AS producao_bruta_t, {decimal_comma('l.nr_producao_est')} AS producao_est_t,
         c.id_cultura, CAST(names.id AS INTEGER) AS id_municipio
  FROM l JOIN c ON c.raw = l.ds_especie
  LEFT JOIN names ON names.k = lower({wtrim('l.ds_municipio')}) AND names.uf = upper({wtrim('l.ds_uf')}))
SELECT * FROM x WHERE cultura IS NOT NULL AND coalesce(area_ha, 0) >= 0 AND id_cultura IS NOT NULL AND id_municipio IS NOT NULL
"""

SAVED_SEED = f"""
WITH l AS {lines('sigef_reserva')}, c AS ({crop_ids("SELECT especie AS raw FROM sigef_reserva")}),
names AS ({NAME_LOOKUP}),
x AS (
  SELECT {wtrim('l.tipoperiodo')} AS tipo_periodo, {wtrim('l.periodo')} AS periodo, {wtrim('l.municipio')} AS municipio,
         {wtrim('l.uf')} AS uf, {wtrim('l.especie')} AS especie, {wtrim('l.cultivar')} AS cultivar_raw, c.cultura,
         {decimal_comma('l.areatotal')} AS area_total_ha, {decimal_comma('l.areaplantada')} AS area_plantada_ha,
         {decimal_comma('l.areaestimada')} AS area_estimada_ha, {decimal_comma('l.quantreservada')} AS quantidade_reservada_t,
         {day_first_date('l.dataplantio')} AS data_plantio, c.id_cultura, CAST(names.id AS INTEGER) AS id_municipio
  FROM l JOIN c ON c.raw = l.especie
  LEFT JOIN names ON names.k = lower({wtrim('l.municipio')}) AND names.uf = upper({wtrim('l.uf')}))
SELECT * FROM x WHERE cultura IS NOT NULL AND coalesce(area_total_ha, 0) >= 0 AND id_cultura IS NOT NULL AND id_municipio IS NOT NULL
"""

RISK_FACT = f"""
WITH l AS {lines('zarc_risk')}, c AS ({crop_ids("SELECT nome_cultura AS raw FROM zarc_risk")}), dim AS ({DIM_MUNICIPIO}),
x AS (
  SELECT c.id_cultura, dim.id_municipio, {wtrim('l.cod_solo')} AS tipo_solo, l.* EXCLUDE (cod_solo)
  FROM l JOIN c ON c.raw = l.nome_cultura JOIN dim ON dim.codigo_ibge = {code_key('l.geocodigo')}
  WHERE l.geocodigo IS NOT NULL AND c.id_cultura IS NOT NULL),
u AS (UNPIVOT (SELECT id_cultura, id_municipio, tipo_solo, COLUMNS('^dec[0-9]+$') FROM x)
      ON COLUMNS('^dec[0-9]+$') INTO NAME periodo_plantio VALUE risco)
SELECT id_cultura, id_municipio, tipo_solo, periodo_plantio, {wtrim('risco')} AS risco_climatico
FROM u WHERE {wtrim('risco')} <> ''
"""


# Survey records (element 0 of each body skipped) and their wide form.
SURVEY_RECORDS = """
WITH b AS (SELECT response_id, categoria_nome, CAST(json_extract(body, '$') AS JSON[]) AS arr FROM sidra_responses)
SELECT response_id, CAST(i - 1 AS INTEGER) AS pos, categoria_nome,
       json_extract_string(arr[i], '$.D1C') AS d1c, json_extract_string(arr[i], '$.D1N') AS d1n,
       json_extract_string(arr[i], '$.D2N') AS d2n, json_extract_string(arr[i], '$.D3N') AS d3n,
       json_extract_string(arr[i], '$.V') AS v
FROM b, generate_series(2, len(b.arr)) g(i)
"""

SURVEY_WIDE = f"""
WITH r AS ({SURVEY_RECORDS}),
v AS (SELECT d1c, d1n, d3n, categoria_nome, d2n, {decimal_point('v')} AS x FROM r
      WHERE d1c IS NOT NULL AND d1n IS NOT NULL AND d3n IS NOT NULL AND categoria_nome IS NOT NULL),
w AS (SELECT d1c, d1n, d3n, categoria_nome,
             avg(x) FILTER (WHERE contains(d2n, 'Área plantada')) AS area_plantada_ha,
             avg(x) FILTER (WHERE contains(d2n, 'Área colhida')) AS area_colhida_ha,
             avg(x) FILTER (WHERE contains(d2n, 'Quantidade produzida')) AS qtde_produzida_ton,
             avg(x) FILTER (WHERE contains(d2n, 'Valor da produção')) AS valor_producao_mil_reais
      FROM v GROUP BY 1, 2, 3, 4)
SELECT * FROM w
WHERE coalesce(area_plantada_ha, area_colhida_ha, qtde_produzida_ton, valor_producao_mil_reais) IS NOT NULL
"""


# Maintainers numbered by first appearance in file order.
MAINTAINERS = f"""
WITH n AS (SELECT {wtrim('mantenedor')} AS nome, source_file, line_no FROM rnc_cultivares WHERE mantenedor IS NOT NULL),
f AS (SELECT nome, source_file, line_no, row_number() OVER (PARTITION BY nome ORDER BY source_file, line_no) AS rn
      FROM n WHERE nome <> '')
SELECT CAST(row_number() OVER (ORDER BY source_file, line_no) AS INTEGER) AS id_mantenedor, nome, {sector('nome')} AS setor
FROM f WHERE rn = 1
"""



def spelled(expr: str) -> str:
    from .functions.text import SPELLING_FIXES

    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in SPELLING_FIXES.items())
    return f"CASE {expr} {cases} ELSE {expr} END"


def _alias_part(expr: str, first: bool) -> str:
    part = (f"CASE WHEN strpos({expr}, '/') > 0 THEN substr({expr}, 1, strpos({expr}, '/') - 1) ELSE {expr} END"
            if first else f"CASE WHEN strpos({expr}, '/') > 0 THEN substr({expr}, strpos({expr}, '/') + 1) END")
    return blank_null(quotes_stripped(wtrim(part)))


CULTIVARS = f"""
WITH l AS {lines('rnc_cultivares')}, c AS ({crop_ids("SELECT nome_comum AS raw FROM rnc_cultivares")}),
dm AS ({MAINTAINERS}),
s AS (SELECT l.*, {spelled(scrubbed('l.cultivar'))} AS sp FROM l),
x AS (
  SELECT s.source_file, s.line_no, s.nr_registro, c.id_cultura, dm.id_mantenedor,
         {_alias_part('s.sp', True)} AS cultivar, {_alias_part('s.sp', False)} AS nome_secundario,
         {wtrim('s.situacao')} AS situacao, {wtrim('s.nr_formulario')} AS nr_formulario,
         {day_first_date('s.data_registro')} AS data_reg, {day_first_date('s.data_validade')} AS data_val,
         {scrubbed('s.nome_comum')} AS crop_text
  FROM s LEFT JOIN c ON c.raw = s.nome_comum LEFT JOIN dm ON dm.nome = {wtrim('s.mantenedor')}),
r AS (SELECT *, row_number() OVER (PARTITION BY nr_registro ORDER BY source_file, line_no) AS rn
      FROM x WHERE cultivar IS NOT NULL AND crop_text IS NOT NULL)
SELECT nr_registro, id_cultura, id_mantenedor, cultivar, nome_secundario, situacao, nr_formulario, data_reg, data_val
FROM r WHERE rn = 1 AND id_cultura IS NOT NULL
"""

MUNICIPAL_PRODUCTION = f"""
WITH w AS ({SURVEY_WIDE}), c AS ({crop_ids("SELECT categoria_nome AS raw FROM sidra_responses")}), dim AS ({DIM_MUNICIPIO})
SELECT c.id_cultura, dim.id_municipio, {integer('w.d3n')} AS ano, w.area_plantada_ha, w.area_colhida_ha,
       w.qtde_produzida_ton, w.valor_producao_mil_reais
FROM w JOIN c ON c.raw = w.categoria_nome JOIN dim ON dim.codigo_ibge = {code_key('w.d1c')}
WHERE c.id_cultura IS NOT NULL
"""

STATE_PRODUCTION = f"""
SELECT p.id_cultura, dim.uf, p.ano, {total('p.qtde_produzida_ton')} AS toneladas,
       {total('p.area_plantada_ha')} AS area_ha
FROM ({MUNICIPAL_PRODUCTION}) p LEFT JOIN ({DIM_MUNICIPIO}) dim ON dim.id_municipio = p.id_municipio
GROUP BY 1, 2, 3
"""

MEAN_PRICE = f"""
SELECT id_cultura, uf, ano, {mean('valor_kg')} AS preco_kg
FROM ({MONTHLY_PRICES}) p WHERE dataset = 'precos_mun_mensal' GROUP BY 1, 2, 3
"""

STATE_ESTIMATES = f"""
SELECT id_cultura, upper(uf) AS uf, ano_agricola, {total('producao_mil_t')} AS estimativa_mil_t
FROM ({CROP_ESTIMATES}) e WHERE dataset = 'producao_estimativa' GROUP BY 1, 2, 3
"""

ECONOMIC_VIABILITY = f"""
WITH j AS (SELECT * FROM ({STATE_PRODUCTION}) FULL OUTER JOIN ({MEAN_PRICE}) USING (id_cultura, uf, ano)),
v AS (SELECT id_cultura, uf, ano, toneladas, area_ha, nullif(preco_kg, 0) * 1000 AS price FROM j),
g AS (SELECT *, {r2('nullif(toneladas, 0) * price / 1e6')} AS vgb FROM v)
SELECT g.id_cultura, d.nome_padronizado AS cultura, g.uf, g.ano, g.toneladas AS producao_total_ton,
       {r2('g.price')} AS preco_medio_anual_ton, {r2('g.price * 1.2')} AS valor_teto_atingido, g.vgb AS vgb_apurado_milhoes,
       CASE WHEN g.area_ha > 0 THEN {r2('nullif(g.vgb, 0) * 1e6 / g.area_ha')} END AS renda_media_hectare
FROM g LEFT JOIN ({CROP_DIM}) d ON d.id_cultura = g.id_cultura
"""

ESTIMATE_AUDIT = f"""
WITH e AS (SELECT *, CASE WHEN regexp_full_match({wtrim("split_part(ano_agricola, '/', 1)")}, '[0-9]+')
                          THEN TRY_CAST({wtrim("split_part(ano_agricola, '/', 1)")} AS INTEGER) END AS y
           FROM ({STATE_ESTIMATES})),
a AS (SELECT id_cultura, upper(trim(uf)) AS uf, ano, {total('toneladas')} AS toneladas FROM ({STATE_PRODUCTION}) GROUP BY 1, 2, 3),
j AS (SELECT e.id_cultura, e.uf, e.ano_agricola, e.estimativa_mil_t AS est, nullif(a.toneladas, 0) / 1000 AS real
      FROM e LEFT JOIN a ON a.id_cultura = e.id_cultura AND a.uf = e.uf AND a.ano = e.y WHERE e.y IS NOT NULL),
v AS (SELECT *, CASE WHEN real IS NOT NULL AND est > 0 THEN {r2('(real - est) / est * 100')} END AS var FROM j)
SELECT v.id_cultura, d.nome_padronizado AS cultura, v.uf, v.ano_agricola AS ano_safra,
       {r2('nullif(v.est, 0)')} AS estimativa_conab_mil_t, {r2('v.real')} AS realizado_ibge_pam_mil_t,
       v.var AS variacao_margem_erro,
       CASE WHEN abs(v.var) <= 5 THEN 'Excelente (≤5%)' WHEN abs(v.var) <= 15 THEN 'Boa (5–15%)'
            WHEN abs(v.var) <= 30 THEN 'Regular (15–30%)' WHEN v.var IS NOT NULL THEN 'Fraca (>30%)' END
         AS acuracidade_relatorio
FROM v LEFT JOIN ({CROP_DIM}) d ON d.id_cultura = v.id_cultura
"""


def numbered(sql: str, id_col: str, columns: list[str]) -> str:
    order = ", ".join(f"{c} NULLS FIRST" for c in columns)
    return f"SELECT row_number() OVER (ORDER BY {order}) AS {id_col}, {', '.join(columns)} FROM ({sql})"


def _failures(contract: str, table: str, checks: list[tuple[str, str, str]], cleaned: str) -> str:
    """One row per failing (line, column, rule) of ``cleaned`` (one row per distinct line of ``table``)."""
    parts = [
        f"SELECT '{contract}' AS contrato, source_file, line_no, '{col}' AS coluna, '{rule}' AS regra, "
        f"CAST({col} AS VARCHAR) AS valor FROM c WHERE {fails}"
        for col, rule, fails in checks
    ]
    return f"SELECT * FROM (WITH l AS {lines(table)}, c AS ({cleaned}) " + " UNION ALL ".join(parts) + ")"


CONTRACT_FAILURES = " UNION ALL ".join([
    _failures(
        "conab_producao", "conab_levantamento",
        [("cultura", "not_null", "cultura IS NULL"),
         ("area_plantada_mil_ha", ">= 0", "area_plantada_mil_ha < 0"),
         ("producao_mil_t", ">= 0", "producao_mil_t < 0"),
         ("produtividade_t_ha", ">= 0", "produtividade_t_ha < 0")],
        f"SELECT source_file, line_no, {normalized('produto')} AS cultura, "
        f"{decimal_point('area_plantada_mil_ha')} AS area_plantada_mil_ha, {decimal_point('producao_mil_t')} AS producao_mil_t, "
        f"{decimal_point('produtividade_mil_ha_mil_t')} AS produtividade_t_ha FROM l",
    ),
    _failures(
        "conab_precos", "conab_precos",
        [("cultura", "not_null", "cultura IS NULL"), ("ano", "> 1900", "ano <= 1900"), ("valor_kg", ">= 0", "valor_kg < 0")],
        f"SELECT source_file, line_no, {normalized('produto')} AS cultura, {integer_or_zero('ano')} AS ano, "
        f"{decimal_comma('valor_produto_kg')} AS valor_kg FROM l",
    ),
    _failures(
        "cultivares", "rnc_cultivares",
        [("cultivar", "not_null", "cultivar IS NULL"), ("cultura", "not_null", "cultura IS NULL")],
        f"SELECT source_file, line_no, {_alias_part(spelled(scrubbed('cultivar')), True)} AS cultivar, "
        f"{scrubbed('nome_comum')} AS cultura FROM l",
    ),
    _failures(
        "agrofit", "agrofit_produtos",
        [("cultura", "not_null", "cultura IS NULL")],
        f"SELECT source_file, line_no, {normalized('cultura')} AS cultura FROM l",
    ),
    _failures(
        "sigef_producao", "sigef_producao",
        [("cultura", "not_null", "cultura IS NULL"), ("area_ha", ">= 0", "area_ha < 0")],
        f"SELECT source_file, line_no, {normalized('ds_especie')} AS cultura, {decimal_comma('nr_area')} AS area_ha FROM l",
    ),
    _failures(
        "sigef_reserva", "sigef_reserva",
        [("cultura", "not_null", "cultura IS NULL"), ("area_total_ha", ">= 0", "area_total_ha < 0")],
        f"SELECT source_file, line_no, {normalized('especie')} AS cultura, {decimal_comma('areatotal')} AS area_total_ha FROM l",
    ),
    _failures(
        "ndvi", "ndvi_safra",
        [("codigo_ibge", "not_null", "codigo_ibge IS NULL"), ("ano", "not_null", "ano IS NULL"),
         ("ano", "> 1900", "ano <= 1900"),
         ("ndvi_max_safra", "in [-1, 1]", "ndvi_max_safra < -1 OR ndvi_max_safra > 1"),
         ("ndvi_mean_safra", "in [-1, 1]", "ndvi_mean_safra < -1 OR ndvi_mean_safra > 1")],
        f"SELECT source_file, line_no, {wtrim('codigo_ibge')} AS codigo_ibge, {integer('ano')} AS ano, "
        f"{decimal_point('ndvi_max_safra')} AS ndvi_max_safra, {decimal_point('ndvi_mean_safra')} AS ndvi_mean_safra FROM l",
    ),
])


def _profile(source: str, staged: str, failed: str, resolved: str, has_crop: bool = True) -> str:
    crops = (f"count(DISTINCT CASE WHEN NOT ({failed}) AND ({resolved}) THEN id_cultura END)"
             if has_crop else "CAST(NULL AS BIGINT)")
    return (
        f"SELECT '{source}' AS fonte, (SELECT count(*) FROM {source}) AS linhas, count(*) AS linhas_distintas, "
        f"count(*) FILTER (WHERE {failed}) AS quarentena, "
        f"count(*) FILTER (WHERE NOT ({failed}) AND NOT ({resolved})) AS sem_id, {crops} AS culturas FROM ({staged})"
    )


def _crop_line(table: str, column: str, extra: str, joins: str = "") -> str:
    return (
        f"SELECT l.*, c.id_cultura, {normalized('l.' + column)} AS cultura{extra} FROM {lines(table)} l "
        f"LEFT JOIN ({crop_ids(f'SELECT {column} AS raw FROM {table}')}) c ON c.raw = l.{column} {joins}"
    )


_MUN_BY_CODE = "LEFT JOIN ({dim}) d ON d.codigo_ibge = {key}"
_MUN_BY_NAME = "LEFT JOIN ({names}) n ON n.k = lower({name}) AND n.uf = upper({uf})"

CLEANING_PROFILE = " UNION ALL ".join([
    _profile(
        "zarc_risk",
        _crop_line("zarc_risk", "nome_cultura", ", d.id_municipio",
                   _MUN_BY_CODE.format(dim=DIM_MUNICIPIO, key=code_key("l.geocodigo"))),
        "geocodigo IS NULL OR cultura IS NULL", "id_cultura IS NOT NULL AND id_municipio IS NOT NULL",
    ),
    _profile(
        "conab_levantamento",
        _crop_line("conab_levantamento", "produto",
                   f", {decimal_point('l.area_plantada_mil_ha')} AS a, {decimal_point('l.producao_mil_t')} AS p, "
                   f"{decimal_point('l.produtividade_mil_ha_mil_t')} AS y"),
        "cultura IS NULL OR coalesce(a, 0) < 0 OR coalesce(p, 0) < 0 OR coalesce(y, 0) < 0", "id_cultura IS NOT NULL",
    ),
    _profile(
        "conab_precos",
        _crop_line("conab_precos", "produto",
                   f", {integer_or_zero('l.ano')} AS y, {decimal_comma('l.valor_produto_kg')} AS v"),
        "cultura IS NULL OR y <= 1900 OR coalesce(v, 0) < 0", "id_cultura IS NOT NULL",
    ),
    _profile(
        "rnc_cultivares",
        _crop_line("rnc_cultivares", "nome_comum",
                   f", {_alias_part(spelled(scrubbed('l.cultivar')), True)} AS cv, {scrubbed('l.nome_comum')} AS ct"),
        "cv IS NULL OR ct IS NULL", "id_cultura IS NOT NULL",
    ),
    _profile("agrofit_produtos", _crop_line("agrofit_produtos", "cultura", ""), "cultura IS NULL", "id_cultura IS NOT NULL"),
    _profile("sipeagro_estabelecimentos", f"SELECT * FROM {lines('sipeagro_estabelecimentos')}", "false", "true",
             has_crop=False),
    _profile(
        "sigef_producao",
        _crop_line("sigef_producao", "ds_especie", f", n.id AS id_municipio, {decimal_comma('l.nr_area')} AS a",
                   _MUN_BY_NAME.format(names=NAME_LOOKUP, name=wtrim("l.ds_municipio"), uf=wtrim("l.ds_uf"))),
        "cultura IS NULL OR coalesce(a, 0) < 0", "id_cultura IS NOT NULL AND id_municipio IS NOT NULL",
    ),
    _profile(
        "sigef_reserva",
        _crop_line("sigef_reserva", "especie", f", n.id AS id_municipio, {decimal_comma('l.areatotal')} AS a",
                   _MUN_BY_NAME.format(names=NAME_LOOKUP, name=wtrim("l.municipio"), uf=wtrim("l.uf"))),
        "cultura IS NULL OR coalesce(a, 0) < 0", "id_cultura IS NOT NULL AND id_municipio IS NOT NULL",
    ),
    _profile(
        "ndvi_safra",
        f"SELECT l.*, d.id_municipio, {wtrim('l.codigo_ibge')} AS code, {integer('l.ano')} AS y, "
        f"{decimal_point('l.ndvi_max_safra')} AS mx, {decimal_point('l.ndvi_mean_safra')} AS mn "
        f"FROM {lines('ndvi_safra')} l " + _MUN_BY_CODE.format(dim=DIM_MUNICIPIO, key=code_key("l.codigo_ibge")),
        "code IS NULL OR y IS NULL OR y <= 1900 OR coalesce(mx, 0) NOT BETWEEN -1 AND 1 OR coalesce(mn, 0) NOT BETWEEN -1 AND 1",
        "id_municipio IS NOT NULL", has_crop=False,
    ),
])
