"""DuckDB SQL stating what each deterministic query returns, over views named after the tables.

These are independent statements of the same results, written in plain SQL
with window functions, for checking the Spark jobs. Queries whose output is
an estimate or holds seeded random offsets have no entry here; they are checked
by their error bounds and laws instead.

Notes on DuckDB: ``||`` propagates nulls (``concat`` would skip them);
``regexp_replace`` changes only the first match unless given ``'g'``; RE2's
``\\s`` misses the no-break space, so a Unicode white-space class is spelled
out; text comparison is binary (UTF-8 byte order).
"""

from __future__ import annotations

from ballotmap.functions.geo import CITY_BOX
from ballotmap.functions.text import CITY_SUFFIX

# Unicode white space (the set Java's (?U)\s matches), as an RE2 character class.
WS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

HOT = "'60011'"
W, E, S, N = CITY_BOX.west, CITY_BOX.east, CITY_BOX.south, CITY_BOX.north


def _display(col: str) -> str:
    s = f"({col} || '{CITY_SUFFIX}')"
    s = f"regexp_replace({s}, ',{WS}*,', ', ')"
    s = f"regexp_replace({s}, '{WS}+', ' ')"
    s = f"regexp_replace({s}, '^{WS}+', '')"
    return f"regexp_replace({s}, '{WS}+$', '')"


def _query(col: str) -> str:
    s = f"regexp_replace(coalesce({col}, ''), ',{WS}*,', ', ', 'g')"
    s = f"regexp_replace({s}, '{WS}+', ' ', 'g')"
    return f"trim(trim({s}, ' '), ',')"


def _parse(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[ \\t\\n\\f\\r]*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\f\\r]*') "
        f"THEN TRY_CAST(trim({col}) AS DOUBLE) END)"
    )


def _share(votes: str, total: str, ballot: str) -> str:
    return (
        f"(CASE WHEN {ballot} IN ('95','96') THEN 0.0 WHEN {total} IS NULL OR {total} = 0 THEN NULL "
        f"ELSE round_even(CAST({votes} AS DOUBLE) / {total} * 100 * 100, 0) / 100 END)"
    )


def _clamp(col: str, lo: float, hi: float) -> str:
    return f"(CASE WHEN {col} IS NULL THEN NULL ELSE least(greatest({col}, {lo!r}), {hi!r}) END)"


VALID = "(nr_votavel IS NOT NULL AND nr_votavel NOT IN ('95','96'))"

# ------------------------------------------------------------------ tabulation fragments

HOT_ROWS = f"""
hot AS (
  SELECT *, nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key
  FROM section_votes WHERE cd_municipio = {HOT}
)"""

TALLY = """
ranked_rows AS (
  SELECT *, row_number() OVER (
    PARTITION BY sq_candidato, place_key
    ORDER BY nr_votavel NULLS FIRST, nm_votavel NULLS FIRST, ds_local_votacao_endereco NULLS FIRST,
             nm_local_votacao NULLS FIRST, ds_cargo NULLS FIRST) AS rn
  FROM hot
),
tally AS (
  SELECT sq_candidato, place_key,
         CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
         max(CASE WHEN rn = 1 THEN nr_votavel END) AS nr_votavel,
         max(CASE WHEN rn = 1 THEN nm_votavel END) AS nm_votavel,
         max(CASE WHEN rn = 1 THEN ds_local_votacao_endereco END) AS ds_local_votacao_endereco,
         max(CASE WHEN rn = 1 THEN nm_local_votacao END) AS nm_local_votacao,
         max(CASE WHEN rn = 1 THEN ds_cargo END) AS ds_cargo
  FROM ranked_rows GROUP BY sq_candidato, place_key
)"""

TOTALS = f"""
totals AS (
  SELECT place_key, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS total
  FROM hot WHERE {VALID} GROUP BY place_key
)"""

REGISTRY = f"""
reg AS (
  SELECT DISTINCT sq_candidato, nm_urna_candidato, nr_candidato, sg_partido, nm_partido
  FROM candidacies WHERE sg_ue = {HOT}
),
parties AS (
  SELECT DISTINCT nr_partido, sg_partido, nr_partido || ' - ' || sg_partido AS label
  FROM candidacies WHERE sg_ue = {HOT}
)"""

PLACES = f"""
place_pairs AS (
  SELECT place_key, {_display('ds_local_votacao_endereco')} AS display, nm_local_votacao AS name
  FROM tally WHERE place_key IS NOT NULL
),
place_first AS (
  SELECT *, row_number() OVER (PARTITION BY place_key ORDER BY display NULLS FIRST, name NULLS FIRST) AS rn
  FROM place_pairs
),
places AS (
  SELECT row_number() OVER (ORDER BY place_key) AS location_id, place_key, display, name
  FROM place_first WHERE rn = 1
)"""

FACTS = f"""
joined AS (
  SELECT t.*, r.nm_urna_candidato, r.nr_candidato, r.sg_partido, r.nm_partido, p.nr_partido AS party_number, p.label AS party_pair
  FROM tally t
  LEFT JOIN reg r ON t.sq_candidato = r.sq_candidato
  LEFT JOIN parties p ON substr(t.nr_votavel, 1, 2) = p.nr_partido AND t.nr_votavel NOT IN ('95','96')
),
facts AS (
  SELECT j.sq_candidato, j.place_key, pl.location_id, j.nr_votavel, j.votes,
         tt.total AS total_votes_location,
         {_share('j.votes', 'tt.total', 'j.nr_votavel')} AS proportion,
         coalesce(j.nm_urna_candidato || ' - ' || j.nr_candidato || ' (' || j.sg_partido || ')',
                  CASE WHEN j.nr_votavel = '95' THEN 'BRANCO' WHEN j.nr_votavel = '96' THEN 'NULO'
                       ELSE 'Legenda: ' || j.party_pair END) AS candidate,
         CASE WHEN j.nr_votavel IN ('95','96') THEN 'BRANCO/NULO'
              ELSE coalesce(nullif(j.party_pair, ''), j.nm_votavel) END AS party
  FROM joined j
  LEFT JOIN totals tt ON j.place_key = tt.place_key
  LEFT JOIN places pl ON j.place_key = pl.place_key
)"""

SUMMARY = """
summary_first AS (
  SELECT *, row_number() OVER (
    PARTITION BY sq_candidato
    ORDER BY location_id NULLS LAST, candidate NULLS FIRST, party NULLS FIRST) AS rn
  FROM facts
),
summary AS (
  SELECT sq_candidato,
         max(CASE WHEN rn = 1 THEN candidate END) AS candidate,
         max(CASE WHEN rn = 1 THEN party END) AS party,
         CAST(sum(votes) AS BIGINT) AS total_votes,
         CAST(count(DISTINCT location_id) + max(CASE WHEN location_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS locations,
         CAST(min(votes) AS BIGINT) AS min_abs_votes,
         CAST(max(votes) AS BIGINT) AS max_abs_votes,
         min(proportion) AS min_prop_votes,
         max(proportion) AS max_prop_votes
  FROM summary_first GROUP BY sq_candidato
)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(fragments) + "\n"


TABULATION = _with(HOT_ROWS, TALLY, TOTALS, REGISTRY, PLACES, FACTS)
WITH_SUMMARY = _with(HOT_ROWS, TALLY, TOTALS, REGISTRY, PLACES, FACTS, SUMMARY)

FACT_COLS = "sq_candidato, place_key, location_id, nr_votavel, votes, total_votes_location, proportion, candidate, party"

TABULATE_MUNICIPALITY_SQL = TABULATION + f"SELECT {FACT_COLS} FROM facts"
VALID_TOTALS_SQL = _with(HOT_ROWS, TOTALS) + "SELECT place_key, total FROM totals"
TALLY_VOTES_SQL = _with(HOT_ROWS, TALLY) + (
    "SELECT sq_candidato, place_key, votes, nr_votavel, nm_votavel, ds_local_votacao_endereco, nm_local_votacao, ds_cargo FROM tally"
)
DISTINCT_CANDIDATES_SQL = _with(REGISTRY) + "SELECT * FROM reg"
DISTINCT_PARTIES_SQL = _with(REGISTRY) + "SELECT nr_partido, sg_partido, label FROM parties"
DISTINCT_LOCATIONS_SQL = _with(HOT_ROWS, TALLY, PLACES) + "SELECT place_key, display, name FROM places"
DENSE_LOCATION_IDS_SQL = _with(HOT_ROWS, TALLY, PLACES) + "SELECT location_id, place_key, display, name FROM places"
CANDIDATE_SUMMARY_SQL = WITH_SUMMARY + "SELECT * FROM summary"
SINK_SUMMARY_CSV_SQL = CANDIDATE_SUMMARY_SQL
SORT_SUMMARY_SQL = WITH_SUMMARY + (
    "SELECT row_number() OVER (ORDER BY sq_candidato NULLS FIRST) AS rank, sq_candidato, total_votes FROM summary"
)
PROJECT_RESULTS_SQL = TABULATION + (
    "SELECT sq_candidato, location_id, votes, proportion, total_votes_location, candidate, party FROM facts"
)
NULL_KEY_FACTS_SQL = TABULATION + (
    "SELECT sq_candidato, place_key, votes, CASE WHEN place_key IS NULL THEN 'null_place' ELSE 'null_candidate' END AS reason "
    "FROM facts WHERE place_key IS NULL OR sq_candidato IS NULL"
)
EXPORT_MAP_FILES_SQL = TABULATION + (
    "SELECT sq_candidato, location_id, votes, proportion, total_votes_location FROM facts WHERE location_id IS NOT NULL"
)
SINK_PARTITIONED_JSON_SQL = EXPORT_MAP_FILES_SQL
JOIN_CANDIDATES_SQL = _with(HOT_ROWS, TALLY, REGISTRY) + (
    "SELECT t.sq_candidato, t.place_key, t.votes, r.nm_urna_candidato, r.nr_candidato, r.sg_partido, r.nm_partido "
    "FROM tally t LEFT JOIN reg r ON t.sq_candidato = r.sq_candidato"
)
JOIN_PARTY_PREFIX_SQL = _with(HOT_ROWS, TALLY, REGISTRY) + (
    "SELECT t.sq_candidato, t.place_key, t.nr_votavel, p.nr_partido, p.label AS party_label FROM tally t "
    "LEFT JOIN parties p ON substr(t.nr_votavel, 1, 2) = p.nr_partido AND t.nr_votavel NOT IN ('95','96')"
)
JOIN_VALID_TOTALS_SQL = _with(HOT_ROWS, TALLY, TOTALS) + (
    "SELECT t.sq_candidato, t.place_key, t.votes, tt.total AS total_votes_location "
    "FROM tally t LEFT JOIN totals tt ON t.place_key = tt.place_key"
)
VOTE_SHARE_SQL = _with(HOT_ROWS, TALLY, TOTALS) + (
    "SELECT t.sq_candidato, t.place_key, t.votes, tt.total AS total_votes_location, "
    f"{_share('t.votes', 'tt.total', 't.nr_votavel')} AS proportion "
    "FROM tally t LEFT JOIN totals tt ON t.place_key = tt.place_key"
)
STREAM_PLACE_SHARES_SQL = VOTE_SHARE_SQL
JOIN_LOCATION_IDS_SQL = TABULATION + "SELECT sq_candidato, place_key, votes, location_id FROM facts"

_LABELLED_ROWS = _with(HOT_ROWS, REGISTRY) + """
SELECT h.sq_candidato, h.nr_votavel, h.nm_votavel, h.qt_votos,
       r.nm_urna_candidato || ' - ' || r.nr_candidato || ' (' || r.sg_partido || ')' AS registry_label,
       p.label AS party_pair
FROM hot h
LEFT JOIN reg r ON h.sq_candidato = r.sq_candidato
LEFT JOIN parties p ON substr(h.nr_votavel, 1, 2) = p.nr_partido AND h.nr_votavel NOT IN ('95','96')
"""
BALLOT_LABEL_SQL = (
    "SELECT sq_candidato, nr_votavel, qt_votos, coalesce(registry_label, CASE WHEN nr_votavel = '95' THEN 'BRANCO' "
    "WHEN nr_votavel = '96' THEN 'NULO' ELSE 'Legenda: ' || party_pair END) AS label FROM (" + _LABELLED_ROWS + ")"
)
PARTY_LABEL_SQL = _with(HOT_ROWS, REGISTRY) + (
    "SELECT sq_candidato, nr_votavel, nm_votavel, CASE WHEN nr_votavel IN ('95','96') THEN 'BRANCO/NULO' "
    "ELSE coalesce(nullif(p.label, ''), nm_votavel) END AS party FROM hot h "
    "LEFT JOIN parties p ON substr(h.nr_votavel, 1, 2) = p.nr_partido AND h.nr_votavel NOT IN ('95','96')"
)
CANDIDATE_LABEL_SQL = (
    "SELECT DISTINCT sq_candidato, nm_urna_candidato, nr_candidato, sg_partido, "
    "nm_urna_candidato || ' - ' || nr_candidato || ' (' || sg_partido || ')' AS label FROM candidacies"
)
LOCATION_KEY_SQL = (
    "SELECT nm_local_votacao, ds_local_votacao_endereco, nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key "
    "FROM (SELECT DISTINCT nm_local_votacao, ds_local_votacao_endereco FROM section_votes)"
)
ADDRESS_DISPLAY_SQL = (
    f"SELECT ds_local_votacao_endereco, {_display('ds_local_votacao_endereco')} AS display "
    "FROM (SELECT DISTINCT ds_local_votacao_endereco FROM section_votes)"
)
FILTER_MUNICIPALITY_SQL = (
    "SELECT dt_carga, nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo, nr_votavel, nm_votavel, qt_votos, sq_candidato, "
    f"nm_local_votacao, ds_local_votacao_endereco FROM section_votes WHERE cd_municipio = {HOT}"
)
FILTER_OFFICES_SQL = (
    "SELECT cd_municipio, ds_cargo, nr_votavel, qt_votos, sq_candidato, nm_local_votacao, ds_local_votacao_endereco, nr_turno "
    "FROM section_votes WHERE ds_cargo IN ('Prefeito')"
)
FILTER_VALID_BALLOTS_SQL = (
    "SELECT cd_municipio, ds_cargo, nr_votavel, qt_votos, sq_candidato, nm_local_votacao, ds_local_votacao_endereco "
    f"FROM section_votes WHERE {VALID}"
)

# ------------------------------------------------------------------ all municipalities

TABULATE_ALL_MUNICIPALITIES_SQL = f"""
WITH rows_all AS (
  SELECT *, nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key
  FROM section_votes WHERE cd_municipio IS NOT NULL
),
ranked_rows AS (
  SELECT *, row_number() OVER (
    PARTITION BY cd_municipio, sq_candidato, place_key
    ORDER BY nr_votavel NULLS FIRST, nm_votavel NULLS FIRST, ds_local_votacao_endereco NULLS FIRST,
             nm_local_votacao NULLS FIRST, ds_cargo NULLS FIRST) AS rn
  FROM rows_all
),
tally AS (
  SELECT cd_municipio, sq_candidato, place_key, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
         max(CASE WHEN rn = 1 THEN nr_votavel END) AS nr_votavel,
         max(CASE WHEN rn = 1 THEN nm_votavel END) AS nm_votavel
  FROM ranked_rows GROUP BY cd_municipio, sq_candidato, place_key
),
totals AS (
  SELECT cd_municipio, place_key, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS total
  FROM rows_all WHERE {VALID} GROUP BY cd_municipio, place_key
),
reg AS (
  SELECT DISTINCT sg_ue, sq_candidato, nm_urna_candidato, nr_candidato, sg_partido, nm_partido FROM candidacies
),
parties AS (
  SELECT DISTINCT sg_ue, nr_partido, sg_partido, nr_partido || ' - ' || sg_partido AS label FROM candidacies
),
places AS (
  SELECT cd_municipio, place_key, row_number() OVER (PARTITION BY cd_municipio ORDER BY place_key) AS location_id
  FROM (SELECT DISTINCT cd_municipio, place_key FROM tally WHERE place_key IS NOT NULL)
)
SELECT t.cd_municipio, t.sq_candidato, t.place_key, pl.location_id, t.nr_votavel, t.votes,
       tt.total AS total_votes_location,
       {_share('t.votes', 'tt.total', 't.nr_votavel')} AS proportion,
       coalesce(r.nm_urna_candidato || ' - ' || r.nr_candidato || ' (' || r.sg_partido || ')',
                CASE WHEN t.nr_votavel = '95' THEN 'BRANCO' WHEN t.nr_votavel = '96' THEN 'NULO'
                     ELSE 'Legenda: ' || p.label END) AS candidate,
       CASE WHEN t.nr_votavel IN ('95','96') THEN 'BRANCO/NULO' ELSE coalesce(nullif(p.label, ''), t.nm_votavel) END AS party
FROM tally t
LEFT JOIN reg r ON t.cd_municipio = r.sg_ue AND t.sq_candidato = r.sq_candidato
LEFT JOIN parties p ON t.cd_municipio = p.sg_ue AND substr(t.nr_votavel, 1, 2) = p.nr_partido AND t.nr_votavel NOT IN ('95','96')
LEFT JOIN totals tt ON t.cd_municipio = tt.cd_municipio AND t.place_key = tt.place_key
LEFT JOIN places pl ON t.cd_municipio = pl.cd_municipio AND t.place_key = pl.place_key
"""

# ------------------------------------------------------------------ locating

PENDING = "(coalesce(lat, 0) = 0 OR coalesce(lon, 0) = 0)"

FILTER_PENDING_SQL = f"SELECT location_id, address, name, lat, lon FROM known_places WHERE {PENDING}"
LIMIT_PENDING_SQL = f"SELECT location_id, address, lat, lon FROM known_places WHERE {PENDING} ORDER BY location_id LIMIT 5"
ADDRESS_QUERY_SQL = f"SELECT location_id, address, {_query('address')} AS query FROM known_places"
CLAMP_TO_BOUNDS_SQL = f"SELECT location_id, {_clamp('lat', S, N)} AS lat, {_clamp('lon', W, E)} AS lon FROM known_places"

_CLAMPED = f"""
clamped AS (
  SELECT location_id, {_clamp('lat', S, N)} AS lat, {_clamp('lon', W, E)} AS lon FROM known_places
),
keyed AS (
  SELECT location_id, round_even(lat * 1e6, 0) / 1e6 AS lat6, round_even(lon * 1e6, 0) / 1e6 AS lon6
  FROM clamped WHERE lat IS NOT NULL AND lon IS NOT NULL
),
groups AS (
  SELECT lat6, lon6, CAST(count(*) AS BIGINT) AS size, CAST(min(location_id) AS BIGINT) AS keeper_id
  FROM keyed GROUP BY lat6, lon6 HAVING count(*) >= 2
)"""
COORDINATE_COLLISIONS_SQL = _with(_CLAMPED) + "SELECT lat6, lon6, size, keeper_id FROM groups"
COLLISION_KEEPER_SQL = _with(_CLAMPED) + (
    "SELECT k.location_id, k.location_id = g.keeper_id AS keeper FROM keyed k JOIN groups g ON k.lat6 = g.lat6 AND k.lon6 = g.lon6"
)

_LOOKUP = f"""
targets AS (
  SELECT location_id, {_query('address')} AS query FROM known_places WHERE {PENDING}
),
exact_best AS (
  SELECT address AS k, lat, lon FROM (
    SELECT *, row_number() OVER (PARTITION BY address ORDER BY rank, lat, lon) AS rn FROM gazetteer) WHERE rn = 1
),
exact_parsed AS (
  SELECT k, CASE WHEN {_parse('lat')} IS NOT NULL AND {_parse('lon')} IS NOT NULL THEN {_parse('lat')} END AS lat,
            CASE WHEN {_parse('lat')} IS NOT NULL AND {_parse('lon')} IS NOT NULL THEN {_parse('lon')} END AS lon
  FROM exact_best
),
lookup AS (
  SELECT t.location_id, t.query, e.lat, e.lon, (e.lat IS NOT NULL AND e.lon IS NOT NULL) AS found
  FROM targets t LEFT JOIN exact_parsed e ON t.query = e.k AND t.query <> ''
),
upper_best AS (
  SELECT k, lat, lon FROM (
    SELECT upper(address) AS k, lat, lon, row_number() OVER (PARTITION BY upper(address) ORDER BY rank, lat, lon) AS rn
    FROM gazetteer) WHERE rn = 1
),
upper_parsed AS (
  SELECT k, CASE WHEN {_parse('lat')} IS NOT NULL AND {_parse('lon')} IS NOT NULL THEN {_parse('lat')} END AS lat,
            CASE WHEN {_parse('lat')} IS NOT NULL AND {_parse('lon')} IS NOT NULL THEN {_parse('lon')} END AS lon
  FROM upper_best
),
retry AS (
  SELECT location_id, lat, lon, 1 AS pass FROM lookup WHERE found
  UNION ALL
  SELECT l.location_id, u.lat, u.lon, CASE WHEN u.lat IS NOT NULL THEN 2 END AS pass
  FROM lookup l LEFT JOIN upper_parsed u ON upper(l.query) = u.k AND l.query <> '' WHERE NOT l.found
),
merged AS (
  SELECT p.location_id, p.address, p.name,
         CASE WHEN r.location_id IS NOT NULL THEN r.lat ELSE p.lat END AS lat,
         CASE WHEN r.location_id IS NOT NULL THEN r.lon ELSE p.lon END AS lon
  FROM known_places p LEFT JOIN retry r ON p.location_id = r.location_id
)"""
INSIDE = f"(lat BETWEEN {S!r} AND {N!r} AND lon BETWEEN {W!r} AND {E!r})"

GEOCODE_LOOKUP_SQL = _with(_LOOKUP) + "SELECT location_id, query, lat, lon, found FROM lookup"
GEOCODE_RETRY_SQL = _with(_LOOKUP) + "SELECT location_id, lat, lon, pass FROM retry"
MERGE_COORDINATES_SQL = _with(_LOOKUP) + "SELECT location_id, address, name, lat, lon FROM merged"
GEOCODE_COVERAGE_SQL = _with(_LOOKUP) + f"""
SELECT CAST(count(*) AS BIGINT) AS targets,
       CAST(count(*) FILTER (WHERE pass IS DISTINCT FROM 1) AS BIGINT) AS first_misses,
       CAST(count(*) FILTER (WHERE pass = 1) AS BIGINT) AS found_first,
       CAST(count(*) FILTER (WHERE pass = 2) AS BIGINT) AS found_second,
       CAST(count(*) FILTER (WHERE pass IS NULL) AS BIGINT) AS never_found,
       CAST(count(*) FILTER (WHERE pass IS NOT NULL AND NOT {INSIDE}) AS BIGINT) AS outside_box
FROM retry"""
OUTSIDE_BOX_PLACES_SQL = _with(_LOOKUP) + f"""
SELECT location_id, lat AS raw_lat, lon AS raw_lon, {_clamp('lat', S, N)} AS clamped_lat, {_clamp('lon', W, E)} AS clamped_lon,
       CASE WHEN (lat NOT BETWEEN {S!r} AND {N!r}) AND (lon NOT BETWEEN {W!r} AND {E!r}) THEN 'corner' ELSE 'edge' END AS side
FROM merged WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT {INSIDE}"""
UPSERT_PLACE_COORDINATES_SQL = _with(_LOOKUP) + """
SELECT p.location_id, p.address, p.name,
       CASE WHEN m.lat IS NOT NULL AND m.lon IS NOT NULL THEN m.lat ELSE p.lat END AS lat,
       CASE WHEN m.lat IS NOT NULL AND m.lon IS NOT NULL THEN m.lon ELSE p.lon END AS lon
FROM known_places p LEFT JOIN merged m ON p.location_id = m.location_id"""
def _loose(col: str) -> str:
    return f"trim(regexp_replace(strip_accents(upper({col})), '{WS}+', ' ', 'g'), ' ')"


def _loosest(col: str) -> str:
    suffix = CITY_SUFFIX.upper()
    return f"regexp_replace({_loose(col)}, '^(.*?) - .*({suffix})$', '\\1\\2')"


def _stage(n: int, form) -> str:
    return f"""
g{n} AS (SELECT {form('address')} AS k, rank, {_parse('lat')} AS plat, {_parse('lon')} AS plon FROM gazetteer),
top{n} AS (SELECT k, min(rank) AS rank FROM g{n} GROUP BY k),
m{n} AS (
  SELECT g.k, count(DISTINCT (g.plat, g.plon)) AS points, max(g.plat) AS plat, max(g.plon) AS plon
  FROM g{n} g JOIN top{n} t ON g.k = t.k AND g.rank = t.rank GROUP BY g.k
),
hit{n} AS (
  SELECT p.location_id, m.plat AS lat, m.plon AS lon
  FROM pending{n - 1} p JOIN m{n} m ON {form('p.query')} = m.k AND {form('p.query')} <> ''
  WHERE m.points = 1 AND m.plat IS NOT NULL AND m.plon IS NOT NULL
),
pending{n} AS (SELECT * FROM pending{n - 1} WHERE location_id NOT IN (SELECT location_id FROM hit{n}))"""


GEOCODE_FALLBACK_CHAIN_SQL = (
    _with(_LOOKUP)[:-1]
    + """,
pending2 AS (SELECT t.location_id, t.query FROM retry r JOIN targets t ON r.location_id = t.location_id WHERE r.pass IS NULL),"""
    + _stage(3, _loose)
    + ","
    + _stage(4, _loosest)
    + """
SELECT location_id, lat, lon, CAST(pass AS INTEGER) AS stage FROM retry WHERE pass IS NOT NULL
UNION ALL SELECT location_id, lat, lon, 3 FROM hit3
UNION ALL SELECT location_id, lat, lon, 4 FROM hit4
UNION ALL SELECT location_id, NULL, NULL, NULL FROM pending4"""
)

# The tabulated places take the place of the known ones in the lookups.
_PLACE_POINTS = "tab_places AS (SELECT location_id, display AS address, name, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon FROM places)," + (
    _LOOKUP.replace("known_places", "tab_places")
)
MAP_TILES_SQL = _with(HOT_ROWS, TALLY, PLACES, _PLACE_POINTS) + f"""
, points AS (
  SELECT place_key, {_clamp('lat', S, N)} AS lat, {_clamp('lon', W, E)} AS lon
  FROM places JOIN merged USING (location_id) WHERE lat IS NOT NULL AND lon IS NOT NULL
),
tiles AS (
  SELECT zoom, CAST(floor((lon + 180) / 360 * 2 ** zoom) AS INTEGER) AS x,
         CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** zoom) AS INTEGER) AS y,
         sq_candidato, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes
  FROM hot JOIN points USING (place_key), range(9, 16) AS levels(level), (SELECT CAST(level AS INTEGER) AS zoom)
  WHERE {VALID} GROUP BY ALL
)
SELECT *, votes * 100.0::DOUBLE / nullif(sum(votes) OVER (PARTITION BY zoom, x, y), 0) AS share FROM tiles"""

_STREETS = f"""
surveyed AS (
  SELECT split_part(k, ',', 1) AS street, regexp_extract(k, '^[^,]*,(.*?)(,| - |$)', 1) AS number, lat, lon
  FROM (SELECT {_loose('address')} AS k, lat, lon FROM city_buildings WHERE {INSIDE})
),
buildings AS (
  SELECT trim(street) AS street, CAST(trim(number) AS BIGINT) AS number, avg(lat) AS lat, avg(lon) AS lon
  FROM surveyed WHERE regexp_full_match(trim(number), '[0-9]{{1,9}}') AND trim(street) <> '' GROUP BY ALL
),
pending AS (
  SELECT location_id, trim(split_part(k, ',', 1)) AS street,
         CASE WHEN regexp_full_match(trim(n), '[0-9]{{1,9}}') THEN CAST(trim(n) AS BIGINT) END AS number
  FROM (SELECT location_id, k, regexp_extract(k, '^[^,]*,(.*?)(,| - |$)', 1) AS n
        FROM (SELECT location_id, {_loose('address')} AS k FROM known_places WHERE {PENDING}))
),
ends AS (
  SELECT p.location_id, p.number,
         (SELECT max(number) FROM buildings b WHERE b.street = p.street AND b.number <= p.number) AS below,
         (SELECT min(number) FROM buildings b WHERE b.street = p.street AND b.number >= p.number) AS above, p.street
  FROM pending p
)"""
LOCATE_BY_HOUSE_NUMBER_SQL = _with(_STREETS) + """
SELECT e.location_id, e.below, e.above,
       coalesce(b.lat + (a.lat - b.lat) * (e.number - e.below) / nullif(e.above - e.below, 0), b.lat, a.lat) AS lat,
       coalesce(b.lon + (a.lon - b.lon) * (e.number - e.below) / nullif(e.above - e.below, 0), b.lon, a.lon) AS lon
FROM ends e LEFT JOIN buildings b ON b.street = e.street AND b.number = e.below
LEFT JOIN buildings a ON a.street = e.street AND a.number = e.above"""

NEAREST_POLLING_PLACE_SQL = _with(_LOOKUP) + f"""
, pairs AS (
  SELECT b.building_id, m.location_id, 111000 * sqrt((m.lat - b.lat) ** 2 + ((m.lon - b.lon) * cos(radians(b.lat))) ** 2) AS distance_m
  FROM (SELECT * FROM city_buildings WHERE {INSIDE}) b LEFT JOIN (SELECT * FROM merged WHERE {INSIDE}) m ON true
)
SELECT building_id, arg_min(location_id, (distance_m, location_id)) AS location_id, min(distance_m) AS distance_m FROM pairs GROUP BY building_id"""

RACE_DECIDED_AT_SQL = """
WITH rows AS (
  SELECT election_year, cd_municipio, received_at, nr_votavel, coalesce(qt_votos, 0) AS votes
  FROM (SELECT DISTINCT * FROM count_feed) WHERE nr_votavel NOT IN ('95', '96')
),
grid AS (
  SELECT t.*, n.nr_votavel, coalesce(v.votes, 0) AS votes
  FROM (SELECT DISTINCT election_year, cd_municipio, received_at FROM rows) t
  JOIN (SELECT DISTINCT election_year, cd_municipio, nr_votavel FROM rows) n USING (election_year, cd_municipio)
  LEFT JOIN (SELECT election_year, cd_municipio, received_at, nr_votavel, sum(votes) AS votes FROM rows GROUP BY ALL) v
    USING (election_year, cd_municipio, received_at, nr_votavel)
),
totals AS (
  SELECT *, sum(votes) OVER (PARTITION BY election_year, cd_municipio, nr_votavel ORDER BY received_at) AS total FROM grid
),
leaders AS (
  SELECT election_year, cd_municipio, received_at, arg_min(nr_votavel, (-total, nr_votavel)) AS leader, sum(total) AS counted
  FROM totals GROUP BY ALL
),
changes AS (
  SELECT *, lag(leader) OVER race IS DISTINCT FROM leader AS taken, lag(leader) OVER race AS former FROM leaders
  WINDOW race AS (PARTITION BY election_year, cd_municipio ORDER BY received_at)
)
SELECT election_year, cd_municipio, arg_max(leader, received_at) AS winner, max(received_at) FILTER (WHERE taken) AS decided_at,
       CAST(count(*) FILTER (WHERE taken AND former IS NOT NULL) AS BIGINT) AS lead_changes,
       CAST(max(counted) FILTER (WHERE taken) AS DOUBLE) / nullif(max(counted), 0) AS counted
FROM changes GROUP BY ALL"""

SINK_KEYED_JSON_SQL = "SELECT location_id, address, name, lat, lon FROM known_places"

# ------------------------------------------------------------------ data quality

REGISTRY_CONFLICTS_SQL = """
SELECT sg_ue, sq_candidato, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS records
FROM (SELECT sg_ue, sq_candidato, nm_urna_candidato, nr_candidato, sg_partido, nm_partido, count(*) AS n
      FROM candidacies GROUP BY ALL)
GROUP BY sg_ue, sq_candidato HAVING count(*) >= 2"""
UNREGISTERED_BALLOTS_SQL = """
SELECT v.cd_municipio, v.sq_candidato, min(v.nr_votavel) AS nr_votavel, CAST(sum(v.qt_votos) AS BIGINT) AS votes
FROM section_votes v
WHERE v.cd_municipio IS NOT NULL AND v.sq_candidato IS NOT NULL AND v.sq_candidato NOT IN ('-1', '-3')
  AND NOT EXISTS (SELECT 1 FROM candidacies c WHERE c.sg_ue = v.cd_municipio AND c.sq_candidato = v.sq_candidato)
GROUP BY v.cd_municipio, v.sq_candidato"""
UNKNOWN_PARTY_PREFIXES_SQL = f"""
SELECT cd_municipio, substr(nr_votavel, 1, 2) AS prefix, CAST(sum(qt_votos) AS BIGINT) AS votes,
       CAST(count(DISTINCT nr_votavel) AS BIGINT) AS ballots
FROM section_votes
WHERE {VALID} AND substr(nr_votavel, 1, 2) NOT IN (SELECT nr_partido FROM party_list)
GROUP BY cd_municipio, substr(nr_votavel, 1, 2)"""
PARTY_REGISTRY_MISMATCH_SQL = """
SELECT c.nr_partido, c.sg_partido, c.nm_partido,
       CASE WHEN p.nr_partido IS NULL THEN 'unknown_number'
            WHEN c.sg_partido IS DISTINCT FROM p.sg_partido THEN 'acronym' ELSE 'name' END AS issue,
       c.records
FROM (SELECT nr_partido, sg_partido, nm_partido, CAST(count(*) AS BIGINT) AS records FROM candidacies GROUP BY ALL) c
LEFT JOIN party_list p ON c.nr_partido = p.nr_partido
WHERE p.nr_partido IS NULL OR c.sg_partido IS DISTINCT FROM p.sg_partido OR c.nm_partido IS DISTINCT FROM p.nm_partido"""
ADDRESS_SPELLING_VARIANTS_SQL = f"""
SELECT cd_municipio, nm_local_votacao, norm, CAST(count(DISTINCT ds_local_votacao_endereco) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS rows
FROM (SELECT *, trim(regexp_replace(upper(nfc_normalize(ds_local_votacao_endereco)), '{WS}+', ' ', 'g'), ' ') AS norm
      FROM section_votes
      WHERE cd_municipio IS NOT NULL AND nm_local_votacao IS NOT NULL AND ds_local_votacao_endereco IS NOT NULL)
GROUP BY cd_municipio, nm_local_votacao, norm HAVING count(DISTINCT ds_local_votacao_endereco) >= 2"""
LOCATION_KEY_COLLISIONS_SQL = f"""
SELECT place_key, CAST(count(*) AS BIGINT) AS pairs
FROM (SELECT DISTINCT nm_local_votacao, ds_local_votacao_endereco, nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key
      FROM section_votes WHERE cd_municipio = {HOT})
WHERE place_key IS NOT NULL GROUP BY place_key HAVING count(*) >= 2"""
DUPLICATE_RETURN_ROWS_SQL = """
WITH whole AS (SELECT cd_municipio, count(*) AS n FROM section_votes GROUP BY ALL),
counts AS (SELECT cd_municipio, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
           FROM (SELECT *, count(*) AS n FROM section_votes GROUP BY ALL) GROUP BY cd_municipio),
corrected AS (
  SELECT cd_municipio, CAST(count(*) AS BIGINT) AS corrected_keys FROM (
    SELECT cd_municipio, nr_turno, nr_zona, nr_secao, ds_cargo, nr_votavel, count(*) AS values
    FROM (SELECT DISTINCT cd_municipio, nr_turno, nr_zona, nr_secao, ds_cargo, nr_votavel, qt_votos FROM section_votes)
    GROUP BY ALL HAVING count(*) >= 2)
  GROUP BY cd_municipio)
SELECT c.cd_municipio, c.rows, c.rows - c.distinct_rows AS exact_repeats, coalesce(k.corrected_keys, 0) AS corrected_keys
FROM counts c LEFT JOIN corrected k ON c.cd_municipio IS NOT DISTINCT FROM k.cd_municipio"""
VALIDATE_VOTE_RETURNS_SQL = """
SELECT dt_carga, cd_municipio, nr_zona, nr_secao, ds_cargo, nr_votavel, sq_candidato, qt_votos, reason FROM (
  SELECT *, CASE
    WHEN cd_municipio IS NULL THEN 'null_municipality'
    WHEN qt_votos IS NULL THEN 'null_count'
    WHEN qt_votos < 0 THEN 'negative_count'
    WHEN nr_votavel IS NULL THEN 'null_ballot'
    WHEN NOT regexp_full_match(nr_votavel, '[0-9]{2}|[0-9]{5}') THEN 'bad_ballot'
    WHEN sq_candidato IS NULL THEN 'null_candidate'
    WHEN nm_local_votacao IS NULL OR ds_local_votacao_endereco IS NULL THEN 'null_place'
  END AS reason FROM section_votes)
WHERE reason IS NOT NULL"""

_LATEST = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo, nr_votavel
      ORDER BY dt_carga DESC, qt_votos DESC NULLS LAST, sq_candidato DESC NULLS LAST,
               nm_local_votacao DESC NULLS LAST, ds_local_votacao_endereco DESC NULLS LAST) AS rn
    FROM section_votes) WHERE rn = 1
)"""
UPSERT_SECTION_RETURNS_SQL = _with(_LATEST) + (
    "SELECT nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo, nr_votavel, dt_carga, qt_votos, sq_candidato, "
    "nm_local_votacao, ds_local_votacao_endereco FROM latest"
)
STREAM_LATEST_RETURNS_SQL = _with(_LATEST) + (
    "SELECT nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo, nr_votavel, dt_carga, qt_votos FROM latest"
)
SECTION_RESULT_SHEET_SQL = _with(_LATEST) + """
SELECT nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo, CAST(sum(qt_votos) AS BIGINT) AS total,
       list({'nr_votavel': nr_votavel, 'qt_votos': qt_votos} ORDER BY nr_votavel NULLS FIRST) AS ballots,
       CAST(count(DISTINCT nm_local_votacao || ', ' || ds_local_votacao_endereco) AS BIGINT) AS place_keys
FROM latest GROUP BY nr_turno, cd_municipio, nr_zona, nr_secao, ds_cargo"""

# ------------------------------------------------------------------ reports

PARTY_TOTALS_BY_PLACE_SQL = TABULATION + """
SELECT place_key, party, CAST(sum(votes) AS BIGINT) AS votes, max(total_votes_location) AS total_votes_location,
       CASE WHEN party = 'BRANCO/NULO' THEN 0.0
            WHEN max(total_votes_location) IS NULL OR max(total_votes_location) = 0 THEN NULL
            ELSE round_even(CAST(sum(votes) AS DOUBLE) / max(total_votes_location) * 100 * 100, 0) / 100 END AS share
FROM facts GROUP BY place_key, party"""
PARTY_TOTALS_BY_MUNICIPALITY_SQL = """
WITH g AS (
  SELECT cd_municipio, nr_turno, ds_cargo,
         CASE WHEN nr_votavel = '95' THEN 'BRANCO' WHEN nr_votavel = '96' THEN 'NULO'
              WHEN nr_votavel IS NOT NULL THEN substr(nr_votavel, 1, 2) END AS party,
         CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes
  FROM section_votes GROUP BY ALL
)
SELECT cd_municipio, nr_turno, ds_cargo, party, votes,
       CASE WHEN party IS NULL OR party IN ('BRANCO', 'NULO') THEN NULL
            ELSE CAST(votes AS DOUBLE) / nullif(sum(CASE WHEN party IS NOT NULL AND party NOT IN ('BRANCO', 'NULO') THEN votes END)
                 OVER (PARTITION BY cd_municipio, nr_turno, ds_cargo), 0) * 100 END AS share
FROM g"""
PLACE_WINNERS_SQL = f"""
WITH per AS (
  SELECT nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key, ds_cargo, sq_candidato,
         CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes
  FROM section_votes
  WHERE cd_municipio = {HOT} AND nr_turno = 1 AND {VALID} AND sq_candidato IS NOT NULL AND sq_candidato <> '-3'
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY place_key, ds_cargo ORDER BY votes DESC, sq_candidato) AS rn
  FROM per WHERE place_key IS NOT NULL
)
SELECT place_key, ds_cargo, max(CASE WHEN rn = 1 THEN sq_candidato END) AS winner,
       max(CASE WHEN rn = 1 THEN votes END) AS votes,
       max(CASE WHEN rn = 1 THEN votes END) - coalesce(max(CASE WHEN rn = 2 THEN votes END), 0) AS margin
FROM ranked WHERE rn <= 2 GROUP BY place_key, ds_cargo"""
CANDIDATE_TOP_PLACES_SQL = TABULATION + """
SELECT sq_candidato, CAST(rank AS INTEGER) AS rank, location_id, proportion, votes FROM (
  SELECT *, row_number() OVER (PARTITION BY sq_candidato ORDER BY proportion DESC, votes DESC, location_id) AS rank
  FROM (SELECT DISTINCT sq_candidato, location_id, proportion, votes FROM facts
        WHERE proportion IS NOT NULL AND location_id IS NOT NULL))
WHERE rank <= 3"""
INVALID_VOTE_RATE_BY_PLACE_SQL = f"""
SELECT place_key, ds_cargo, blank, spoiled, total,
       CASE WHEN total = 0 THEN NULL ELSE CAST(blank + spoiled AS DOUBLE) / total END AS rate
FROM (SELECT nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key, ds_cargo,
             CAST(coalesce(sum(CASE WHEN nr_votavel = '95' THEN qt_votos END), 0) AS BIGINT) AS blank,
             CAST(coalesce(sum(CASE WHEN nr_votavel = '96' THEN qt_votos END), 0) AS BIGINT) AS spoiled,
             CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS total
      FROM section_votes WHERE cd_municipio = {HOT} GROUP BY ALL)"""
CANDIDATE_VOTE_CONCENTRATION_SQL = _with(HOT_ROWS, TALLY) + """
SELECT sq_candidato, CAST(count(*) AS BIGINT) AS places, CAST(sum(votes) AS BIGINT) AS total,
       sum(CAST(votes AS DOUBLE) * votes) / (CAST(sum(votes) AS DOUBLE) * sum(votes)) AS hhi,
       CAST(max(votes) AS DOUBLE) / sum(votes) AS top_share
FROM tally WHERE place_key IS NOT NULL AND votes > 0 GROUP BY sq_candidato"""
ROUND_COMPARISON_SQL = """
WITH rows AS (
  SELECT *, nm_local_votacao || ', ' || ds_local_votacao_endereco AS place_key
  FROM section_votes WHERE ds_cargo = 'Prefeito' AND cd_municipio IS NOT NULL
),
finalists AS (SELECT DISTINCT cd_municipio, sq_candidato FROM rows WHERE nr_turno = 2)
SELECT r.cd_municipio, r.sq_candidato, r.place_key,
       CAST(coalesce(sum(CASE WHEN nr_turno = 1 THEN qt_votos END), 0) AS BIGINT) AS votes_1,
       CAST(coalesce(sum(CASE WHEN nr_turno = 2 THEN qt_votos END), 0) AS BIGINT) AS votes_2,
       CAST(coalesce(sum(CASE WHEN nr_turno = 2 THEN qt_votos END), 0) - coalesce(sum(CASE WHEN nr_turno = 1 THEN qt_votos END), 0) AS BIGINT) AS change
FROM rows r JOIN finalists f ON r.cd_municipio = f.cd_municipio AND r.sq_candidato = f.sq_candidato
GROUP BY r.cd_municipio, r.sq_candidato, r.place_key"""
OFFICE_TOTALS_BY_MUNICIPALITY_SQL = f"""
SELECT cd_municipio, nr_turno, ds_cargo,
       CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
       CAST(coalesce(sum(CASE WHEN {VALID} THEN qt_votos END), 0) AS BIGINT) AS valid,
       CAST(count(DISTINCT (nr_zona, nr_secao)) AS BIGINT) AS sections,
       CAST(count(DISTINCT nm_local_votacao || ', ' || ds_local_votacao_endereco) AS BIGINT) AS places,
       CAST(count(DISTINCT CASE WHEN sq_candidato NOT IN ('-1', '-3') THEN sq_candidato END) AS BIGINT) AS candidates
FROM section_votes GROUP BY cd_municipio, nr_turno, ds_cargo"""
TOP_CANDIDATES_BY_MUNICIPALITY_SQL = """
WITH totals AS (
  SELECT cd_municipio, sq_candidato, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes
  FROM section_votes
  WHERE nr_turno = 1 AND ds_cargo = 'Vereador' AND cd_municipio IS NOT NULL
    AND sq_candidato IS NOT NULL AND sq_candidato NOT IN ('-1', '-3')
  GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cd_municipio ORDER BY votes DESC, sq_candidato) AS rank FROM totals),
names AS (SELECT sg_ue, sq_candidato, min(nm_urna_candidato) AS ballot_name FROM candidacies GROUP BY ALL)
SELECT r.cd_municipio, CAST(r.rank AS INTEGER) AS rank, r.sq_candidato, r.votes, n.ballot_name
FROM ranked r LEFT JOIN names n ON r.cd_municipio = n.sg_ue AND r.sq_candidato = n.sq_candidato
WHERE r.rank <= 10"""
APPROX_HEAVY_CANDIDATES_SQL = f"""
WITH sums AS (
  SELECT sq_candidato, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS est_votes
  FROM section_votes WHERE sq_candidato IS NOT NULL AND {VALID} GROUP BY sq_candidato
)
SELECT sq_candidato, est_votes FROM sums WHERE est_votes >= 0.01 * (SELECT sum(est_votes) FROM sums)"""
SAMPLED_PLACE_TOTALS_SQL = f"""
WITH sections AS (
  SELECT cd_municipio, nr_turno, nr_zona, nr_secao, sum(CASE WHEN {VALID} THEN qt_votos END) AS valid,
         CAST(('0x' || substr(md5('11:' || concat_ws('|', cd_municipio, nr_turno, nr_zona, nr_secao) || ':section'), 1, 8)) AS BIGINT)
           / 4294967296.0 < 0.1 AS sampled
  FROM section_votes WHERE cd_municipio IS NOT NULL GROUP BY cd_municipio, nr_turno, nr_zona, nr_secao
)
SELECT cd_municipio, CAST(count(*) FILTER (WHERE sampled) AS BIGINT) AS sampled,
       CAST(CASE WHEN count(*) FILTER (WHERE sampled) > 0
                 THEN round(coalesce(sum(valid) FILTER (WHERE sampled), 0) * count(*) / count(*) FILTER (WHERE sampled))
                 ELSE 0 END AS BIGINT) AS est_valid
FROM sections GROUP BY cd_municipio"""

# ------------------------------------------------------------------ streams (final state equals the batch result)

STREAM_CANDIDATE_TOTALS_SQL = """
SELECT cd_municipio, nr_turno, ds_cargo, sq_candidato, CAST(coalesce(sum(qt_votos), 0) AS BIGINT) AS votes,
       CAST(count(*) AS BIGINT) AS rows
FROM section_votes GROUP BY cd_municipio, nr_turno, ds_cargo, sq_candidato"""
STREAM_ARRIVAL_WINDOWS_SQL = """
SELECT cd_municipio, to_timestamp(floor(epoch(dt_carga) / 900) * 900) AS window_start, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (nr_turno, nr_zona, nr_secao)) AS BIGINT) AS sections, CAST(sum(qt_votos) AS BIGINT) AS votes
FROM section_votes GROUP BY cd_municipio, floor(epoch(dt_carga) / 900)"""

CANDIDATE_SWING_BY_ZONE_SQL = f"""
WITH rows AS (
  SELECT * FROM section_votes WHERE ds_cargo = 'Prefeito' AND cd_municipio IS NOT NULL AND {VALID}
),
per AS (
  SELECT cd_municipio, nr_zona, sq_candidato,
         coalesce(sum(CASE WHEN nr_turno = 1 THEN qt_votos END), 0) AS v1,
         coalesce(sum(CASE WHEN nr_turno = 2 THEN qt_votos END), 0) AS v2
  FROM rows GROUP BY ALL
),
tot AS (SELECT cd_municipio, nr_zona, sum(v1) AS t1, sum(v2) AS t2 FROM per GROUP BY ALL),
fin AS (SELECT DISTINCT cd_municipio, sq_candidato FROM rows WHERE nr_turno = 2)
SELECT p.cd_municipio, p.nr_zona, p.sq_candidato,
       CAST(p.v1 AS DOUBLE) / nullif(t.t1, 0) * 100 AS share_1,
       CAST(p.v2 AS DOUBLE) / nullif(t.t2, 0) * 100 AS share_2,
       CAST(p.v2 AS DOUBLE) / nullif(t.t2, 0) * 100 - CAST(p.v1 AS DOUBLE) / nullif(t.t1, 0) * 100 AS swing
FROM per p JOIN fin f ON p.cd_municipio = f.cd_municipio AND p.sq_candidato = f.sq_candidato
JOIN tot t ON p.cd_municipio = t.cd_municipio AND p.nr_zona = t.nr_zona"""

ALL = {
    "candidate_swing_by_zone": CANDIDATE_SWING_BY_ZONE_SQL,
    "valid_totals": VALID_TOTALS_SQL,
    "tally_votes": TALLY_VOTES_SQL,
    "distinct_candidates": DISTINCT_CANDIDATES_SQL,
    "distinct_parties": DISTINCT_PARTIES_SQL,
    "distinct_locations": DISTINCT_LOCATIONS_SQL,
    "dense_location_ids": DENSE_LOCATION_IDS_SQL,
    "candidate_summary": CANDIDATE_SUMMARY_SQL,
    "coordinate_collisions": COORDINATE_COLLISIONS_SQL,
    "collision_keeper": COLLISION_KEEPER_SQL,
    "geocode_coverage": GEOCODE_COVERAGE_SQL,
    "approx_heavy_candidates": APPROX_HEAVY_CANDIDATES_SQL,
    "sampled_place_totals": SAMPLED_PLACE_TOTALS_SQL,
    "sort_summary": SORT_SUMMARY_SQL,
    "limit_pending": LIMIT_PENDING_SQL,
    "outside_box_places": OUTSIDE_BOX_PLACES_SQL,
    "upsert_place_coordinates": UPSERT_PLACE_COORDINATES_SQL,
    "tabulate_municipality": TABULATE_MUNICIPALITY_SQL,
    "tabulate_all_municipalities": TABULATE_ALL_MUNICIPALITIES_SQL,
    "validate_vote_returns": VALIDATE_VOTE_RETURNS_SQL,
    "upsert_section_returns": UPSERT_SECTION_RETURNS_SQL,
    "export_map_files": EXPORT_MAP_FILES_SQL,
    "join_candidates": JOIN_CANDIDATES_SQL,
    "join_party_prefix": JOIN_PARTY_PREFIX_SQL,
    "join_valid_totals": JOIN_VALID_TOTALS_SQL,
    "join_location_ids": JOIN_LOCATION_IDS_SQL,
    "geocode_lookup": GEOCODE_LOOKUP_SQL,
    "geocode_fallback_chain": GEOCODE_FALLBACK_CHAIN_SQL,
    "geocode_retry": GEOCODE_RETRY_SQL,
    "merge_coordinates": MERGE_COORDINATES_SQL,
    "registry_conflicts": REGISTRY_CONFLICTS_SQL,
    "unregistered_ballots": UNREGISTERED_BALLOTS_SQL,
    "unknown_party_prefixes": UNKNOWN_PARTY_PREFIXES_SQL,
    "party_registry_mismatch": PARTY_REGISTRY_MISMATCH_SQL,
    "address_spelling_variants": ADDRESS_SPELLING_VARIANTS_SQL,
    "location_key_collisions": LOCATION_KEY_COLLISIONS_SQL,
    "duplicate_return_rows": DUPLICATE_RETURN_ROWS_SQL,
    "null_key_facts": NULL_KEY_FACTS_SQL,
    "location_key": LOCATION_KEY_SQL,
    "address_display": ADDRESS_DISPLAY_SQL,
    "address_query": ADDRESS_QUERY_SQL,
    "candidate_label": CANDIDATE_LABEL_SQL,
    "ballot_label": BALLOT_LABEL_SQL,
    "party_label": PARTY_LABEL_SQL,
    "vote_share": VOTE_SHARE_SQL,
    "project_results": PROJECT_RESULTS_SQL,
    "filter_pending": FILTER_PENDING_SQL,
    "clamp_to_bounds": CLAMP_TO_BOUNDS_SQL,
    "sink_keyed_json": SINK_KEYED_JSON_SQL,
    "sink_partitioned_json": SINK_PARTITIONED_JSON_SQL,
    "sink_summary_csv": SINK_SUMMARY_CSV_SQL,
    "filter_municipality": FILTER_MUNICIPALITY_SQL,
    "filter_offices": FILTER_OFFICES_SQL,
    "filter_valid_ballots": FILTER_VALID_BALLOTS_SQL,
    "stream_candidate_totals": STREAM_CANDIDATE_TOTALS_SQL,
    "stream_place_shares": STREAM_PLACE_SHARES_SQL,
    "stream_arrival_windows": STREAM_ARRIVAL_WINDOWS_SQL,
    "stream_latest_returns": STREAM_LATEST_RETURNS_SQL,
    "party_totals_by_place": PARTY_TOTALS_BY_PLACE_SQL,
    "party_totals_by_municipality": PARTY_TOTALS_BY_MUNICIPALITY_SQL,
    "place_winners": PLACE_WINNERS_SQL,
    "candidate_top_places": CANDIDATE_TOP_PLACES_SQL,
    "invalid_vote_rate_by_place": INVALID_VOTE_RATE_BY_PLACE_SQL,
    "candidate_vote_concentration": CANDIDATE_VOTE_CONCENTRATION_SQL,
    "round_comparison": ROUND_COMPARISON_SQL,
    "section_result_sheet": SECTION_RESULT_SHEET_SQL,
    "office_totals_by_municipality": OFFICE_TOTALS_BY_MUNICIPALITY_SQL,
    "top_candidates_by_municipality": TOP_CANDIDATES_BY_MUNICIPALITY_SQL,
    "map_tiles": MAP_TILES_SQL,
    "locate_by_house_number": LOCATE_BY_HOUSE_NUMBER_SQL,
    "nearest_polling_place": NEAREST_POLLING_PLACE_SQL,
    "race_decided_at": RACE_DECIDED_AT_SQL,
}
