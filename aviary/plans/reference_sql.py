"""DuckDB SQL stating what several jobs return, over the input tables as views.

Each constant is an independent statement of a job's result, used by the
tests to check the Spark plans. The observation table is spelled out as a
common table expression so each statement stands alone.
"""

# The observation fact table: confident identifications, their recordings, the species list.
_PREPARED = """
WITH ids AS (
  SELECT * FROM identifications
  WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND prediction >= 0.7
), prepared AS (
  SELECT r.user_anon, r.date, r.time, r.rec_type, r.point_count_loc, r.lat, r.lon, r.url,
         CAST(split_part(r.date, '-', 1) AS INTEGER) AS year,
         CAST(split_part(r.date, '-', 2) AS INTEGER) AS month,
         CAST(split_part(r.date, '-', 3) AS INTEGER) AS day,
         i.species, i.prediction, i.song_start, i.rec_id, i.result_id, i.isseen, i.isheard,
         s.finbif_species, s.identifier
  FROM ids i
  LEFT JOIN recordings r ON i.rec_id = r.rec_id
  LEFT JOIN species_list s ON i.species = s.species
), clean AS (
  SELECT user_anon, finbif_species, lat, lon, prediction FROM prepared
  WHERE user_anon IS NOT NULL AND finbif_species IS NOT NULL
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
    AND prediction > 0.9
    AND lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662
)
"""

PREPARE_OBSERVATIONS_SQL = _PREPARED + "SELECT * FROM prepared"

CLEAN_OBSERVATIONS_SQL = _PREPARED + "SELECT * FROM clean"

CLEAN_SPECIES_COUNTS_SQL = _PREPARED + """
SELECT finbif_species, count(*) AS count FROM clean GROUP BY finbif_species
"""

SPECIES_USER_COUNTS_SQL = _PREPARED + """
SELECT finbif_species, count(*) AS observations, count(DISTINCT user_anon) AS users
FROM clean GROUP BY finbif_species
"""

SPECIES_CONFIDENCE_STATS_SQL = _PREPARED + """
SELECT finbif_species, count(*) AS observations, avg(prediction) AS mean_prediction,
       stddev_samp(prediction) AS std_prediction, min(prediction) AS min_prediction,
       max(prediction) AS max_prediction
FROM prepared WHERE finbif_species IS NOT NULL GROUP BY finbif_species
"""

USER_ACTIVITY_SQL = _PREPARED + """
SELECT user_anon, count(DISTINCT rec_id) AS recordings, count(*) AS observations,
       count(DISTINCT finbif_species) AS species,
       count(DISTINCT CASE WHEN year IS NOT NULL AND month IS NOT NULL THEN (year, month) END) AS months
FROM prepared WHERE user_anon IS NOT NULL GROUP BY user_anon
"""

SPECIES_YEAR_MONTH_COUNTS_SQL = _PREPARED + """
SELECT finbif_species, year, month, count(*) AS observations, count(DISTINCT user_anon) AS users
FROM prepared
WHERE finbif_species IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY finbif_species, year, month
"""

REC_TYPE_BREAKDOWN_SQL = _PREPARED + """
SELECT rec_type, count(*) AS observations, count(*) FILTER (WHERE prediction >= 0.95) AS atlas_grade,
       count(DISTINCT finbif_species) AS species
FROM prepared GROUP BY rec_type
"""

MONTHLY_PROFILE_SQL = _PREPARED + """
, rows AS (
  SELECT finbif_species, month FROM prepared
  WHERE user_anon IS NOT NULL AND finbif_species IS NOT NULL AND month IS NOT NULL
), species AS (SELECT DISTINCT finbif_species FROM rows),
months AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT s.finbif_species, m.month,
       (SELECT count(*) FROM rows r WHERE r.finbif_species = s.finbif_species AND r.month = m.month) AS count
FROM species s, months m
"""

HOURLY_PROFILE_SQL = _PREPARED + """
, rows AS (
  SELECT finbif_species, TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) AS hour
  FROM prepared WHERE finbif_species IS NOT NULL AND time IS NOT NULL
), kept AS (SELECT * FROM rows WHERE hour BETWEEN 0 AND 23),
species AS (SELECT DISTINCT finbif_species FROM kept),
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24))
SELECT s.finbif_species, h.hour,
       (SELECT count(*) FROM kept k WHERE k.finbif_species = s.finbif_species AND k.hour = h.hour) AS count
FROM species s, hours h
"""

DISTINCT_SPECIES_SQL = _PREPARED + """
SELECT DISTINCT finbif_species FROM prepared WHERE finbif_species IS NOT NULL
"""

TOP_SPECIES_SQL = _PREPARED + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, finbif_species) AS INTEGER) AS rank,
         finbif_species, count(*) AS count
  FROM clean GROUP BY finbif_species
) WHERE rank <= 10
"""

TOP_USERS_SQL = _PREPARED + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_anon) AS INTEGER) AS rank,
         user_anon, count(*) AS count
  FROM clean GROUP BY user_anon
) WHERE rank <= 10
"""

SPECIES_SLUGS_SQL = _PREPARED + """
, sp AS (
  SELECT DISTINCT finbif_species, regexp_replace(finbif_species, '[^a-zA-Z0-9]', '_', 'g') AS slug
  FROM prepared WHERE finbif_species IS NOT NULL
)
SELECT finbif_species, slug, count(*) OVER (PARTITION BY slug) AS shared FROM sp
"""

ORPHAN_IDENTIFICATIONS_SQL = """
SELECT result_id, rec_id, species, prediction FROM identifications i
WHERE prediction IS NOT NULL AND NOT isnan(prediction) AND prediction >= 0.7
  AND (rec_id IS NULL OR NOT EXISTS (SELECT 1 FROM recordings r WHERE r.rec_id = i.rec_id))
"""

RECORDINGS_WITHOUT_OBSERVATIONS_SQL = """
WITH recs AS (SELECT DISTINCT rec_id FROM recordings)
SELECT r.rec_id, (SELECT count(*) FROM identifications i WHERE i.rec_id = r.rec_id) AS identifications
FROM recs r
WHERE NOT EXISTS (
  SELECT 1 FROM identifications i
  WHERE i.rec_id = r.rec_id AND i.prediction IS NOT NULL AND NOT isnan(i.prediction) AND i.prediction >= 0.7
)
"""

UNMATCHED_LABELS_SQL = """
SELECT i.species,
       CASE WHEN s.species IS NULL THEN 'unlisted' ELSE 'no identifier' END AS reason,
       count(*) AS rows,
       count(*) FILTER (WHERE i.prediction IS NOT NULL AND NOT isnan(i.prediction) AND i.prediction >= 0.7)
         AS confident_rows
FROM identifications i LEFT JOIN species_list s ON i.species = s.species
WHERE i.species IS NOT NULL AND (s.species IS NULL OR s.identifier IS NULL)
GROUP BY i.species, s.species
"""

UNUSABLE_POSITIONS_SQL = """
SELECT * FROM (
  SELECT rec_id, lat, lon,
    CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing'
         WHEN lat = 0 AND lon = 0 THEN 'zero'
         WHEN NOT (lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662) THEN 'outside'
    END AS reason
  FROM recordings
) WHERE reason IS NOT NULL
"""

SQUARES_TO_FETCH_SQL = """
SELECT DISTINCT ykj_n, ykj_e, CAST(ykj_n AS VARCHAR) || ':' || CAST(ykj_e AS VARCHAR) AS square_key
FROM squares q
WHERE NOT EXISTS (
  SELECT 1 FROM square_docs d
  WHERE d.file_name = CAST(q.ykj_n AS VARCHAR) || '_' || CAST(q.ykj_e AS VARCHAR) || '.json'
)
"""

LIMIT_SQUARES_SQL = """
SELECT row_order, ykj_n, ykj_e, square_name FROM squares q
WHERE EXISTS (
  SELECT 1 FROM square_docs d
  WHERE d.file_name = CAST(q.ykj_n AS VARCHAR) || '_' || CAST(q.ykj_e AS VARCHAR) || '.json'
)
ORDER BY row_order LIMIT 10000
"""

BOUNDARY_RINGS_SQL = """
SELECT DISTINCT ON (polygon_id, ring_id) name, polygon_id, ring_id, ring
FROM boundaries WHERE name = 'Finland'
"""

BOUNDARY_BOUNDS_SQL = """
WITH pts AS (SELECT unnest(ring) AS p FROM boundaries WHERE name = 'Finland')
SELECT min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y FROM pts
"""

RECONCILE_SPECIES_SQL = """
WITH syn AS (
  SELECT species, synonym_name FROM (
    SELECT l.species, t.scientific_name AS synonym_name,
           row_number() OVER (PARTITION BY l.species ORDER BY t.row_order) AS k
    FROM species_labels l JOIN taxonomy t
      ON t.synonyms IS NOT NULL AND strpos(t.synonyms, l.species) > 0
  ) WHERE k = 1
), named AS (
  SELECT l.species, l.label_index,
         CASE WHEN EXISTS (SELECT 1 FROM taxonomy t WHERE t.scientific_name = l.species)
              THEN l.species ELSE s.synonym_name END AS finbif_species
  FROM species_labels l LEFT JOIN syn s ON l.species = s.species
), ids AS (
  SELECT scientific_name, identifier FROM (
    SELECT scientific_name, identifier,
           row_number() OVER (PARTITION BY scientific_name ORDER BY row_order DESC) AS k
    FROM taxonomy
  ) WHERE k = 1
)
SELECT n.species, n.label_index, n.finbif_species, i.identifier
FROM named n LEFT JOIN ids i ON n.finbif_species = i.scientific_name
"""

CONFIDENCE_HISTOGRAM_SQL = _PREPARED + """
, b AS (SELECT min(prediction) AS lo0, max(prediction) AS hi0 FROM clean),
r AS (
  SELECT CASE WHEN lo0 IS NULL THEN 0.0 WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
         CASE WHEN hi0 IS NULL THEN 1.0 WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
  FROM b
), bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 101))
SELECT bins.bin, r.lo + (bins.bin - 1) * (r.hi - r.lo) / 100 AS lower,
       r.lo + bins.bin * (r.hi - r.lo) / 100 AS upper,
       (SELECT count(*) FROM clean c
        WHERE least(CAST(floor((c.prediction - r.lo) / ((r.hi - r.lo) / 100)) AS INTEGER) + 1, 100) = bins.bin)
         AS count
FROM bins, r
"""

INVALID_RECORDING_DATES_SQL = """
SELECT * FROM (
  SELECT rec_id, date,
    CASE WHEN date IS NULL THEN 'null'
         WHEN NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'format'
         WHEN TRY_CAST(date AS DATE) IS NULL THEN 'calendar'
    END AS reason
  FROM recordings
) WHERE reason IS NOT NULL
"""

DUPLICATE_IDENTIFICATIONS_SQL = """
SELECT result_id, count(*) AS rows,
       count(DISTINCT (species, prediction, song_start, rec_id, result_id, isseen, isheard,
                       orig_prediction, feedback, model_version)) AS distinct_rows,
       count(DISTINCT CASE WHEN NOT isnan(prediction) THEN prediction END) AS predictions,
       count(DISTINCT model_version) AS model_versions
FROM identifications GROUP BY result_id HAVING count(*) > 1
"""

# Vernacular names: header skipped, whitespace stripped, tab split, last line of an identifier wins.
_NAMES = """
WITH name_fields AS (
  SELECT line_no,
         string_split(regexp_replace(line, '^[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g'),
                      chr(9)) AS f
  FROM bird_names WHERE line_no <> 1
), name_rows AS (
  SELECT line_no, f[1] AS scientific_name, f[2] AS identifier, f[3] AS finnish_name
  FROM name_fields WHERE len(f) >= 3
), names AS (
  SELECT identifier, scientific_name, finnish_name, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY line_no DESC) AS k FROM name_rows
  ) WHERE k = 1
)
"""

NAME_LOOKUP_SQL = _NAMES + "SELECT identifier, scientific_name, finnish_name, line_no FROM names"

IDENTIFIERS_WITHOUT_NAMES_SQL = _PREPARED + """
, name_fields AS (
  SELECT line_no,
         string_split(regexp_replace(line, '^[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\pZ\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g'),
                      chr(9)) AS f
  FROM bird_names WHERE line_no <> 1
), name_rows AS (
  SELECT line_no, f[2] AS identifier, f[3] AS finnish_name FROM name_fields WHERE len(f) >= 3
), names AS (
  SELECT identifier, finnish_name FROM (
    SELECT *, row_number() OVER (PARTITION BY identifier ORDER BY line_no DESC) AS k FROM name_rows
  ) WHERE k = 1
), listed_ids AS (SELECT DISTINCT identifier FROM species_list WHERE identifier IS NOT NULL)
SELECT i.identifier, (SELECT count(*) FROM prepared p WHERE p.identifier = i.identifier) AS observations
FROM listed_ids i
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.identifier = i.identifier AND n.finnish_name <> '')
"""

SPECIES_MAP_POINTS_SQL = _PREPARED + """
, summer AS (
  SELECT finbif_species, user_anon, lat, lon, month FROM prepared
  WHERE finbif_species IS NOT NULL AND month IN (5, 6, 7)
    AND lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
    AND lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662
)
SELECT finbif_species, regexp_replace(finbif_species, '[^a-zA-Z0-9]', '_', 'g') AS slug,
       user_anon, lat, lon, month, count(*) OVER (PARTITION BY finbif_species) AS observation_count
FROM summer QUALIFY user_anon IS NOT NULL
"""

SPECIES_LIST_DRIFT_SQL = RECONCILE_SPECIES_SQL.replace(
    "SELECT n.species, n.label_index, n.finbif_species, i.identifier\nFROM named n",
    ", reconciled AS (SELECT n.species, n.label_index, n.finbif_species, i.identifier\nFROM named n",
) + """)
SELECT r.species,
       CASE WHEN s.species IS NULL THEN 'unlisted' ELSE 'changed' END AS status,
       s.finbif_species AS listed_finbif_species, s.identifier AS listed_identifier,
       r.finbif_species AS reconciled_finbif_species, r.identifier AS reconciled_identifier
FROM reconciled r LEFT JOIN species_list s ON r.species = s.species
WHERE s.species IS NULL
   OR s.finbif_species IS DISTINCT FROM r.finbif_species
   OR s.identifier IS DISTINCT FROM r.identifier
"""

SAMPLE_HEAD_RECORDINGS_SQL = """
SELECT * FROM recordings
ORDER BY rec_id NULLS FIRST, user_anon NULLS FIRST, date NULLS FIRST, time NULLS FIRST, rec_type NULLS FIRST,
         point_count_loc NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, url NULLS FIRST, real_obs NULLS FIRST,
         len NULLS FIRST, dur NULLS FIRST
LIMIT 100000
"""

SAMPLE_HEAD_IDENTIFICATIONS_SQL = """
SELECT * FROM identifications
ORDER BY result_id NULLS FIRST, species NULLS FIRST, prediction NULLS FIRST, song_start NULLS FIRST,
         rec_id NULLS FIRST, isseen NULLS FIRST, isheard NULLS FIRST, orig_prediction NULLS FIRST,
         feedback NULLS FIRST, model_version NULLS FIRST
LIMIT 100000
"""

# Stored documents with their square keys; only canonical '{n}_{e}.json' names count.
_KEYED_DOCS = """
WITH parsed AS (
  SELECT TRY_CAST(regexp_extract(file_name, '^(-?[0-9]+)_(-?[0-9]+)\\.json$', 1) AS INTEGER) AS n,
         TRY_CAST(regexp_extract(file_name, '^(-?[0-9]+)_(-?[0-9]+)\\.json$', 2) AS INTEGER) AS e,
         file_name, doc
  FROM square_docs
), keyed AS (
  SELECT n, e, doc FROM parsed
  WHERE n IS NOT NULL AND e IS NOT NULL
    AND file_name = CAST(n AS VARCHAR) || '_' || CAST(e AS VARCHAR) || '.json'
), entries AS (
  SELECT n, e, unnest(json_extract(doc, '$.data[*]')) AS entry FROM keyed
)
"""

SQUARE_METADATA_SQL = _KEYED_DOCS + """
SELECT n, e, json_extract_string(doc, '$.name') AS name,
       json_extract_string(doc, '$.activityCategory.value') AS activity_category,
       json_extract_string(doc, '$.birdAssociationArea.value') AS bird_association_area,
       CAST(coalesce(json_array_length(doc, '$.data'), 0) AS INTEGER) AS species_listed
FROM keyed
"""

SQUARE_SPECIES_SQL = _KEYED_DOCS + """
SELECT n, e, json_extract_string(entry, '$.speciesId') AS species_id,
       CASE WHEN json_type(entry, '$.atlasClass') = 'VARCHAR'
            THEN json_extract_string(entry, '$.atlasClass') END AS atlas_class,
       CASE WHEN json_type(entry, '$.atlasClass') = 'VARCHAR' THEN 'string'
            WHEN json_type(entry, '$.atlasClass') = 'OBJECT' THEN 'object'
            WHEN json_type(entry, '$.atlasClass') IS NULL OR json_type(entry, '$.atlasClass') = 'NULL' THEN 'null'
            ELSE 'other' END AS class_kind
FROM entries
"""

RECORDED_SPECIES_SQL = _KEYED_DOCS + """
SELECT DISTINCT n, e, json_extract_string(entry, '$.speciesId') AS species_id
FROM entries
WHERE json_extract_string(entry, '$.speciesId') IS NOT NULL
  AND NOT (json_type(entry, '$.atlasClass') = 'VARCHAR'
           AND json_extract_string(entry, '$.atlasClass') IN
               ('MY.atlasClassEnumA', 'MY.atlasClassEnumB', 'MY.atlasClassEnumC', 'MY.atlasClassEnumD'))
"""

SQUARE_EXPECTATIONS_SQL = _KEYED_DOCS.replace("FROM square_docs", "FROM expectations") + """
SELECT k.n, k.e, j.key AS finnish_name,
       TRY_CAST(json_extract_string(j.value, '$.predictions[0].value') AS DOUBLE) AS first_value,
       CAST(coalesce(json_array_length(j.value, '$.predictions'), 0) AS INTEGER) AS value_count
FROM keyed k, json_each(k.doc) j
"""

# The density grid, every cell listed: 0.2-degree hexagons over the envelope of 'Finland'.
_HEX_CELLS = """
, border_pts AS (SELECT unnest(ring) AS p FROM boundaries WHERE name = 'Finland'),
env AS (SELECT min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y FROM border_pts),
grid AS (
  SELECT min_x, min_y, CAST(0.1 AS DOUBLE) AS r, sqrt(3) * CAST(0.1 AS DOUBLE) AS h,
         CAST(floor((max_x - min_x) / CAST(0.2 AS DOUBLE)) AS INTEGER) + 2 AS cols,
         CAST(floor((max_y - min_y) / (sqrt(3) * CAST(0.1 AS DOUBLE))) AS INTEGER) + 2 AS rows
  FROM env
), cells AS (
  SELECT CAST(rr.range AS INTEGER) AS row, CAST(cc.range AS INTEGER) AS col, g.r, g.h,
         g.min_x + cc.range * (2 * g.r) + CASE WHEN rr.range % 2 = 1 THEN 1.5 * g.r ELSE 0 END AS center_x,
         g.min_y + rr.range * g.h AS center_y
  FROM grid g, range(0, g.rows) rr, range(0, g.cols) cc
)
"""

HEX_GRID_SQL = "WITH unused AS (SELECT 1)" + _HEX_CELLS + """
SELECT row, col, center_x, center_y,
       list_transform(range(6), lambda k: {'x': center_x + r * cos(radians(60 * k)),
                                      'y': center_y + r * sin(radians(60 * k))}) AS vertices
FROM cells
"""

# Every clean point tested against every cell (closed hexagons, shared edges count twice).
_HEX_POINT_CELLS = _PREPARED + _HEX_CELLS + """
, point_cells AS (
  SELECT p.finbif_species, c.row, c.col FROM clean p JOIN cells c
    ON abs(p.lat - c.center_y) <= c.h / 2
   AND sqrt(3) * abs(p.lon - c.center_x) + abs(p.lat - c.center_y) <= sqrt(3) * c.r
)
"""

HEX_COUNTS_SQL = _HEX_POINT_CELLS + "SELECT row, col, count(*) AS count FROM point_cells GROUP BY row, col"

SPECIES_HEX_COUNTS_SQL = _HEX_POINT_CELLS + """
SELECT finbif_species, row, col, count(*) AS count FROM point_cells GROUP BY finbif_species, row, col
"""

# Even-odd ray test of every clean point against every edge of the country's rings.
POINT_IN_COUNTRY_SQL = _PREPARED + """
, rings AS (SELECT DISTINCT ON (polygon_id, ring_id) ring FROM boundaries WHERE name = 'Finland'),
edges AS (
  SELECT ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM rings, range(1, len(ring)) t(i)
)
SELECT p.user_anon, p.finbif_species, p.lat, p.lon,
       (SELECT count(*) FROM edges e
        WHERE (e.y1 > p.lat) != (e.y2 > p.lat)
          AND p.lon < (e.x2 - e.x1) * (p.lat - e.y1) / (e.y2 - e.y1) + e.x1) % 2 = 1 AS inside
FROM clean p
"""


def _num(x: float) -> str:
    return f"CAST({x!r} AS DOUBLE)"


def _gridded_cte() -> str:
    """Prepared rows with a position, projected to the uniform grid step by step."""
    import math

    from aviary.functions import ykj

    f_w = 1.0 / ykj.WGS84_INV_F
    e2_w = f_w * (2 - f_w)
    tx, ty, tz = ykj.HELMERT_T
    rx, ry, rz = (r * math.pi / (180.0 * 3600.0) for r in ykj.HELMERT_R_ARCSEC)
    m = 1.0 + ykj.HELMERT_SCALE_PPM * 1e-6
    f_i = 1.0 / ykj.INTL_INV_F
    a_i = ykj.INTL_A
    b_i = a_i * (1 - f_i)
    e2_i = f_i * (2 - f_i)
    ep2_i = e2_i / (1 - e2_i)
    n = f_i / (2 - f_i)
    e_i = math.sqrt(e2_i)
    big_a = a_i / (1 + n) * (1 + n**2 / 4 + n**4 / 64 + n**6 / 256)
    alpha = ykj._krueger_alpha(n)
    xi = " + ".join(f"{_num(a)} * sin({2 * j} * _xip) * cosh({2 * j} * _etap)" for j, a in enumerate(alpha, 1))
    eta = " + ".join(f"{_num(a)} * cos({2 * j} * _xip) * sinh({2 * j} * _etap)" for j, a in enumerate(alpha, 1))
    cols = ("user_anon, date, time, rec_type, point_count_loc, lat, lon, url, year, month, day, species, "
            "prediction, song_start, rec_id, result_id, isseen, isheard, finbif_species, identifier")
    return f"""
, g0 AS (
  SELECT *, radians(lat) AS _phi, radians(lon) AS _lam FROM prepared
  WHERE lat IS NOT NULL AND NOT isnan(lat) AND lon IS NOT NULL AND NOT isnan(lon)
), g1 AS (SELECT *, {_num(ykj.WGS84_A)} / sqrt(1 - {_num(e2_w)} * sin(_phi) * sin(_phi)) AS _nu FROM g0
), g2 AS (
  SELECT *, (_nu * cos(_phi) * cos(_lam) - {_num(tx)}) / {_num(m)} AS _dx,
            (_nu * cos(_phi) * sin(_lam) - {_num(ty)}) / {_num(m)} AS _dy,
            (_nu * {_num(1 - e2_w)} * sin(_phi) - {_num(tz)}) / {_num(m)} AS _dz FROM g1
), g3 AS (
  SELECT *, _dx + {_num(rz)} * _dy - {_num(ry)} * _dz AS _x,
            {_num(-rz)} * _dx + _dy + {_num(rx)} * _dz AS _y,
            {_num(ry)} * _dx - {_num(rx)} * _dy + _dz AS _z FROM g2
), g4 AS (SELECT *, sqrt(_x * _x + _y * _y) AS _p FROM g3
), g5 AS (SELECT *, atan2(_z * {_num(a_i)}, _p * {_num(b_i)}) AS _th FROM g4
), g6 AS (
  SELECT *, atan2(_z + {_num(ep2_i * b_i)} * pow(sin(_th), 3), _p - {_num(e2_i * a_i)} * pow(cos(_th), 3)) AS _phik,
            atan2(_y, _x) - {_num(math.radians(ykj.YKJ_LON0))} AS _dl FROM g5
), g7 AS (SELECT *, sinh(atanh(sin(_phik)) - {_num(e_i)} * atanh({_num(e_i)} * sin(_phik))) AS _t FROM g6
), g8 AS (SELECT *, atan2(_t, cos(_dl)) AS _xip, atanh(sin(_dl) / sqrt(1 + _t * _t)) AS _etap FROM g7
), g9 AS (
  SELECT *, {_num(big_a)} * (_xip + {xi}) AS _north,
            {_num(big_a)} * (_etap + {eta}) + {_num(ykj.YKJ_FALSE_EASTING)} AS _east FROM g8
), gridded AS (
  SELECT {cols},
         CASE WHEN isfinite(_north) THEN CAST(floor(_north / 10000) AS INTEGER) END AS n,
         CASE WHEN isfinite(_east) THEN CAST(floor(_east / 10000) AS INTEGER) END AS e
  FROM g9
), pre AS (
  SELECT lat, lon, n, e, prediction, month, identifier, rec_id, result_id, song_start, isseen, isheard, date
  FROM gridded
  WHERE month BETWEEN 5 AND 7 AND prediction IS NOT NULL AND NOT isnan(prediction) AND prediction >= 0.95
)
"""


_GRIDDED = _PREPARED + _gridded_cte()

ADD_GRID_SQL = _GRIDDED + "SELECT * FROM gridded"

ATLAS_PREFILTER_SQL = _GRIDDED + "SELECT * FROM pre"

SPECIES_SQUARE_OCCUPANCY_SQL = _GRIDDED + """
SELECT finbif_species, count(DISTINCT (n, e)) AS squares, count(*) AS observations,
       count(DISTINCT user_anon) AS users
FROM gridded WHERE finbif_species IS NOT NULL AND n IS NOT NULL AND e IS NOT NULL
GROUP BY finbif_species
"""

SQUARE_SPECIES_RICHNESS_SQL = _GRIDDED + """
SELECT n, e, count(*) AS observations, count(DISTINCT finbif_species) AS species,
       count(DISTINCT user_anon) AS users
FROM gridded WHERE n IS NOT NULL AND e IS NOT NULL GROUP BY n, e
"""

_ATLAS_CLASSES = "('MY.atlasClassEnumA', 'MY.atlasClassEnumB', 'MY.atlasClassEnumC', 'MY.atlasClassEnumD')"


def _atlas_sql(rule: str, distinct_squares: bool = False) -> str:
    is_string = "json_type(entry, '$.atlasClass') = 'VARCHAR'"
    in_classes = f"json_extract_string(entry, '$.atlasClass') IN {_ATLAS_CLASSES}"
    marks = {
        "literal": f"NOT ({is_string} AND {in_classes})",
        "classes": f"({is_string} AND {in_classes})",
        "all": "TRUE",
    }[rule]
    keyed = """
, {name}_parsed AS (
  SELECT TRY_CAST(regexp_extract(file_name, '^(-?[0-9]+)_(-?[0-9]+)\\.json$', 1) AS INTEGER) AS n,
         TRY_CAST(regexp_extract(file_name, '^(-?[0-9]+)_(-?[0-9]+)\\.json$', 2) AS INTEGER) AS e,
         file_name, doc
  FROM {table}
), {name} AS (
  SELECT n, e, doc FROM {name}_parsed
  WHERE n IS NOT NULL AND e IS NOT NULL AND file_name = CAST(n AS VARCHAR) || '_' || CAST(e AS VARCHAR) || '.json'
)"""
    names = _NAMES.replace("WITH name_fields AS", ", name_fields AS")
    return _GRIDDED + names + keyed.format(name="docs", table="square_docs") + keyed.format(
        name="exps", table="expectations") + f"""
, ents AS (SELECT n, e, unnest(json_extract(doc, '$.data[*]')) AS entry FROM docs),
recorded AS (
  SELECT DISTINCT n, e, json_extract_string(entry, '$.speciesId') AS sid FROM ents
  WHERE json_extract_string(entry, '$.speciesId') IS NOT NULL AND {marks}
), expv AS (
  SELECT k.n, k.e, j.key AS fname,
         TRY_CAST(json_extract_string(j.value, '$.predictions[0].value') AS DOUBLE) AS v
  FROM exps k, json_each(k.doc) j
)
SELECT o.*, nm.finnish_name,
       -- Half-even on the decimal text of the value, so exact halves such as 5.015 round up to 5.02.
       CAST(round_even(CAST(CAST(x.v AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS atlas_prediction,
       json_extract_string(d.doc, '$.name') AS square_name,
       json_extract_string(d.doc, '$.activityCategory.value') AS activity_category,
       json_extract_string(d.doc, '$.birdAssociationArea.value') AS bird_association_area
FROM pre o
JOIN __SQUARES__ s ON s.ykj_n = o.n AND s.ykj_e = o.e
JOIN docs d ON d.n = o.n AND d.e = o.e
JOIN names nm ON nm.identifier = o.identifier AND nm.finnish_name <> ''
JOIN expv x ON x.n = o.n AND x.e = o.e AND x.fname = nm.finnish_name AND x.v >= 1.0
WHERE NOT EXISTS (SELECT 1 FROM recorded r WHERE r.n = o.n AND r.e = o.e AND r.sid = o.identifier)
""".replace("__SQUARES__", "(SELECT DISTINCT ykj_n, ykj_e FROM squares)" if distinct_squares else "squares")


ATLAS_CANDIDATES_SQL = _atlas_sql("literal")
ATLAS_CANDIDATES_CLASSES_SQL = _atlas_sql("classes")
ATLAS_CANDIDATES_ALL_SQL = _atlas_sql("all")

ATLAS_NEW_SPECIES_PER_SQUARE_SQL = """
SELECT n, e, identifier, any_value(finnish_name) AS finnish_name, any_value(atlas_prediction) AS atlas_prediction,
       count(*) AS observations, max(prediction) AS max_prediction
FROM (""" + _atlas_sql("literal", distinct_squares=True) + """) c
GROUP BY n, e, identifier
"""

CANDIDATES_PER_ASSOCIATION_AREA_SQL = """
SELECT bird_association_area, count(DISTINCT (n, e)) AS squares, count(*) AS candidates,
       count(DISTINCT identifier) AS species
FROM (""" + ATLAS_CANDIDATES_SQL + """) c
GROUP BY bird_association_area
"""

# Prepared observations of a species on a real calendar day.
_DATED = _PREPARED + """
, dated AS (
  SELECT *, try_cast(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS event_date FROM prepared
)
"""

SPECIES_SEASON_DATES_SQL = _DATED + """
, ranked AS (
  SELECT finbif_species, year, event_date, count(*) OVER s AS total,
         row_number() OVER (PARTITION BY finbif_species, year ORDER BY event_date) AS place
  FROM dated WHERE finbif_species IS NOT NULL AND event_date IS NOT NULL
  WINDOW s AS (PARTITION BY finbif_species, year)
)
SELECT finbif_species, year, count(*) AS observations, count(DISTINCT event_date) AS days, min(event_date) AS first_date,
       min(event_date) FILTER (WHERE 100 * place >= 5 * total) AS early_date,
       min(event_date) FILTER (WHERE 100 * place >= 50 * total) AS median_date,
       min(event_date) FILTER (WHERE 100 * place >= 95 * total) AS late_date, max(event_date) AS last_date
FROM ranked GROUP BY finbif_species, year
"""

SPECIES_REPORTING_RATES_SQL = _PREPARED + """
, efforts AS (
  SELECT CAST(split_part(date, '-', 1) AS INTEGER) AS year, CAST(split_part(date, '-', 2) AS INTEGER) AS month,
         count(DISTINCT rec_id) AS recordings
  FROM recordings WHERE date IS NOT NULL GROUP BY ALL
), species AS (
  SELECT DISTINCT finbif_species FROM prepared WHERE finbif_species IS NOT NULL
)
SELECT s.finbif_species, e.year, e.month, any_value(e.recordings) AS recordings,
       count(DISTINCT p.rec_id) AS with_species, count(DISTINCT p.rec_id) / any_value(e.recordings) AS rate
FROM species s CROSS JOIN efforts e
LEFT JOIN prepared p ON p.finbif_species = s.finbif_species AND p.year = e.year AND p.month = e.month
WHERE e.month BETWEEN 1 AND 12
GROUP BY s.finbif_species, e.year, e.month
"""

CONFIDENCE_RULE_RELIABILITY_SQL = _PREPARED + """
, rules AS (
  SELECT finbif_species, isseen, isheard, unnest(['preparation', 'statistics', 'atlas']) AS rule,
         unnest([prediction >= 0.7, prediction > 0.9, prediction >= 0.95]) AS passes
  FROM prepared WHERE finbif_species IS NOT NULL
)
SELECT finbif_species, rule, count(*) FILTER (WHERE passes) AS observations,
       count(*) FILTER (WHERE passes AND coalesce(isseen, isheard) IS NOT NULL) AS noted,
       count(*) FILTER (WHERE passes AND (isseen OR isheard)) AS confirmed,
       count(*) FILTER (WHERE passes AND (isseen OR isheard))
         / nullif(count(*) FILTER (WHERE passes AND coalesce(isseen, isheard) IS NOT NULL), 0) AS share
FROM rules GROUP BY finbif_species, rule
"""

CONFUSED_SPECIES_PAIRS_SQL = _PREPARED + """
, found AS (
  SELECT DISTINCT rec_id, song_start, finbif_species AS name FROM prepared
  WHERE finbif_species IS NOT NULL AND rec_id IS NOT NULL AND song_start IS NOT NULL AND NOT isnan(song_start)
), totals AS (
  SELECT name, count(*) AS moments FROM found GROUP BY name
)
SELECT a.name AS species_a, b.name AS species_b, count(*) AS shared, count(DISTINCT a.rec_id) AS recordings,
       any_value(ta.moments) AS moments_a, any_value(tb.moments) AS moments_b
FROM found a JOIN found b ON a.rec_id = b.rec_id AND a.song_start = b.song_start AND a.name < b.name
JOIN totals ta ON ta.name = a.name JOIN totals tb ON tb.name = b.name
GROUP BY a.name, b.name
"""

OCCURRENCE_EXPORT_SQL = _DATED + """
SELECT rec_id, finbif_species, identifier, min(event_date) AS event_date, min(user_anon) AS user_anon,
       min(time) AS time, min(lat) AS lat, min(lon) AS lon, count(DISTINCT result_id) AS detections,
       max(prediction) AS best_prediction
FROM dated
WHERE user_anon IS NOT NULL AND finbif_species IS NOT NULL AND prediction > 0.9 AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662
  AND identifier IS NOT NULL AND event_date IS NOT NULL
GROUP BY rec_id, finbif_species, identifier
"""

# Distances in kilometres on a sphere, as a macro-free expression over the aliases a and b.
_KM = """(2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
  + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))"""

_CLEAN_RECORDS = f"""
clean AS (
  SELECT DISTINCT rec_id, finbif_species, identifier, user_anon, lat, lon, date,
         TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS real_date
  FROM ({PREPARE_OBSERVATIONS_SQL})
  WHERE user_anon IS NOT NULL AND finbif_species IS NOT NULL AND prediction > 0.9
    AND lat BETWEEN 59.719384 AND 70.095071 AND lon BETWEEN 19.032174 AND 31.587662 AND NOT isnan(lat) AND NOT isnan(lon)
)"""

INDEPENDENT_CONFIRMATIONS_SQL = f"""
WITH {_CLEAN_RECORDS},
dated AS (SELECT DISTINCT rec_id, finbif_species, user_anon, lat, lon, real_date FROM clean WHERE real_date IS NOT NULL)
SELECT a.rec_id, a.finbif_species, count(DISTINCT b.user_anon) AS confirming_users, count(DISTINCT b.rec_id) AS confirming_recordings
FROM dated a LEFT JOIN dated b ON a.finbif_species = b.finbif_species AND a.user_anon <> b.user_anon
  AND abs(a.real_date - b.real_date) <= 7 AND {_KM} <= 10
GROUP BY ALL
"""

CANDIDATE_NEAREST_EARLIER_RECORD_SQL = f"""
WITH {_CLEAN_RECORDS},
dated AS (SELECT DISTINCT rec_id, identifier, lat, lon, real_date FROM clean WHERE real_date IS NOT NULL AND identifier IS NOT NULL),
found AS (
  SELECT DISTINCT c.rec_id, c.identifier, c.lat, c.lon, TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(c.date, '-', 1) AS INT),
         CAST(split_part(c.date, '-', 2) AS INT), CAST(split_part(c.date, '-', 3) AS INT)) AS DATE) AS real_date
  FROM ({ATLAS_CANDIDATES_SQL}) c
),
pairs AS (
  SELECT a.rec_id, a.identifier, {_KM} AS km, b.rec_id AS earlier, b.real_date AS earlier_date
  FROM found a LEFT JOIN dated b ON a.identifier = b.identifier AND b.real_date < a.real_date
  WHERE a.real_date IS NOT NULL
)
SELECT rec_id, identifier, CASE WHEN earlier IS NOT NULL THEN km END AS distance_km, earlier AS earlier_rec_id, earlier_date FROM pairs
QUALIFY row_number() OVER (PARTITION BY rec_id, identifier ORDER BY km, earlier_date DESC, earlier) = 1
"""

SPECIES_POPULATIONS_SQL = f"""
WITH RECURSIVE {_CLEAN_RECORDS},
r AS MATERIALIZED (SELECT DISTINCT rec_id, finbif_species AS s, lat, lon FROM clean),
near AS MATERIALIZED (SELECT a.s, a.rec_id AS a, b.rec_id AS b, {_KM} AS km FROM r a JOIN r b ON a.s = b.s AND {_KM} <= 10),
core AS MATERIALIZED (SELECT s, a FROM near GROUP BY ALL HAVING count(*) >= 5),
step AS MATERIALIZED (
  SELECT n.s, n.a, n.b FROM near n JOIN core c ON n.s = c.s AND n.a = c.a JOIN core d ON n.s = d.s AND n.b = d.a
),
reach AS (
  SELECT s, a AS root, a AS node FROM core
  UNION SELECT reach.s, root, step.b FROM reach JOIN step ON reach.s = step.s AND reach.node = step.a
),
population AS MATERIALIZED (SELECT s, node, min(root) AS lowest FROM reach GROUP BY ALL),
edge AS (
  SELECT n.s, n.a, n.b FROM near n JOIN core c ON n.s = c.s AND n.b = c.a
  WHERE (n.s, n.a) NOT IN (SELECT (s, a) FROM core)
  QUALIFY row_number() OVER (PARTITION BY n.s, n.a ORDER BY km, n.b) = 1
)
SELECT r.rec_id, r.s AS finbif_species,
       CASE WHEN p.node IS NOT NULL THEN 'core' WHEN e.a IS NOT NULL THEN 'edge' ELSE 'isolated' END AS kind,
       coalesce(p.lowest, q.lowest) AS population
FROM r LEFT JOIN population p ON r.s = p.s AND r.rec_id = p.node
LEFT JOIN edge e ON r.s = e.s AND r.rec_id = e.a LEFT JOIN population q ON e.s = q.s AND e.b = q.node
"""

LISTENING_SESSIONS_SQL = f"""
WITH starts AS (
  SELECT DISTINCT rec_id, user_anon, day + CAST(time AS TIME) AS start
  FROM (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT),
                                  CAST(split_part(date, '-', 3) AS INT)) AS DATE) AS day FROM recordings)
  WHERE user_anon IS NOT NULL AND day IS NOT NULL AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
),
marked AS (
  SELECT *, coalesce(start - lag(start) OVER (PARTITION BY user_anon ORDER BY start) >= INTERVAL 30 MINUTES, true) AS opens FROM starts
),
numbered AS (
  SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY user_anon ORDER BY start) AS session FROM marked
)
SELECT s.user_anon, strftime(min(s.start), '%Y-%m-%d %H:%M:%S') AS first_start,
       strftime(max(s.start), '%Y-%m-%d %H:%M:%S') AS last_start,
       count(DISTINCT s.rec_id) AS recordings, count(DISTINCT p.finbif_species) AS species
FROM numbered s LEFT JOIN ({PREPARE_OBSERVATIONS_SQL}) p ON s.rec_id = p.rec_id
GROUP BY s.user_anon, session
"""

SPECIES_TRENDS_SQL = f"""
WITH rates AS ({SPECIES_REPORTING_RATES_SQL}),
months AS (
  SELECT finbif_species, month, sum(year * recordings) / sum(recordings) AS mean_year, sum(with_species) / sum(recordings) AS p
  FROM rates GROUP BY ALL
),
sums AS (
  SELECT finbif_species, CAST(sum(with_species) AS BIGINT) AS with_species, sum((year - mean_year) * with_species) AS change,
         sum((year - mean_year) ** 2 * recordings) AS spread, sqrt(sum((year - mean_year) ** 2 * recordings * p * (1 - p))) AS error
  FROM rates JOIN months USING (finbif_species, month) GROUP BY ALL
)
SELECT finbif_species, with_species, change / nullif(spread, 0) AS slope, change / nullif(error, 0) AS z,
       CASE WHEN change / nullif(error, 0) >= 1.96 THEN 'up' WHEN change / nullif(error, 0) <= -1.96 THEN 'down' ELSE 'unclear' END AS trend
FROM sums
"""

SQUARE_RICHNESS_ESTIMATES_SQL = f"""
WITH located AS (SELECT DISTINCT n, e, rec_id, finbif_species FROM ({ADD_GRID_SQL}) WHERE n IS NOT NULL AND e IS NOT NULL AND finbif_species IS NOT NULL),
found AS (SELECT n, e, finbif_species, count(*) AS found_in FROM located GROUP BY ALL),
squares AS (
  SELECT n, e, count(*) AS species, count(*) FILTER (found_in = 1) AS once, count(*) FILTER (found_in = 2) AS twice FROM found GROUP BY ALL
),
estimates AS (
  SELECT n, e, m AS recordings, species, once, twice, species + (m - 1) / m * once * (once - 1) / (2 * (twice + 1)) AS estimate
  FROM squares JOIN (SELECT n, e, count(DISTINCT rec_id) AS m FROM located GROUP BY ALL) USING (n, e)
)
SELECT *, species / estimate AS completeness FROM estimates
"""
