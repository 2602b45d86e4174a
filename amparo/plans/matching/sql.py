"""DuckDB reference queries that the tests use to verify the matching jobs."""

REPEATED_INCIDENTS = r"""
SELECT id, ong_id, value, min(id) OVER same AS first_id, count(*) OVER same AS n_postings
FROM incidents
WINDOW same AS (
    PARTITION BY ong_id, value,
        trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' '),
        trim(regexp_replace(lower(description), '[ \t\r\n]+', ' ', 'g'), ' ')
)
QUALIFY id > first_id
"""

# DuckDB computes edit distance over bytes, so map each code point in ``texts`` to a single byte.
_ONE_BYTE_TEXTS = """
alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters,
           string_agg(if(code < 128, chr(code::INT), error('too many letters')), '' ORDER BY code)
               AS codes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM texts)
    )
),
coded AS MATERIALIZED (
    SELECT *, translate(text, (SELECT letters FROM alphabet), (SELECT codes FROM alphabet)) AS code
    FROM texts
)"""

SUGGEST_ORPHAN_OWNERS = f"""
WITH texts AS (
    SELECT ong_id, count(*) AS n_incidents, lower(trim(ong_id, ' ')) AS text
    FROM incidents WHERE ong_id NOT IN (SELECT id FROM ongs) GROUP BY ong_id
    UNION ALL
    SELECT id, NULL, id FROM ongs
), {_ONE_BYTE_TEXTS},
nearest AS (
    SELECT a.ong_id, a.n_incidents, b.ong_id AS id, levenshtein(a.code, b.code)::INT AS distance
    FROM (FROM coded WHERE n_incidents > 0) a
    LEFT JOIN (FROM coded WHERE n_incidents IS NULL) b ON levenshtein(a.code, b.code) <= 1
    QUALIFY rank() OVER (PARTITION BY a.ong_id ORDER BY distance) = 1
)
SELECT ong_id, n_incidents, count(id) AS n_candidates, distance,
       CASE WHEN count(id) = 1 THEN min(id) END AS suggested_id
FROM nearest GROUP BY ong_id, n_incidents, distance
"""

SIMILAR_ONG_NAMES = f"""
WITH folded AS (
    SELECT id, strip_accents(lower(trim(COLUMNS(['name', 'city', 'uf']), ' '))) FROM ongs
),
texts AS (SELECT id, name AS text, city, uf FROM folded WHERE name <> '' AND city <> ''),
{_ONE_BYTE_TEXTS}
SELECT a.id, b.id AS match_id, levenshtein(a.code, b.code)::INT AS distance
FROM coded a JOIN coded b USING (city, uf)
WHERE a.id <> b.id AND distance <= 2
QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id) = 1
"""

MERGE_DUPLICATE_ONGS = """
WITH RECURSIVE phones AS (
    SELECT id, regexp_replace(whatsapp, '[^0-9]', '', 'g') AS digits,
           if(length(digits) IN (12, 13) AND digits LIKE '55%', digits[3:], digits) AS phone
    FROM ongs
),
contacts AS (
    SELECT id, lower(trim(email, ' ')) AS contact FROM ongs WHERE email LIKE '%@%'
    UNION ALL
    SELECT id, phone FROM phones WHERE length(phone) IN (10, 11) AND phone NOT LIKE '0%'
),
links AS MATERIALIZED (SELECT a.id, b.id AS other FROM contacts a JOIN contacts b USING (contact)),
connected(id, other) AS (
    SELECT id, id FROM ongs
    UNION
    SELECT c.id, l.other FROM connected c JOIN links l ON l.id = c.other
)
SELECT id, min(other) AS survivor_id, count(*) AS group_size,
       coalesce(sum(n), 0)::BIGINT AS group_incidents
FROM connected LEFT JOIN (SELECT ong_id, count(*) AS n FROM incidents GROUP BY 1) ON ong_id = other
GROUP BY id
"""
