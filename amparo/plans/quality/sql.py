"""DuckDB reference queries that the tests compare with the data quality jobs' output."""

from amparo.plans.writes.sql import AMOUNT, INCIDENT_LOG, REGISTRATION_LOG, REQUESTS

_VALID_EMAIL = """(
    regexp_full_match(email, '[A-Za-z0-9.!#$%&''*+/=?^_`{|}~-]+@[A-Za-z0-9.-]+')
    AND list_bool_and(list_transform(
        string_split(split_part(email, '@', 2), '.'),
        lambda label: length(label) BETWEEN 1 AND 63 AND label = trim(label, '-')
    ))
)"""

_OVERLONG = """
texts AS (
    SELECT 'ongs' AS table_name, *
    FROM (SELECT id AS row_id, * FROM ongs)
    UNPIVOT (text FOR column_name IN (id, name, email, whatsapp, city, uf))
    UNION ALL
    SELECT 'incidents', *
    FROM (SELECT id::VARCHAR, title, description, ong_id FROM incidents)
    UNPIVOT (text FOR column_name IN (title, description, ong_id))
),
overlong AS (
    SELECT table_name, row_id, column_name, length(text)::INT AS n_chars,
           if(column_name = 'uf', 2, 255) AS max_chars
    FROM texts WHERE n_chars > max_chars
)"""

CHECK_NOT_NULL = """
SELECT 'ong_extracts' AS table_name, line_no, column_name
FROM ong_extracts
UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, name, email, whatsapp, city, uf))
WHERE text IS NULL
UNION ALL
SELECT 'incident_extracts', line_no, column_name
FROM (SELECT * REPLACE (id::VARCHAR AS id) FROM incident_extracts)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, title, description, value, ong_id))
WHERE text IS NULL
"""

CHECK_PRIMARY_KEY = """
WITH lines(table_name, row_id, line_no, content) AS (
    SELECT 'ong_extracts', id, line_no, [name, email, whatsapp, city, uf] FROM ong_extracts
    UNION ALL
    SELECT 'incident_extracts', id::VARCHAR, line_no, [title, description, value, ong_id]
    FROM incident_extracts
)
SELECT table_name, row_id, count(*) AS n_lines, count(DISTINCT content) AS n_versions,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM lines WHERE row_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_FOREIGN_KEY = """
SELECT id, ong_id, value, count(*) OVER (PARTITION BY ong_id) AS n_same_owner
FROM incidents WHERE ong_id NOT IN (SELECT id FROM ongs)
"""

CHECK_LENGTHS = f"WITH {_OVERLONG} SELECT * FROM overlong"

CHECK_EMAIL = f"""
SELECT id, email,
       CASE WHEN email = '' THEN 'empty' WHEN {_VALID_EMAIL} THEN 'valid' ELSE 'invalid'
       END AS verdict
FROM ongs
"""

COERCE_VALUE = rf"""
WITH amounts AS (
    SELECT line_no, value_text, {AMOUNT} AS amount,
           CASE WHEN amount IS NULL AND regexp_full_match(
               value_text, '-?(R\$[ \xa0]?)?(\d+|\d\d?\d?(\.\d\d\d)+)(,\d\d?)?')
           THEN try_cast(translate(value_text, ',.R$ ' || chr(160), '.') AS DECIMAL(18, 2))
           END AS suggested_amount
    FROM (SELECT line_no, trim(value, ' ') AS value_text FROM incident_extracts)
)
SELECT line_no,
       CASE WHEN value_text IS NULL THEN 'missing' WHEN amount IS NOT NULL THEN 'plain'
            WHEN suggested_amount IS NOT NULL THEN 'local' ELSE 'unreadable'
       END AS verdict,
       amount, suggested_amount
FROM amounts
"""

AUDIT_BODY_FIELDS = f"""
SELECT table_name, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
       END AS json_type,
       count(*) AS n_requests, used
FROM (
    (WITH {REGISTRATION_LOG}, {REQUESTS}
     SELECT 'ong_submissions' AS table_name, *,
            field IN ('name', 'email', 'whatsapp', 'city', 'uf') AS used
     FROM members)
    UNION ALL
    (WITH {INCIDENT_LOG}, {REQUESTS}
     SELECT 'incident_submissions', *, field IN ('title', 'description', 'value') FROM members)
)
GROUP BY ALL
"""

SCREEN_SUBMISSIONS = f"""
WITH submissions AS (
    (WITH {REGISTRATION_LOG}, {REQUESTS} SELECT 'ong_submissions' AS table_name, * FROM requests)
    UNION ALL BY NAME
    (WITH {INCIDENT_LOG}, {REQUESTS} SELECT 'incident_submissions' AS table_name, * FROM requests)
),
parsed AS (SELECT * FROM submissions WHERE well_formed),
required AS (
    SELECT table_name, seq, unnest(['name', 'email', 'whatsapp', 'city', 'uf']) AS field,
           unnest([name, email, whatsapp, city, uf]) AS text
    FROM parsed WHERE op = 'register'
    UNION ALL
    SELECT table_name, seq, unnest(['caller', 'title', 'description', 'value']),
           unnest([caller, title, description, value_text])
    FROM parsed WHERE op = 'create'
)
SELECT table_name, seq, 'malformed' AS rule, 'body' AS field, 'error' AS severity
FROM submissions WHERE NOT well_formed
UNION ALL
SELECT table_name, seq, 'missing_field', field, 'error' FROM required WHERE text IS NULL
UNION ALL
SELECT table_name, seq, 'bad_value', 'value', 'error'
FROM parsed WHERE op = 'create' AND value_text IS NOT NULL AND value IS NULL
UNION ALL
SELECT table_name, seq, 'too_long', field, 'warning'
FROM required WHERE field NOT IN ('caller', 'value') AND length(text) > if(field = 'uf', 2, 255)
UNION ALL
SELECT table_name, seq, 'bad_email', 'email', 'warning'
FROM parsed WHERE op = 'register' AND email <> '' AND NOT {_VALID_EMAIL}
UNION ALL
SELECT table_name, seq, 'unknown_owner', 'caller', 'warning'
FROM parsed ANTI JOIN ongs ON id = caller WHERE caller IS NOT NULL
"""

STRICT_MIGRATION = f"""
WITH {_OVERLONG},
long_ongs AS (SELECT row_id FROM overlong WHERE table_name = 'ongs')
SELECT 'ongs' AS table_name, id AS row_id,
       if(id IN (FROM long_ongs), 'too_long', 'loadable') AS verdict
FROM ongs
UNION ALL
SELECT 'incidents', id::VARCHAR,
       CASE WHEN id::VARCHAR IN (SELECT row_id FROM overlong WHERE table_name = 'incidents')
                THEN 'too_long'
            WHEN abs(value) >= 1000000 THEN 'value_overflow'
            WHEN ong_id NOT IN (SELECT id FROM ongs) THEN 'no_owner'
            WHEN ong_id IN (FROM long_ongs) THEN 'owner_refused'
            ELSE 'loadable'
       END
FROM incidents
"""

AMOUNT_OUTLIERS = """
WITH usual AS (
    SELECT ong_id, list(value ORDER BY value)[(count(*) + 1) // 2] AS usual_value
    FROM incidents WHERE value > 0 GROUP BY ong_id HAVING count(*) >= 5
)
SELECT id, ong_id, value, usual_value,
       CASE WHEN value <= 0 THEN 'not_positive'
            WHEN value > 50 * usual_value::DECIMAL(30, 2) THEN 'too_high'
            WHEN 50 * value::DECIMAL(30, 2) < usual_value THEN 'too_low'
       END AS flag
FROM incidents LEFT JOIN usual USING (ong_id) WHERE flag IS NOT NULL
"""

LOG_DELIVERY_AUDIT = """
WITH deliveries AS (
    SELECT 'change_log' AS table_name, seq, requested_at FROM change_log
    UNION ALL SELECT 'logins', seq, requested_at FROM logins
    UNION ALL SELECT 'read_requests', seq, requested_at FROM read_requests
),
lags AS (
    SELECT *, epoch_us(max(requested_at) OVER (PARTITION BY table_name ORDER BY seq))
              - epoch_us(requested_at) AS lag
    FROM deliveries
)
SELECT table_name, make_timestamp(epoch_us(requested_at))::DATE AS day, count(*) AS n_rows,
       count(DISTINCT seq) AS n_requests, count(DISTINCT seq) FILTER (lag > 60000000) AS n_late,
       max(lag) // 1000 AS max_lag_ms
FROM lags GROUP BY ALL
"""
