"""DuckDB reference queries that the tests use to verify the transfer jobs' results."""

from amparo.plans.writes.sql import AMOUNT, CHANGES

# Upserts the valid extract rows in `lines` into `stored`.
_UPSERT = """
newest AS (
    SELECT * EXCLUDE (line_no) FROM lines QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM stored)
SELECT *, if(id IN (SELECT id FROM stored), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN changed USING (id)
"""

IMPORT_ONGS = f"""
WITH stored AS (SELECT * FROM ongs),
lines AS (SELECT * FROM ong_extracts WHERE COLUMNS(*) IS NOT NULL), {_UPSERT}"""

IMPORT_INCIDENTS = f"""
WITH stored AS (SELECT * FROM incidents),
typed AS (
    SELECT line_no, id, title, description, {AMOUNT} AS value, ong_id
    FROM (SELECT * RENAME (value AS value_text) FROM incident_extracts)
),
lines AS (SELECT * FROM typed WHERE COLUMNS(*) IS NOT NULL), {_UPSERT}"""

RECONCILE_EXTRACTS = f"""
WITH typed AS (
    SELECT line_no, id, title, description, {AMOUNT} AS value, ong_id
    FROM (SELECT * RENAME (value AS value_text) FROM incident_extracts)
),
lines AS (
    SELECT 'ongs' AS table_name, * FROM ong_extracts WHERE COLUMNS(*) IS NOT NULL
    UNION ALL BY NAME
    SELECT 'incidents' AS table_name, * FROM typed WHERE COLUMNS(*) IS NOT NULL
),
stored AS (
    SELECT 'ongs' AS table_name, * FROM ongs
    UNION ALL BY NAME
    SELECT 'incidents' AS table_name, * FROM incidents
),
newest AS (SELECT * FROM lines QUALIFY line_no = max(line_no) OVER (PARTITION BY table_name, id))
SELECT table_name, id AS row_id, column_name, line_no, stored_value, extract_value
FROM (UNPIVOT stored ON COLUMNS(* EXCLUDE (table_name, id))::VARCHAR
      INTO NAME column_name VALUE stored_value)
JOIN (UNPIVOT newest ON COLUMNS(* EXCLUDE (table_name, id, line_no))::VARCHAR
      INTO NAME column_name VALUE extract_value) USING (table_name, id, column_name)
WHERE stored_value <> extract_value
"""

SYNC_DATABASE = f"""
WITH RECURSIVE {CHANGES}
SELECT 'ongs' AS table_name, id AS row_id, if(seq IS NULL, 'unchanged', 'inserted') AS action,
       name, email, whatsapp, city, uf
FROM final_ongs
UNION ALL BY NAME
SELECT 'incidents' AS table_name, id::VARCHAR AS row_id,
       if(f.id IS NULL, 'deleted', if(i.id IS NULL, 'inserted', 'unchanged')) AS action,
       f.title, f.description, f.value, f.ong_id
FROM incidents i FULL JOIN final_incidents f USING (id)
"""

ARCHIVE_REQUEST_LOGS = """
SELECT table_name, seq, make_timestamp(epoch_us(requested_at))::DATE AS day,
       count(*) AS n_deliveries, * EXCLUDE (table_name, seq)
FROM (
    SELECT 'change_log' AS table_name, * FROM change_log
    UNION ALL BY NAME SELECT 'logins' AS table_name, * FROM logins
    UNION ALL BY NAME SELECT 'read_requests' AS table_name, * FROM read_requests
)
GROUP BY ALL
"""

LIST_ONGS = "SELECT * FROM ongs"

DATABASE_ROUNDTRIP = """
SELECT i.*, o.* EXCLUDE (id) FROM incidents i LEFT JOIN ongs o ON o.id = i.ong_id
"""

EXPORT_JSON = DATABASE_ROUNDTRIP

TABLE_LIFECYCLE = """
WITH tables(table_name, names, types, n_rows) AS (
    SELECT 'ongs', ['id', 'name', 'email', 'whatsapp', 'city', 'uf'],
           ['string', 'string', 'string', 'string', 'string', 'string'], count(*)
    FROM ongs
    UNION ALL
    SELECT 'incidents', ['id', 'title', 'description', 'value', 'ong_id'],
           ['bigint', 'string', 'string', 'decimal(18,2)', 'string'], count(*)
    FROM incidents
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position,
       unnest(types) AS data_type, 0::BIGINT AS rows_created, n_rows AS values_loaded,
       false AS exists_after_drop
FROM tables
"""
