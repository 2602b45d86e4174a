"""DuckDB reference queries that the tests use to verify the owner jobs."""

RESOLVE_LOGINS = """
SELECT DISTINCT seq, login, if(id IS NULL, 'not_found', 'ok') AS status, name
FROM logins LEFT JOIN ongs ON id = login
"""

PROFILE_INCIDENTS = """
SELECT * FROM incidents WHERE ong_id IN (SELECT caller FROM read_requests WHERE route = 'profile')
"""

_IN_REAIS = """
if(value < 0, '-', '') || 'R$' || chr(160)
    || replace(format('{:,}', trunc(abs(value))::BIGINT), ',', '.')
    || ',' || right(value::VARCHAR, 2)"""

FORMAT_BRL = f"SELECT id, value, {_IN_REAIS} AS value_text FROM incidents"

PROFILE_REPORT = f"""
SELECT i.id, ong_id, name, row_number() OVER (PARTITION BY ong_id ORDER BY i.id) AS line_no,
       title, description, {_IN_REAIS} AS value_text
FROM incidents i JOIN ongs o ON o.id = i.ong_id
"""

EXCLUDE_INCIDENTS = """
SELECT * FROM incidents ANTI JOIN delete_requests ON incident_id = id AND caller = ong_id
"""

SCAN_INCIDENTS = "SELECT * FROM incidents"

LOOKUP_ONG_NAME = "SELECT id, name FROM ongs WHERE id IN (SELECT login FROM logins)"

LOOKUP_INCIDENT_OWNER = """
SELECT id, ong_id FROM incidents WHERE id IN (SELECT incident_id FROM delete_requests)
"""
