"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from amparo.plans.writes.sql import INCIDENT_LOG, CHANGES, INCIDENT_CHANGES, REQUESTS

STREAM_CHANGES = f"""
WITH RECURSIVE {CHANGES}
SELECT 'ongs' AS table_name, id AS row_id, name AS label, NULL AS value, NULL AS ong_id
FROM final_ongs
UNION ALL
SELECT 'incidents', id::VARCHAR, title, value, ong_id FROM final_incidents
"""

STREAM_OWNER_TOTALS = f"""
WITH {INCIDENT_CHANGES}
SELECT ong_id, count(created_seq) AS n_created, count(deleted_seq) AS n_deleted,
       count(*) FILTER (deleted_seq IS NULL) AS open_count,
       coalesce(sum(value) FILTER (deleted_seq IS NULL), 0) AS open_value
FROM history GROUP BY ong_id
"""

STREAM_NEW_INCIDENTS = f"""
WITH {INCIDENT_LOG}, {REQUESTS}
SELECT seq, requested_at, title, value, id AS ong_id, o.name, o.whatsapp, o.email, o.city, o.uf
FROM requests JOIN ongs o ON id = caller WHERE status = 'created'
"""

STREAM_ROUTE_TRAFFIC = """
WITH requests(log, seq, requested_at, route) AS (
    SELECT 1, seq, requested_at, if(op IN ('register', 'create', 'delete'), op, 'other')
    FROM change_log
    UNION
    SELECT 2, seq, requested_at, 'sessions' FROM logins
    UNION
    SELECT 3, seq, requested_at, if(route IN ('ongs', 'incidents', 'profile'), route, 'other')
    FROM read_requests
)
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, route,
       count(*) AS n_requests
FROM requests GROUP BY ALL
"""

STREAM_LOGIN_GUESSING = """
WITH attempts AS (
    SELECT *, to_timestamp((floor(epoch(requested_at) / 300) - unnest([0, 1])) * 300)
              AS window_start
    FROM (SELECT DISTINCT * FROM logins WHERE device IS NOT NULL)
)
SELECT device, window_start, count(*) - count(id) AS n_failed, count(id) AS n_ok
FROM attempts LEFT JOIN ongs ON id = login
GROUP BY device, window_start HAVING n_failed >= 10
"""

STREAM_VISITS = """
WITH gaps AS (
    SELECT *, epoch_us(requested_at)
              - epoch_us(lag(requested_at) OVER (PARTITION BY device ORDER BY requested_at)) AS gap
    FROM (SELECT DISTINCT * FROM read_requests WHERE device IS NOT NULL)
),
visits AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY device ORDER BY requested_at)
              AS visit
    FROM gaps
)
SELECT device, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS n_requests, count(*) FILTER (route = 'incidents') AS n_feed,
       count(*) FILTER (route = 'profile') AS n_profile
FROM visits GROUP BY device, visit
"""

STREAM_LOGIN_FOLLOWUPS = """
SELECT l.seq, login AS ong_id, r.seq AS profile_seq,
       (epoch_us(r.requested_at) - epoch_us(l.requested_at)) // 1000 AS delay_ms
FROM logins l
LEFT JOIN (FROM read_requests WHERE route = 'profile') r ON r.device = l.device AND caller = login
    AND epoch_us(r.requested_at) - epoch_us(l.requested_at) BETWEEN 0 AND 300000000
WHERE l.device IS NOT NULL AND login IN (SELECT id FROM ongs)
QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY r.requested_at, r.seq) = 1
"""
