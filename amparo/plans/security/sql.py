"""DuckDB reference queries that the tests compare with the security jobs' output."""

from amparo.plans.feed.sql import FEED_REQUESTS
from amparo.plans.writes.sql import INCIDENT_CHANGES

FORBIDDEN_DELETE_AUDIT = """
SELECT caller, caller IN (SELECT id FROM ongs) AS registered, count(*) AS n_requests,
       count(id) AS n_foreign, count(DISTINCT id) AS n_targets, count(DISTINCT ong_id) AS n_victims,
       min(requested_at) FILTER (id IS NOT NULL) AS first_at,
       max(requested_at) FILTER (id IS NOT NULL) AS last_at
FROM (SELECT DISTINCT * FROM delete_requests)
LEFT JOIN incidents ON id = incident_id AND ong_id <> caller
GROUP BY caller HAVING count(id) > 0
"""

EXPOSED_ID_LOGINS = """
WITH first_logins AS (
    SELECT * FROM logins WHERE login IN (SELECT id FROM ongs)
    QUALIFY row_number() OVER (PARTITION BY device, login ORDER BY requested_at, seq) = 1
)
SELECT l.seq, device, login AS ong_id, r.seq AS listing_seq,
       (epoch_us(l.requested_at) - epoch_us(r.requested_at)) // 1000 AS gap_ms
FROM first_logins l JOIN read_requests r USING (device)
WHERE route = 'ongs'
  AND epoch_us(l.requested_at) - epoch_us(r.requested_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY l.seq ORDER BY r.requested_at DESC, r.seq DESC) = 1
"""

UNDO_HIJACKED_WRITES = f"""
WITH {INCIDENT_CHANGES},
takeovers AS (SELECT ong_id, min(seq) AS login_seq FROM ({EXPOSED_ID_LOGINS}) GROUP BY ong_id)
SELECT id, if(deleted_seq IS NULL, 'removed', 'restored') AS action, title, description, value,
       ong_id, login_seq, coalesce(deleted_seq, created_seq) AS request_seq
FROM history JOIN takeovers USING (ong_id)
WHERE coalesce(created_seq > login_seq, false) <> coalesce(deleted_seq > login_seq, false)
"""

GUESSING_REACH = """
WITH RECURSIVE tried AS (
    SELECT DISTINCT device, login, id FROM logins LEFT JOIN ongs ON id = login
    WHERE device IS NOT NULL AND login IS NOT NULL
),
guessers AS (
    SELECT device FROM tried GROUP BY device
    HAVING count(*) - count(id) >= 10 AND 5 * (count(*) - count(id)) > 4 * count(*)
),
uses AS MATERIALIZED (SELECT device, id FROM tried WHERE id IS NOT NULL),
reached(ong_id, hops, origin_device) USING KEY (ong_id) AS (
    SELECT id, 1, min(device) FROM uses JOIN guessers USING (device) GROUP BY id
    UNION ALL
    SELECT b.id, min(hops) + 1, min(origin_device)
    FROM reached JOIN uses a ON a.id = ong_id JOIN uses b USING (device)
    WHERE b.id NOT IN (SELECT ong_id FROM recurring.reached)
    GROUP BY b.id
)
SELECT * FROM reached
"""

DELETE_SWEEPS = """
WITH runs AS (
    SELECT *, incident_id::HUGEINT - dense_rank() OVER (PARTITION BY caller ORDER BY incident_id)
              AS run
    FROM delete_requests WHERE caller IS NOT NULL AND incident_id IS NOT NULL
)
SELECT caller, min(incident_id) AS first_id, max(incident_id) AS last_id,
       count(DISTINCT incident_id) AS n_targets,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM runs GROUP BY caller, run HAVING n_targets >= 5
"""

FIND_CRAWLERS = f"""
WITH {FEED_REQUESTS},
days AS (
    SELECT device, count(DISTINCT seq) AS n,
           count(DISTINCT floor(epoch(requested_at) / 3600)) AS hours
    FROM read_requests WHERE device IS NOT NULL GROUP BY device, floor(epoch(requested_at) / 86400)
)
SELECT device, sum(n)::BIGINT AS n_requests, count(*) AS n_days,
       count(*) FILTER (hours >= 12) AS n_long_days,
       (SELECT max(page) FROM feed_requests f WHERE f.device = days.device) AS deepest_page
FROM days GROUP BY device HAVING n_long_days > 0
"""
