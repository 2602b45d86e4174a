"""DuckDB reference queries that the tests compare with the report jobs' output."""

from amparo.plans.writes.sql import INCIDENT_LOG, CHANGES, REQUESTS

_WEEK = "date_trunc('week', make_timestamp(epoch_us(requested_at)))::DATE"

ONG_FUNDING_SUMMARY = """
SELECT o.id AS ong_id, name, count(i.id) AS n_incidents, coalesce(sum(value), 0) AS total_value,
       max(value) AS max_value, max(i.id) AS latest_id,
       rank() OVER (ORDER BY coalesce(sum(value), 0) DESC) AS need_rank
FROM ongs o LEFT JOIN incidents i ON i.ong_id = o.id
GROUP BY o.id, name
"""

NEED_BY_LOCATION = """
WITH places AS (
    SELECT id AS owner, upper(trim(uf, ' ')) AS state, strip_accents(lower(trim(city, ' '))) AS city
    FROM ongs
),
levels AS (
    SELECT 'city' AS level, * FROM places
    UNION ALL SELECT 'state', owner, state, '' FROM places
    UNION ALL SELECT 'all', owner, '', '' FROM places
)
SELECT level, state, city, count(DISTINCT owner) AS n_ongs, count(DISTINCT ong_id) AS n_active,
       count(id) AS n_incidents, coalesce(sum(value), 0) AS total_value
FROM levels LEFT JOIN incidents ON ong_id = owner
GROUP BY level, state, city
"""

TOP_INCIDENTS_PER_STATE = """
SELECT upper(trim(uf, ' ')) AS state,
       row_number() OVER (PARTITION BY state ORDER BY value DESC, i.id)::INT AS slot,
       i.id, title, value, name, whatsapp
FROM incidents i JOIN ongs o ON o.id = i.ong_id
QUALIFY slot <= 5
"""

ONBOARDING_FUNNEL = f"""
WITH RECURSIVE {CHANGES},
logged_in AS (
    SELECT *, (SELECT min(l.seq) FROM logins l WHERE login = g.id AND l.seq > g.seq) AS login_seq
    FROM registered g
),
posted AS (
    SELECT *, (SELECT min(c.seq) FROM created c WHERE ong_id = g.id AND c.seq > login_seq)
              AS post_seq
    FROM logged_in g
),
withdrew AS (
    SELECT *, (SELECT min(deleted_seq) FROM history WHERE ong_id = g.id AND deleted_seq > post_seq)
              AS delete_seq
    FROM posted g
)
SELECT {_WEEK} AS week_start, count(*) AS n_registered, count(login_seq) AS n_logged_in,
       count(post_seq) AS n_posted, count(delete_seq) AS n_deleted
FROM withdrew GROUP BY week_start
"""

OWNER_RETENTION = f"""
WITH active AS (SELECT DISTINCT id, {_WEEK} AS week FROM logins JOIN ongs ON id = login),
cohorts AS (SELECT id, min(week) AS cohort_week FROM active GROUP BY id),
weeks AS (
    SELECT *, unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INT
              AS weeks_later
    FROM cohorts
)
SELECT cohort_week, weeks_later, count(*) AS cohort_size, count(a.id) AS n_active,
       count(a.id) / count(*) AS retention
FROM weeks w LEFT JOIN active a ON a.id = w.id AND week = cohort_week + 7 * weeks_later
GROUP BY cohort_week, weeks_later
"""

LOST_SUBMISSIONS = f"""
WITH {INCIDENT_LOG}, {REQUESTS}
SELECT f.seq, f.status, f.caller AS ong_id, o.email, f.title,
       min(r.seq) AS retry_seq, min(r.seq) IS NULL AS lost
FROM requests f
JOIN ongs o ON o.id = f.caller
LEFT JOIN (FROM requests WHERE status = 'created') r
    ON r.caller = f.caller AND r.title = f.title AND r.seq > f.seq
    AND epoch_us(r.requested_at) - epoch_us(f.requested_at) BETWEEN 0 AND 86400000000
WHERE f.status IN ('missing_field', 'bad_value') AND f.title IS NOT NULL
GROUP BY f.seq, f.status, f.caller, o.email, f.title
"""
