"""DuckDB reference queries for the feed jobs. The tests compare job results against them."""

from amparo.plans.writes.sql import CHANGES

FEED = """
feed AS (
    SELECT i.*, o.name, o.whatsapp, o.email, o.city, o.uf
    FROM incidents i JOIN ongs o ON o.id = i.ong_id
),
paged AS (
    SELECT *,
           (row_number() OVER (ORDER BY id) - 1) // 5 + 1 AS page,
           ((row_number() OVER (ORDER BY id) - 1) % 5 + 1)::INT AS slot
    FROM feed
)"""

FEED_REQUESTS = """
feed_requests AS (
    SELECT DISTINCT seq, requested_at, device,
           CASE WHEN page IS NULL THEN 1
                WHEN regexp_full_match(page, '[0-9]{1,18}') THEN nullif(page::BIGINT, 0)
           END AS page
    FROM read_requests WHERE route = 'incidents'
)"""

INCIDENT_FEED = f"WITH {FEED} SELECT * FROM feed"

FEED_PAGE = f"WITH {FEED} SELECT * FROM feed ORDER BY id LIMIT 5"

FEED_PAGE_WITH_TOTAL = f"""
WITH {FEED}
SELECT *, (SELECT count(*) FROM incidents) AS total_count FROM feed ORDER BY id LIMIT 5
"""

PAGINATE_FEED = f"WITH {FEED} SELECT * FROM paged"

COUNT_INCIDENTS = f"""
WITH {FEED}
SELECT *, (total_count + 4) // 5 AS pages_announced, (feed_count + 4) // 5 AS pages_filled
FROM (SELECT (SELECT count(*) FROM incidents) AS total_count, count(*) AS feed_count FROM feed)
"""

ANSWER_FEED_REQUESTS = f"""
WITH {FEED}, {FEED_REQUESTS},
pages AS (SELECT page, string_agg(id, ',' ORDER BY id) AS ids FROM paged GROUP BY page)
SELECT seq,
       CASE WHEN page IS NULL THEN 'invalid_page' WHEN ids IS NULL THEN 'past_end' ELSE 'ok'
       END AS status,
       page,
       CASE WHEN page IS NOT NULL THEN coalesce(ids, '') END AS incident_ids,
       CASE WHEN page IS NOT NULL THEN (SELECT count(*) FROM incidents) END AS total_count
FROM feed_requests LEFT JOIN pages USING (page)
"""

INCIDENT_IMPRESSIONS = f"""
WITH {FEED}, {FEED_REQUESTS}
SELECT id, ong_id, page, count(seq) AS n_views, count(DISTINCT device) AS n_devices,
       max(requested_at) AS last_viewed_at
FROM paged LEFT JOIN feed_requests USING (page)
GROUP BY id, ong_id, page
"""

SEARCH_FEED = rf"""
WITH {FEED},
hits AS (
    SELECT id, title, value, name, count(*)::INT AS n_hits
    FROM (
        SELECT *, unnest(regexp_extract_all(
            strip_accents(lower(title || ' ' || description)), '[\pL\p{{Nd}}]+')) AS word
        FROM feed
    )
    WHERE word IN ('racao', 'filhotes')
    GROUP BY id, title, value, name
    HAVING count(DISTINCT word) = 2
)
SELECT *, (row_number() OVER (ORDER BY n_hits DESC, id) + 4) // 5 AS page FROM hits
"""

REFRESH_FEED = f"""
WITH RECURSIVE {CHANGES},
old_feed AS (SELECT i.*, o.name, o.uf FROM incidents i JOIN ongs o ON o.id = i.ong_id),
new_feed AS (SELECT i.*, o.name, o.uf FROM final_incidents i JOIN final_ongs o ON o.id = i.ong_id)
SELECT id, 'added' AS action, title, value, ong_id, name, uf
FROM new_feed ANTI JOIN old_feed USING (id)
UNION ALL
SELECT id, 'removed', title, value, ong_id, name, uf FROM old_feed ANTI JOIN new_feed USING (id)
"""
