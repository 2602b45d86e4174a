"""DuckDB reference queries that the tests use to verify the history jobs."""

from amparo.plans.feed.sql import FEED_REQUESTS
from amparo.plans.writes.sql import CHANGES, INCIDENT_CHANGES

INCIDENT_HISTORY = f"""
WITH {INCIDENT_CHANGES}
SELECT id, ong_id, value, created_seq, created_at, deleted_seq, deleted_at,
       floor((epoch_us(deleted_at) - epoch_us(created_at)) / 1000)::BIGINT AS open_ms
FROM history
"""

DAILY_BACKLOG = f"""
WITH {INCIDENT_CHANGES},
dated AS (
    SELECT make_timestamp(epoch_us(a.requested_at))::DATE AS day, status,
           coalesce(c.value, -h.value) AS value
    FROM answers a LEFT JOIN created c USING (seq) LEFT JOIN history h ON h.deleted_seq = a.seq
),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated
),
days AS (
    SELECT day,
           count(*) FILTER (status = 'registered') AS n_registered,
           count(*) FILTER (status = 'created') AS n_created,
           count(*) FILTER (status = 'deleted') AS n_deleted,
           count(*) FILTER (status NOT IN ('registered', 'created', 'deleted')) AS n_refused,
           coalesce(sum(value), 0) AS net
    FROM calendar LEFT JOIN dated USING (day) GROUP BY day
)
SELECT * EXCLUDE (net),
       ((SELECT count(*) FROM incidents) + sum(n_created - n_deleted) OVER so_far)::BIGINT
           AS open_count,
       (SELECT coalesce(sum(value), 0) FROM incidents) + sum(net) OVER so_far AS open_value
FROM days WINDOW so_far AS (ORDER BY day)
"""

REPLAY_SERVICE = f"""
WITH RECURSIVE {CHANGES},
questions AS (
    SELECT route, seq, caller FROM read_requests UNION SELECT 'sessions', seq, login FROM logins
)
SELECT route, seq, (
    SELECT count(*) FROM final_ongs o
    WHERE (route = 'ongs' OR o.id = caller) AND (o.seq IS NULL OR o.seq < q.seq)
) AS n_found
FROM questions q WHERE route IN ('ongs', 'sessions')
UNION ALL
SELECT route, seq, (
    SELECT count(*) FROM history
    WHERE (route = 'incidents' OR ong_id = caller)
      AND (created_seq IS NULL OR created_seq < seq) AND (deleted_seq IS NULL OR deleted_seq >= seq)
)
FROM questions WHERE route IN ('incidents', 'profile')
"""

# Rebuilds the full feed for every request.
REPLAYED_PAGES = f"""{CHANGES}, {FEED_REQUESTS},
candidates AS (
    SELECT list(struct_pack(h.id, created_seq, deleted_seq, owner_seq := o.seq) ORDER BY h.id)
           AS cases
    FROM history h JOIN final_ongs o ON o.id = h.ong_id
),
replayed AS MATERIALIZED (
    SELECT *, list_transform(
        list_filter(
            (SELECT cases FROM candidates),
            lambda c: coalesce(c.created_seq < seq, true) AND coalesce(c.owner_seq < seq, true)
                      AND coalesce(c.deleted_seq >= seq, true)
        )[least(page * 5 - 4, 2000000000):least(page * 5, 2000000000)],
        lambda c: c.id
    ) AS ids
    FROM feed_requests WHERE page IS NOT NULL
)"""

REPLAY_FEED_PAGES = f"""
WITH RECURSIVE {REPLAYED_PAGES}
SELECT seq, page, coalesce(array_to_string(ids, ','), '') AS incident_ids FROM replayed
"""

FEED_PAGING_DRIFT = f"""
WITH RECURSIVE {CHANGES}, {FEED_REQUESTS},
turns AS MATERIALIZED (
    SELECT seq, device, lag(seq) OVER own AS previous_seq, page
    FROM feed_requests WHERE page IS NOT NULL AND device IS NOT NULL
    WINDOW own AS (PARTITION BY device ORDER BY seq)
    QUALIFY page = lag(page) OVER own + 1
),
presence AS (
    SELECT t.seq, h.id, greatest(created_seq, o.seq) AS entered,
           coalesce(entered < previous_seq AND previous_seq <= deleted_seq, true) AS was_in,
           coalesce(entered < t.seq AND t.seq <= deleted_seq, true) AS is_in
    FROM turns t, history h JOIN final_ongs o ON o.id = h.ong_id
),
moves AS (
    SELECT seq, (count_if(was_in) OVER by_id + 4) // 5 AS old_page,
           (count_if(is_in) OVER by_id + 4) // 5 AS new_page
    FROM presence
    WINDOW by_id AS (PARTITION BY seq ORDER BY id)
    QUALIFY was_in AND is_in
)
SELECT t.*, count(*) FILTER (old_page = page AND new_page < page)::INT AS n_missed,
       count(*) FILTER (old_page = page - 1 AND new_page = page)::INT AS n_repeated
FROM turns t LEFT JOIN moves USING (seq) GROUP BY ALL
"""

INCIDENT_ID_GAPS = """
WITH ids AS (SELECT id FROM incidents WHERE id > 0 UNION ALL SELECT 0),
gaps AS (
    SELECT id + 1 AS first_id,
           coalesce(lead(id) OVER (ORDER BY id) - 1, (SELECT max(last_id) FROM incident_counter))
               AS last_id
    FROM ids
)
SELECT *, last_id - first_id + 1 AS n_missing FROM gaps WHERE last_id >= first_id
"""
