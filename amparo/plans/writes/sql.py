"""DuckDB reference queries that the tests use to verify the write jobs' results.

The fragments define CTEs for a ``WITH RECURSIVE`` clause. They read from a request table named
``log`` that has the change log's columns.
"""

# Parses the value_text column as a decimal amount, or null if it is invalid.
AMOUNT = r"""
CASE WHEN regexp_full_match(trim(value_text, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
     THEN try_cast(trim(value_text, ' ') AS DECIMAL(18, 2)) END"""

REGISTRATION_LOG = """
log AS (
    SELECT *, 'register' AS op, NULL::VARCHAR AS caller, NULL::BIGINT AS incident_id
    FROM ong_submissions
)"""
INCIDENT_LOG = """
log AS (SELECT *, 'create' AS op, NULL::BIGINT AS incident_id FROM incident_submissions)"""

# DuckDB accepts trailing commas, NaN and Infinity in JSON, so check for them outside strings.
REQUESTS = rf"""
bodies AS (
    SELECT DISTINCT *,
           coalesce(json_valid(body) AND regexp_matches(body, '^\s*[{{]') AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf'
           ), false) AS well_formed
    FROM log
),
members AS (
    SELECT seq, key AS field, arg_max(m.type, m.id) AS kind,
           arg_max_null(m.value ->> '$', m.id) AS text
    FROM bodies, json_each(if(well_formed, body, '{{}}')) m
    GROUP BY seq, key
),
fields AS (
    SELECT seq,
           max(text) FILTER (field = 'name') AS name,
           max(text) FILTER (field = 'email') AS email,
           max(text) FILTER (field = 'whatsapp') AS whatsapp,
           max(text) FILTER (field = 'city') AS city,
           max(text) FILTER (field = 'uf') AS uf,
           max(text) FILTER (field = 'title') AS title,
           max(text) FILTER (field = 'description') AS description,
           max(text) FILTER (field = 'value') AS value_text
    FROM members GROUP BY seq
),
requests AS MATERIALIZED (
    SELECT *, {AMOUNT} AS value,
           CASE WHEN op = 'delete' THEN NULL
                WHEN op IS NULL OR op NOT IN ('register', 'create') THEN 'unknown_op'
                WHEN NOT well_formed THEN 'malformed'
                WHEN op = 'register' AND (name || email || whatsapp || city || uf) IS NULL
                    THEN 'missing_field'
                WHEN op = 'register' THEN 'registered'
                WHEN (caller || title || description || value_text) IS NULL THEN 'missing_field'
                WHEN value IS NULL THEN 'bad_value'
                ELSE 'created'
           END AS status
    FROM bodies LEFT JOIN fields USING (seq)
)"""

# Processes registrations sequentially, accumulating the ids already issued.
REGISTERED = """
queue AS MATERIALIZED (
    SELECT seq, row_number() OVER (ORDER BY seq) AS turn, list(id ORDER BY attempt) AS candidates
    FROM (
        SELECT seq, attempt, left(sha256('seed:' || seq || ':' || attempt), 8) AS id
        FROM (SELECT seq, unnest(range(32)) AS attempt FROM requests WHERE status = 'registered')
    ) ANTI JOIN ongs USING (id)
    GROUP BY seq
),
served(turn, seq, issued) AS (
    SELECT 0::BIGINT, NULL::BIGINT, []::VARCHAR[]
    UNION ALL
    SELECT q.turn, q.seq, list_append(
        issued, list_filter(candidates, lambda id: NOT list_contains(issued, id))[1])
    FROM served s JOIN queue q ON q.turn = s.turn + 1
),
registered AS MATERIALIZED (
    SELECT seq, requested_at, issued[-1] AS id, name, email, whatsapp, city, uf
    FROM requests JOIN served USING (seq)
)"""

CREATED = """
created AS (
    SELECT seq, requested_at,
           row_number() OVER (ORDER BY seq) + greatest(
               0, (SELECT max(id) FROM incidents), (SELECT max(last_id) FROM incident_counter)
           ) AS id,
           title, description, value, caller AS ong_id
    FROM requests WHERE status = 'created'
)"""

INCIDENT_CHANGES = f"""
log AS (SELECT * FROM change_log), {REQUESTS}, {CREATED},
ever AS (SELECT * FROM incidents UNION ALL BY NAME SELECT * FROM created),
history AS MATERIALIZED (
    SELECT e.id, e.title, e.description, e.value, e.ong_id,
           e.seq AS created_seq, e.requested_at AS created_at,
           min(d.seq) AS deleted_seq, arg_min(d.requested_at, d.seq) AS deleted_at
    FROM ever e LEFT JOIN (SELECT * FROM requests WHERE op = 'delete') d
        ON d.incident_id = e.id AND d.caller = e.ong_id AND (e.seq IS NULL OR d.seq > e.seq)
    GROUP BY ALL
),
final_incidents AS (
    SELECT id, title, description, value, ong_id FROM history WHERE deleted_seq IS NULL
),
answers AS (
    SELECT r.seq, r.requested_at, r.op, r.incident_id,
           CASE WHEN r.status IS NOT NULL THEN r.status
                WHEN h.id IS NULL OR r.seq < created_seq OR r.seq > deleted_seq THEN 'not_found'
                WHEN r.seq = deleted_seq THEN 'deleted'
                ELSE 'forbidden'
           END AS status
    FROM requests r LEFT JOIN history h ON h.id = r.incident_id
)"""

CHANGES = f"""{INCIDENT_CHANGES}, {REGISTERED},
final_ongs AS (SELECT * FROM ongs UNION ALL BY NAME SELECT * FROM registered)"""

REGISTER_ONGS = f"""
WITH RECURSIVE {REGISTRATION_LOG}, {REQUESTS}, {REGISTERED}
SELECT seq, status, g.id, g.name, g.email, g.whatsapp, g.city, g.uf
FROM requests LEFT JOIN registered g USING (seq)
"""

CREATE_INCIDENTS = f"""
WITH {INCIDENT_LOG}, {REQUESTS}, {CREATED}
SELECT seq, status, c.id, c.title, c.description, c.value, c.ong_id,
       CASE WHEN status = 'created' THEN o.id IS NULL END AS orphan
FROM requests LEFT JOIN created c USING (seq) LEFT JOIN ongs o ON o.id = c.ong_id
"""

DELETE_INCIDENTS = """
WITH judged AS (
    SELECT seq, incident_id, ong_id,
           CASE WHEN id IS NULL OR bool_or(caller = ong_id) OVER earlier THEN 'not_found'
                WHEN caller = ong_id THEN 'deleted'
                ELSE 'forbidden'
           END AS status
    FROM (SELECT DISTINCT * FROM delete_requests) LEFT JOIN incidents ON id = incident_id
    WINDOW earlier AS (
        PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, incident_id, status, CASE WHEN status <> 'not_found' THEN ong_id END AS owner
FROM judged
"""

APPLY_CHANGES = f"""
WITH RECURSIVE {CHANGES}
SELECT a.seq, op, status, g.id AS ong_id,
       CASE status WHEN 'created' THEN c.id WHEN 'deleted' THEN a.incident_id END AS incident_id,
       CASE WHEN status = 'created' THEN o.id IS NULL OR coalesce(o.seq > a.seq, false)
       END AS orphan
FROM answers a
LEFT JOIN registered g ON g.seq = a.seq
LEFT JOIN created c ON c.seq = a.seq
LEFT JOIN final_ongs o ON o.id = c.ong_id
"""

INGEST_ONGS_JSON = f"""
WITH {REGISTRATION_LOG}, {REQUESTS}
SELECT seq, name, email, whatsapp, city, uf, status = 'registered' AS valid FROM requests
"""

INGEST_INCIDENTS_JSON = f"""
WITH {INCIDENT_LOG}, {REQUESTS}
SELECT seq, title, description, value, value_text, caller AS ong_id, status = 'created' AS valid
FROM requests
"""

ASSIGN_ONG_IDS = f"""
WITH RECURSIVE {REGISTRATION_LOG}, {REQUESTS}, {REGISTERED}
SELECT seq, g.id, count(i.id) AS n_adopted
FROM registered g LEFT JOIN incidents i ON i.ong_id = g.id
GROUP BY seq, g.id
"""

ASSIGN_INCIDENT_IDS = (
    f"WITH {INCIDENT_LOG}, {REQUESTS}, {CREATED} SELECT seq, id, ong_id FROM created"
)

AUTHORIZE_DELETES = f"""
SELECT incident_id, max(owner) AS owner, max(seq) FILTER (status = 'deleted') AS deleted_seq,
       count(*) FILTER (status = 'forbidden') AS n_forbidden,
       count(*) FILTER (status = 'not_found') AS n_not_found
FROM ({DELETE_INCIDENTS}) GROUP BY incident_id
"""
