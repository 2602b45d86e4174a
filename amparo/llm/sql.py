"""The exact deduplications in DuckDB's SQL. The tests compare the jobs with these statements."""

# Two copies of a run lie on one diagonal of the table of all pairs of equal lines.
DOCUMENTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
pairs AS (
    SELECT a.doc_id, a.place, b.doc_id AS other, a.place - b.place AS shift,
           regexp_matches(line, '[^\x20\x09-\x0D]') AS filled,
           a.place - row_number() OVER (PARTITION BY a.doc_id, other, shift ORDER BY a.place) AS run
    FROM lines a JOIN lines b USING (line)
    WHERE (b.doc_id, b.place) < (a.doc_id, a.place)
),
repeated AS (
    SELECT DISTINCT doc_id, place, true AS gone FROM pairs
    QUALIFY bool_or(filled) OVER (PARTITION BY doc_id, other, shift, run)
),
edited AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '') AS kept
    FROM lines LEFT JOIN repeated USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN edited USING (doc_id)
"""

REPEATED_PASSAGE_REPORT = r"""
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, sha256(string_agg(word, ' ') OVER ahead), NULL) AS digest
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, digest IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY digest) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""
