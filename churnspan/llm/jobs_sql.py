"""DuckDB equivalents of the corpus jobs expressible in plain SQL. They expect a ``documents`` view with unique ids."""

EXACT_DUPLICATES_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM compared
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), windows AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER in_text AS last,
           [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY number)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS removed
    FROM (
        FROM windows WHERE last IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
    )
)
SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '') AS text,
       count(*) AS n_lines, count(removed) AS n_removed
FROM lines LEFT JOIN covered USING (doc_id, number)
GROUP BY doc_id
"""
