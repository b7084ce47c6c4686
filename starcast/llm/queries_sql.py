"""DuckDB reference implementations of the two corpus queries that are fully expressible in SQL."""

HAMMING_NEIGHBOURS = """
WITH codes AS (
    SELECT vec_id,
           array_to_string([IF(x > 0 AND NOT isnan(x), 1, 0) FOR x IN embedding], '') AS bits
    FROM embeddings WHERE len(embedding) > 0
),
pairs AS (
    SELECT asked.vec_id AS query_id, found.vec_id AS neighbor_id,
           hamming(asked.bits, found.bits)::INT AS distance
    FROM codes asked, codes found WHERE asked.vec_id % 20 = 0
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank
FROM pairs QUALIFY rank <= 10
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH split AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS pieces,
           count(*) OVER (PARTITION BY source) AS host_pages
    FROM documents
),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT * EXCLUDE (pieces), unnest(pieces) AS line, unnest(range(len(pieces))) AS place
          FROM split)
),
judged AS (
    SELECT *, bare <> '' AND n_pages >= 5 AND n_pages / host_pages > 0.02 AS unwanted
    FROM (SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages FROM lines)
),
rebuilt AS (
    SELECT doc_id, count(*) AS n, count(*) FILTER (unwanted) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT unwanted), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rest AS text, IF(documents.text <> '', n, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
