"""DuckDB implementations of the corpus queries that can be expressed in SQL."""

SOURCE_MIX = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size,
           ('0x' || left(md5('0:' || coalesce(doc_id::VARCHAR, '')), 8))::BIGINT * 4096 // 4294967296 AS lane,
           ('0x' || left(md5('0:' || coalesce(source, '')), 8))::BIGINT / 4294967296 AS shift
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), levels(step, level) AS (
    SELECT 0, 0::DOUBLE
    UNION ALL
    SELECT step + 1,
           (SELECT (1.5::DOUBLE * sum(source_size) - sum(if(weight * level >= 2 * source_size, 2 * source_size, 0)))
                   / sum(weight) FILTER (weight * level < 2 * source_size)
            FROM sources)
    FROM levels WHERE step <= (SELECT count(*) FROM sources)
), lined_up AS (
    SELECT doc_id, sized.source, size, source_size, shift,
           least(2 * source_size, weight * (SELECT max(level) FROM levels)) AS target,
           row_number() OVER (PARTITION BY sized.source ORDER BY size, lane, doc_id) AS place
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
), drawn AS (
    SELECT *, coalesce(target / nullif(source_size, 0), 0) AS expected,
           (floor(place * expected + shift) - floor((place - 1) * expected + shift))::BIGINT AS copies
    FROM lined_up
)
SELECT doc_id, size, source_size, target, copies * size AS taken, source, copies FROM drawn
"""
