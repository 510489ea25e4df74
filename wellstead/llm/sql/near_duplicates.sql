WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT n, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT n, string_agg(word, ' ') OVER (
        PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT n, count(*) AS size FROM shingles GROUP BY n
), links AS MATERIALIZED (
    SELECT a, b
    FROM (
        SELECT x.n AS a, y.n AS b, count(*) AS shared
        FROM shingles AS x JOIN shingles AS y USING (shingle)
        WHERE x.n <> y.n GROUP BY ALL
    ) JOIN sizes AS x ON x.n = a JOIN sizes AS y ON y.n = b
    WHERE 100 * shared >= 80 * (x.size + y.size - shared)
), reached AS (
    SELECT n, doc_id FROM docs
    UNION
    SELECT b, doc_id FROM reached JOIN links ON a = n
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.n = docs.n) AS component_id,
    (SELECT count(*) FROM links WHERE a = docs.n) AS n_links
FROM docs LEFT JOIN sizes USING (n)
