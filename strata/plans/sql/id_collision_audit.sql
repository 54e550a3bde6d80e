-- Integer ids reached from two or more distinct raw id texts, per feed.
SELECT 'movies_info' AS table_name, id_filme, count(*) AS raw_variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT id, count(*) AS n, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme FROM movies_info GROUP BY id)
WHERE id_filme IS NOT NULL GROUP BY id_filme HAVING count(*) >= 2
UNION ALL
SELECT 'movies_financials' AS table_name, id_filme, count(*) AS raw_variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT id, count(*) AS n, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme FROM movies_financials GROUP BY id)
WHERE id_filme IS NOT NULL GROUP BY id_filme HAVING count(*) >= 2
UNION ALL
SELECT 'movies_metrics' AS table_name, id_filme, count(*) AS raw_variants, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT id, count(*) AS n, CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme FROM movies_metrics GROUP BY id)
WHERE id_filme IS NOT NULL GROUP BY id_filme HAVING count(*) >= 2
