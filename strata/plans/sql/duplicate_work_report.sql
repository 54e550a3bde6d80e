-- Valid universal ids carried by two or more distinct local id texts.
SELECT trim(tconst, ' ') AS tconst, count(DISTINCT id) AS local_ids, count(*) AS rows,
       count(DISTINCT id) - 1 AS redundant_ids
FROM movies_info
WHERE tconst IS NOT NULL AND upper(trim(tconst, ' ')) NOT IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '')
GROUP BY 1
HAVING count(DISTINCT id) >= 2
