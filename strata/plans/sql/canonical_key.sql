-- Distinct (tconst, id) pairs and their canonical work key.
SELECT tconst, id,
       COALESCE(CASE WHEN upper(trim(tconst, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(tconst, ' ') END, id) AS chave
FROM (SELECT DISTINCT tconst, id FROM movies_info)
