-- One raw catalogue row per canonical work key: newest load, then smallest id text.
WITH k AS (
  SELECT *, COALESCE(CASE WHEN upper(trim(tconst, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(tconst, ' ') END, id) AS chave
  FROM movies_info)
SELECT chave, id, tconst, title, original_title, release_date, runtime, original_language, status,
       overview, tagline, ingestion_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY chave ORDER BY ingestion_datetime DESC NULLS LAST,
        id ASC NULLS LAST, tconst ASC NULLS FIRST, title ASC NULLS FIRST, original_title ASC NULLS FIRST,
        release_date ASC NULLS FIRST, runtime ASC NULLS FIRST, original_language ASC NULLS FIRST,
        status ASC NULLS FIRST, overview ASC NULLS FIRST, tagline ASC NULLS FIRST) AS rn
  FROM k)
WHERE rn = 1
