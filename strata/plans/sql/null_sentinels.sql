-- Distinct raw titles and their placeholder-cleaned form.
SELECT raw,
       CASE WHEN upper(trim(raw, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(raw, ' ') END AS cleaned
FROM (SELECT DISTINCT title AS raw FROM movies_info)
