-- The latest release that has happened (as of 2026-12-31) and the 24- and 60-month window starts.
WITH canon AS (
  SELECT * EXCLUDE (rn)
  FROM (
    SELECT *, row_number() OVER (PARTITION BY chave ORDER BY ingestion_datetime DESC NULLS LAST,
          id ASC NULLS LAST, tconst ASC NULLS FIRST, title ASC NULLS FIRST, original_title ASC NULLS FIRST,
          release_date ASC NULLS FIRST, runtime ASC NULLS FIRST, original_language ASC NULLS FIRST,
          status ASC NULLS FIRST, overview ASC NULLS FIRST, tagline ASC NULLS FIRST) AS rn
    FROM (SELECT *, COALESCE(CASE WHEN upper(trim(tconst, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(tconst, ' ') END, id) AS chave FROM movies_info))
  WHERE rn = 1),
movies_keyed AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, CASE WHEN upper(trim(title, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(title, ' ') END AS titulo, CASE WHEN upper(trim(original_title, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(original_title, ' ') END AS titulo_original,
         COALESCE(CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{4}/\d{2}/\d{2}') THEN try_strptime(release_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(release_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(release_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(release_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(release_date, '%m-%d-%Y')::DATE END) AS data_lancamento,
         CAST(year(COALESCE(CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(release_date, '%Y-%m-%d')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{4}/\d{2}/\d{2}') THEN try_strptime(release_date, '%Y/%m/%d')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(release_date, '%d/%m/%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(release_date, '%m/%d/%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(release_date, '%d-%m-%Y')::DATE END, CASE WHEN regexp_full_match(release_date, '\d{2}-\d{2}-\d{4}') THEN try_strptime(release_date, '%m-%d-%Y')::DATE END)) AS INTEGER) AS ano_lancamento,
         CASE WHEN regexp_full_match(regexp_replace(runtime, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(runtime, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS duracao_minutos, CASE WHEN upper(trim(original_language, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(original_language, ' ') END AS idioma_original,
         CASE regexp_replace(replace(upper(trim(status, ' ')), '-', ' '), '\s+', ' ', 'g') WHEN 'RELEASED' THEN 'Lançado' WHEN 'POST PRODUCTION' THEN 'Pós-Produção' WHEN 'IN PRODUCTION' THEN 'Em Produção' WHEN 'PLANNED' THEN 'Planejado' WHEN 'RUMORED' THEN 'Rumores' WHEN 'CANCELED' THEN 'Cancelado' ELSE 'Não Informado' END AS status_filme, CASE WHEN NOT regexp_full_match(regexp_replace(replace(regexp_replace(regexp_replace(CASE WHEN upper(trim(overview, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(overview, ' ') END, '["\\\s]+\d+(\.\d+)?$', ''), '["\\]{2,}', '"', 'g'), '\', ''), '^["\s]+|["\s]+$', '', 'g'), '\s*') THEN regexp_replace(replace(regexp_replace(regexp_replace(CASE WHEN upper(trim(overview, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(overview, ' ') END, '["\\\s]+\d+(\.\d+)?$', ''), '["\\]{2,}', '"', 'g'), '\', ''), '^["\s]+|["\s]+$', '', 'g') END AS sinopse,
         CASE WHEN upper(trim(tagline, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(tagline, ' ') END AS frase_divulgacao, ingestion_datetime, chave
  FROM canon),
dim AS (
  SELECT row_number() OVER (ORDER BY id_filme ASC NULLS LAST, titulo ASC NULLS LAST,
           titulo_original ASC NULLS LAST, data_lancamento ASC NULLS LAST, ano_lancamento ASC NULLS LAST,
           duracao_minutos ASC NULLS LAST, idioma_original ASC NULLS LAST, status_filme ASC NULLS LAST,
           sinopse ASC NULLS LAST, frase_divulgacao ASC NULLS LAST, ingestion_datetime ASC NULLS LAST) AS sk_movie_id,
         CAST(id_filme AS VARCHAR) AS id_filme, titulo, data_lancamento, ano_lancamento, duracao_minutos,
         idioma_original, status_filme, sinopse, ingestion_datetime
  FROM movies_keyed),
anchor AS (
  SELECT max(data_lancamento) AS a FROM dim WHERE status_filme = 'Lançado' AND data_lancamento <= DATE '2026-12-31')
SELECT a AS anchor, CAST(a - INTERVAL 24 MONTH AS DATE) AS start_24, CAST(a - INTERVAL 60 MONTH AS DATE) AS start_60
FROM anchor
