-- Reviews whose rating falls outside [0, 10] (a NULL rating passes).
WITH sreviews AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, trim(nome, ' ') AS nome_usuario,
         CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(nota, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(nota, '^\s+|\s+$', '', 'g') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(regexp_replace(nota, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(nota, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END AS nota_usuario,
         CASE WHEN trim(comentario, ' ') IS NULL OR trim(comentario, ' ') = '' THEN 'Sem comentário'
              ELSE trim(comentario, ' ') END AS comentario_usuario,
         ingestion_datetime
  FROM (SELECT id, nome, nota, comentario, max(ingestion_datetime) AS ingestion_datetime
        FROM movie_reviews GROUP BY id, nome, nota, comentario))
SELECT 'silver.tb_avaliacoes_usuarios' AS table_name, 'faixa_nota_usuario' AS check_name, CAST(count(*) AS BIGINT) AS total_records, CAST(count(*) FILTER (WHERE (nota_usuario BETWEEN 0 AND 10) IS FALSE) AS BIGINT) AS failed_records, count(*) FILTER (WHERE (nota_usuario BETWEEN 0 AND 10) IS FALSE) = 0 AS passed, TIMESTAMPTZ '2026-12-31 06:00:00+00' AS checked_at FROM sreviews
