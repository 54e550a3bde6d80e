-- Per review movie id: distinct reviews, mean rating (half-up, 2 places) and latest stamp.
WITH reviews AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme,
         CASE WHEN (CASE WHEN regexp_full_match(regexp_replace(nota, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(nota, '^\s+|\s+$', '', 'g') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(regexp_replace(nota, '^\s+|\s+$', '', 'g'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(regexp_replace(nota, '^\s+|\s+$', '', 'g') AS DOUBLE) END) END AS nota_usuario,
         ingestion_datetime
  FROM (SELECT id, nome, nota, comentario, max(ingestion_datetime) AS ingestion_datetime
        FROM movie_reviews GROUP BY id, nome, nota, comentario))
SELECT id_filme, CAST(count(*) AS INTEGER) AS qtd_avaliacoes_usuarios,
       CAST(round(CAST(avg(nota_usuario) AS DECIMAL(38,10)), 2) AS DOUBLE) AS nota_media_usuarios,
       max(ingestion_datetime) AS ingestion_datetime
FROM reviews GROUP BY 1
