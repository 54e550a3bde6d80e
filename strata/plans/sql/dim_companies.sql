-- Company dimension: distinct company names keyed 1..N in name order.
WITH entities AS (
  SELECT id_filme, nome_entidade, tipo_entidade, max(ingestion_datetime) AS ingestion_datetime
  FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, CASE WHEN NOT (length(cand) < 2 OR regexp_matches(lower(cand), '^(unknown|não informado|nao informado|none|n/a|null)$|^[0-9. \-]+$|\.(jpg|jpeg|png|webp)|^(http|www\.)')) THEN cand END AS nome_entidade, tipo_entidade, ingestion_datetime
    FROM (
      SELECT id, ingestion_datetime, tipo_entidade, array_to_string(list_transform(string_split(lower(trim(regexp_replace(piece, '["''\[\]{}]', '', 'g'), ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS cand
      FROM (SELECT id, ingestion_datetime, tipo_entidade, unnest(string_split_regex(names, '[,;|]+')) AS piece
            FROM (SELECT id, ingestion_datetime, 'Ator' AS tipo_entidade, "cast" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Diretor' AS tipo_entidade, "directors" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Roteirista' AS tipo_entidade, "writers" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Produtora' AS tipo_entidade, "production_companies" AS names FROM credits_tags) WHERE names IS NOT NULL)))
  WHERE nome_entidade IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT row_number() OVER (ORDER BY nome_entidade) AS sk_company_id, nome_entidade AS nome_produtora,
       max_ts AS ingestion_datetime
FROM (SELECT nome_entidade, max(ingestion_datetime) AS max_ts FROM entities
      WHERE tipo_entidade = 'Produtora' GROUP BY 1)
