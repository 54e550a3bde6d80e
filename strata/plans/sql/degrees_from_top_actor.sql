-- Fewest shared-movie links from the most-credited actor to every reachable actor.
WITH RECURSIVE canon AS (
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
entities AS (
  SELECT id_filme, nome_entidade, tipo_entidade, max(ingestion_datetime) AS ingestion_datetime
  FROM (
    SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, CASE WHEN NOT (length(cand) < 2 OR regexp_matches(lower(cand), '^(unknown|não informado|nao informado|none|n/a|null)$|^[0-9. \-]+$|\.(jpg|jpeg|png|webp)|^(http|www\.)')) THEN cand END AS nome_entidade, tipo_entidade, ingestion_datetime
    FROM (
      SELECT id, ingestion_datetime, tipo_entidade, array_to_string(list_transform(string_split(lower(trim(regexp_replace(piece, '["''\[\]{}]', '', 'g'), ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS cand
      FROM (SELECT id, ingestion_datetime, tipo_entidade, unnest(string_split_regex(names, '[,;|]+')) AS piece
            FROM (SELECT id, ingestion_datetime, 'Ator' AS tipo_entidade, "cast" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Diretor' AS tipo_entidade, "directors" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Roteirista' AS tipo_entidade, "writers" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Produtora' AS tipo_entidade, "production_companies" AS names FROM credits_tags) WHERE names IS NOT NULL)))
  WHERE nome_entidade IS NOT NULL
  GROUP BY 1, 2, 3),
people AS (
  SELECT row_number() OVER (ORDER BY tipo_entidade, nome_entidade) AS sk_person_id, nome_entidade AS nome_pessoa,
         tipo_entidade AS tipo_pessoa
  FROM (SELECT DISTINCT nome_entidade, tipo_entidade FROM entities WHERE tipo_entidade IN ('Ator', 'Diretor', 'Roteirista'))),
bperson AS (
  SELECT d.sk_movie_id, p.sk_person_id, max(e.ingestion_datetime) AS ingestion_datetime
  FROM entities e JOIN dim d ON d.id_filme = CAST(e.id_filme AS VARCHAR)
  JOIN people p ON p.nome_pessoa = e.nome_entidade AND p.tipo_pessoa = e.tipo_entidade
  GROUP BY 1, 2),
e AS (SELECT DISTINCT b.sk_person_id AS a, b.sk_movie_id AS m, p.nome_pessoa FROM bperson b
      JOIN people p USING (sk_person_id) WHERE p.tipo_pessoa = 'Ator'),
source AS (SELECT a FROM e GROUP BY a, nome_pessoa ORDER BY count(*) DESC, nome_pessoa, a LIMIT 1),
adj AS (SELECT DISTINCT x.a, y.a AS b FROM e x JOIN e y ON x.m = y.m),
dist(node, hops) USING KEY (node) AS (
  SELECT a, 0 FROM source
  UNION
  SELECT adj.b, min(d.hops) + 1 FROM dist d JOIN adj ON d.node = adj.a
  WHERE NOT EXISTS (SELECT 1 FROM recurring.dist r WHERE r.node = adj.b)
  GROUP BY adj.b)
SELECT d.node AS sk_person_id, p.nome_pessoa, CAST(d.hops AS INTEGER) AS hops
FROM dist d JOIN people p ON p.sk_person_id = d.node
