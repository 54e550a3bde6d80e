-- Released movies and exact USD profit per company and release year.
WITH amounts AS (
  SELECT raw, CASE WHEN up NOT IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') AND amount > 0 THEN CAST(round(amount, 2) AS DECIMAL(18,2)) END AS amount_usd
  FROM (
    SELECT raw, up, CASE
      WHEN regexp_full_match(s, '[0-9.]+[KMB]') THEN TRY_CAST(left(s, length(s) - 1) AS DECIMAL(38,12))
           * CASE right(s, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1000000000 END
      WHEN regexp_full_match(s, '-?[0-9.]+') THEN TRY_CAST(s AS DECIMAL(38,12)) END AS amount
    FROM (SELECT raw, up, regexp_replace(up, '\$|\s|USD|,', '', 'g') AS s
          FROM (SELECT raw, upper(trim(raw, ' ')) AS up
                FROM (SELECT budget AS raw FROM movies_financials UNION SELECT revenue FROM movies_financials))))),
best AS (
  SELECT id, orcamento_usd, receita_usd, ingestion_datetime
  FROM (
    SELECT f.*, b.amount_usd AS orcamento_usd, r.amount_usd AS receita_usd,
           row_number() OVER (PARTITION BY f.id ORDER BY r.amount_usd DESC NULLS LAST, b.amount_usd DESC NULLS LAST,
                              f.ingestion_datetime DESC, f.revenue ASC NULLS FIRST, f.budget ASC NULLS FIRST) AS rn
    FROM movies_financials f
    LEFT JOIN amounts b ON b.raw = f.budget
    LEFT JOIN amounts r ON r.raw = f.revenue)
  WHERE rn = 1),
kept AS (
  SELECT d, CAST(cotacaoCompra AS DECIMAL(18,4)) AS rate, ingestion_datetime AS ts
  FROM (
    SELECT *, TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS d,
           row_number() OVER (PARTITION BY TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE)
                              ORDER BY dataHoraCotacao DESC, ingestion_datetime DESC, cotacaoCompra DESC) AS rn
    FROM usd_quotes)
  WHERE rn = 1 AND d IS NOT NULL),
fin AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, orcamento_usd, receita_usd,
         CAST(round(CAST(orcamento_usd AS DECIMAL(38,2)) * CAST(rate.r AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS orcamento_brl, CAST(round(CAST(receita_usd AS DECIMAL(38,2)) * CAST(rate.r AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS receita_brl,
         CAST(receita_usd - orcamento_usd AS DECIMAL(18,2)) AS lucro_usd,
         CAST(receita_usd - orcamento_usd AS DECIMAL(18,2)) AS __lucro,
         ingestion_datetime
  FROM best LEFT JOIN (SELECT rate AS r FROM kept ORDER BY d DESC LIMIT 1) AS rate ON true),
fin2 AS (
  SELECT id_filme, orcamento_usd, receita_usd, orcamento_brl, receita_brl, lucro_usd,
         CAST(receita_brl - orcamento_brl AS DECIMAL(18,2)) AS lucro_brl,
         CASE WHEN lucro_usd IS NOT NULL AND receita_usd > 0 THEN CAST(CAST(
           sign(CAST(lucro_usd * 100 AS HUGEINT))
           * ((abs(CAST(lucro_usd * 100 AS HUGEINT)) * 20000 + CAST(receita_usd * 100 AS HUGEINT))
              // (2 * CAST(receita_usd * 100 AS HUGEINT))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) END
           AS margem_lucro_percentual,
         ingestion_datetime
  FROM fin),
canon AS (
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
eng AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme,
         CASE WHEN NOT shifted AND regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
               AND TRY_CAST(p AS DOUBLE) >= 0 THEN TRY_CAST(p AS DOUBLE) END AS popularidade,
         CASE WHEN (CASE WHEN regexp_full_match(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END AS nota_media_tmdb, CASE WHEN regexp_full_match(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?\d+') AND TRY_CAST(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) >= 0 THEN TRY_CAST(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) END AS qtd_votos_tmdb,
         CASE WHEN (CASE WHEN regexp_full_match(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END AS nota_media_imdb, CASE WHEN regexp_full_match(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?\d+') AND TRY_CAST(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) >= 0 THEN TRY_CAST(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) END AS qtd_votos_imdb,
         ingestion_datetime
  FROM (
    SELECT *,
      COALESCE(regexp_matches(averageRating, '[A-Za-z]'), false)
      OR COALESCE(regexp_matches(numVotes, '[A-Za-z]'), false)
      OR COALESCE(regexp_matches(popularity, '[A-Za-z]'), false)
      OR COALESCE(regexp_full_match(p, '\d{4}') AND TRY_CAST(p AS INTEGER) BETWEEN 1800 AND 2099
                  AND (CASE WHEN regexp_full_match(v, '[+-]?\d+') THEN TRY_CAST(v AS INTEGER) END) < 30, false)
        AS shifted
    FROM (
      SELECT *, replace(regexp_replace(popularity, '^\s+|\s+$', '', 'g'), ',', '.') AS p,
             regexp_replace(vote_count, '^\s+|\s+$', '', 'g') AS v
      FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_datetime DESC NULLS LAST,
              popularity ASC NULLS FIRST, vote_average ASC NULLS FIRST, vote_count ASC NULLS FIRST,
              averageRating ASC NULLS FIRST, numVotes ASC NULLS FIRST) AS rn
        FROM movies_metrics)
      WHERE rn = 1))),
fact AS (
  SELECT d.sk_movie_id, f.orcamento_usd, f.receita_usd, f.lucro_usd, f.orcamento_brl, f.receita_brl, f.lucro_brl,
         e.popularidade, e.nota_media_tmdb, e.qtd_votos_tmdb, e.nota_media_imdb, e.qtd_votos_imdb,
         COALESCE(f.ingestion_datetime, e.ingestion_datetime) AS ingestion_datetime
  FROM dim d
  LEFT JOIN fin2 f ON d.id_filme = CAST(f.id_filme AS VARCHAR)
  LEFT JOIN eng e ON d.id_filme = CAST(e.id_filme AS VARCHAR)),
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
companies AS (
  SELECT row_number() OVER (ORDER BY nome_entidade) AS sk_company_id, nome_entidade AS nome_produtora
  FROM (SELECT DISTINCT nome_entidade FROM entities WHERE tipo_entidade = 'Produtora')),
bcompany AS (
  SELECT d.sk_movie_id, c.sk_company_id, max(e.ingestion_datetime) AS ingestion_datetime
  FROM entities e JOIN dim d ON d.id_filme = CAST(e.id_filme AS VARCHAR)
  JOIN companies c ON c.nome_produtora = e.nome_entidade
  WHERE e.tipo_entidade = 'Produtora'
  GROUP BY 1, 2),
m AS (SELECT DISTINCT c.nome_produtora, d.ano_lancamento, b.sk_movie_id FROM bcompany b
      JOIN companies c USING (sk_company_id) JOIN dim d USING (sk_movie_id) WHERE d.status_filme = 'Lançado'),
profit AS (SELECT sk_movie_id, sum(lucro_usd) AS p FROM fact GROUP BY 1)
SELECT m.nome_produtora, m.ano_lancamento, count(*) AS movies, CAST(sum(profit.p) AS DECIMAL(28,2)) AS profit_usd
FROM m LEFT JOIN profit USING (sk_movie_id) GROUP BY 1, 2
