-- Every raw piece of every credit list with its movie id and role.
SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, tipo_entidade, unnest(string_split_regex(names, '[,;|]+')) AS raw_token
FROM (SELECT id, ingestion_datetime, 'Ator' AS tipo_entidade, "cast" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Diretor' AS tipo_entidade, "directors" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Roteirista' AS tipo_entidade, "writers" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Produtora' AS tipo_entidade, "production_companies" AS names FROM credits_tags) WHERE names IS NOT NULL
