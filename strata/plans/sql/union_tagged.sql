-- The four credit-list columns stacked into (id, role, list).
SELECT id, tipo_entidade, names FROM (SELECT id, ingestion_datetime, 'Ator' AS tipo_entidade, "cast" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Diretor' AS tipo_entidade, "directors" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Roteirista' AS tipo_entidade, "writers" AS names FROM credits_tags UNION ALL SELECT id, ingestion_datetime, 'Produtora' AS tipo_entidade, "production_companies" AS names FROM credits_tags)
