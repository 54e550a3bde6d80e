-- Distinct raw synopses and their repaired text.
SELECT raw, CASE WHEN NOT regexp_full_match(regexp_replace(replace(regexp_replace(regexp_replace(CASE WHEN upper(trim(raw, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(raw, ' ') END, '["\\\s]+\d+(\.\d+)?$', ''), '["\\]{2,}', '"', 'g'), '\', ''), '^["\s]+|["\s]+$', '', 'g'), '\s*') THEN regexp_replace(replace(regexp_replace(regexp_replace(CASE WHEN upper(trim(raw, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(raw, ' ') END, '["\\\s]+\d+(\.\d+)?$', ''), '["\\]{2,}', '"', 'g'), '\', ''), '^["\s]+|["\s]+$', '', 'g') END AS sinopse FROM (SELECT DISTINCT overview AS raw FROM movies_info)
