-- Distinct raw statuses and their translated label.
WITH n AS (
  SELECT raw, regexp_replace(replace(upper(trim(raw, ' ')), '-', ' '), '\s+', ' ', 'g') AS k
  FROM (SELECT DISTINCT status AS raw FROM movies_info))
SELECT raw,
       CASE k WHEN 'RELEASED' THEN 'Lançado' WHEN 'POST PRODUCTION' THEN 'Pós-Produção'
              WHEN 'IN PRODUCTION' THEN 'Em Produção' WHEN 'PLANNED' THEN 'Planejado'
              WHEN 'RUMORED' THEN 'Rumores' WHEN 'CANCELED' THEN 'Cancelado'
              ELSE 'Não Informado' END AS status_filme
FROM n
