-- Each best-value money row with the one latest daily rate.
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
  WHERE rn = 1 AND d IS NOT NULL)
SELECT id, orcamento_usd, receita_usd, (SELECT rate FROM kept ORDER BY d DESC LIMIT 1) AS cotacao_compra FROM best
