-- The daily rate series once every quote load has streamed (same as the rebuilt series).
WITH kept AS (
  SELECT d, CAST(cotacaoCompra AS DECIMAL(18,4)) AS rate, ingestion_datetime AS ts
  FROM (
    SELECT *, TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS d,
           row_number() OVER (PARTITION BY TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE)
                              ORDER BY dataHoraCotacao DESC, ingestion_datetime DESC, cotacaoCompra DESC) AS rn
    FROM usd_quotes)
  WHERE rn = 1 AND d IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS data_cotacao FROM kept),
series AS (
  SELECT s.data_cotacao, last_value(k.rate IGNORE NULLS) OVER w AS cotacao_compra,
         last_value(k.ts IGNORE NULLS) OVER w AS ingestion_datetime
  FROM spine s LEFT JOIN kept k ON s.data_cotacao = k.d
  WINDOW w AS (ORDER BY s.data_cotacao ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM series
