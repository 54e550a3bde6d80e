-- The day spine with each day's kept rate, NULL on days without a quote.
WITH last AS (
  SELECT d, cotacaoCompra FROM (
    SELECT *, TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS d,
           row_number() OVER (PARTITION BY TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE)
                              ORDER BY dataHoraCotacao DESC, ingestion_datetime DESC, cotacaoCompra DESC) AS rn
    FROM usd_quotes) WHERE rn = 1 AND d IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS data_cotacao FROM last)
SELECT s.data_cotacao, l.cotacaoCompra FROM spine s LEFT JOIN last l ON l.d = s.data_cotacao
