-- Calendar days without a quote, the day their rate came from and the gap length.
WITH kept AS (
  SELECT d, CAST(cotacaoCompra AS DECIMAL(18,4)) AS rate
  FROM (
    SELECT *, TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS d,
           row_number() OVER (PARTITION BY TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE)
                              ORDER BY dataHoraCotacao DESC, ingestion_datetime DESC, cotacaoCompra DESC) AS rn
    FROM usd_quotes)
  WHERE rn = 1 AND d IS NOT NULL),
spine AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS data_cotacao FROM kept),
filled AS (
  SELECT s.data_cotacao, k.d AS observed,
         last_value(k.d IGNORE NULLS) OVER w AS filled_from,
         last_value(k.rate IGNORE NULLS) OVER w AS cotacao_compra
  FROM spine s LEFT JOIN kept k ON s.data_cotacao = k.d
  WINDOW w AS (ORDER BY s.data_cotacao ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT data_cotacao, filled_from, cotacao_compra, CAST(data_cotacao - filled_from AS INTEGER) AS gap_length
FROM filled WHERE observed IS NULL
