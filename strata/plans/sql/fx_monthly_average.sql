-- Monthly mean, low, high and day count of the gap-filled daily rate.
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
series AS (
  SELECT s.data_cotacao, last_value(k.rate IGNORE NULLS) OVER (ORDER BY s.data_cotacao
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cotacao_compra
  FROM spine s LEFT JOIN kept k ON s.data_cotacao = k.d)
SELECT CAST(date_trunc('month', data_cotacao) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days,
       avg(CAST(cotacao_compra AS DOUBLE)) AS avg_rate, min(cotacao_compra) AS min_rate,
       max(cotacao_compra) AS max_rate
FROM series GROUP BY 1
