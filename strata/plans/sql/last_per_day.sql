-- The last landed quote of each quote day.
SELECT data_cotacao, cotacaoCompra, dataHoraCotacao, ingestion_datetime
FROM (
  SELECT *, TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS data_cotacao,
         row_number() OVER (PARTITION BY TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE)
                            ORDER BY dataHoraCotacao DESC, ingestion_datetime DESC, cotacaoCompra DESC) AS rn
  FROM usd_quotes)
WHERE rn = 1 AND data_cotacao IS NOT NULL
