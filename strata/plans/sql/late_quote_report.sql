-- Quote days whose first load landed more than three days after the day quoted.
SELECT data_cotacao, first_loaded, lag_days
FROM (
  SELECT data_cotacao, first_loaded,
         CAST(CAST(timezone('UTC', first_loaded) AS DATE) - data_cotacao AS INTEGER) AS lag_days
  FROM (SELECT TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) AS data_cotacao,
               min(ingestion_datetime) AS first_loaded
        FROM usd_quotes GROUP BY 1))
WHERE data_cotacao IS NOT NULL AND lag_days > 3
