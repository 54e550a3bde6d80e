-- Landed quotes of the default window ending on the as-of date in the service time zone
-- (as-of 2026-12-31 02:30 UTC is 2026-12-30 in America/Recife; start seven days earlier).
SELECT cotacaoCompra, dataHoraCotacao, ingestion_datetime
FROM usd_quotes
WHERE TRY_CAST(substr(dataHoraCotacao, 1, 10) AS DATE) BETWEEN DATE '2026-12-23' AND DATE '2026-12-30'
