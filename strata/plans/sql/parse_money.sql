-- Distinct budget and revenue texts parsed into positive dollar amounts.
WITH amounts AS (
  SELECT raw, CASE WHEN up NOT IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') AND amount > 0 THEN CAST(round(amount, 2) AS DECIMAL(18,2)) END AS amount_usd
  FROM (
    SELECT raw, up, CASE
      WHEN regexp_full_match(s, '[0-9.]+[KMB]') THEN TRY_CAST(left(s, length(s) - 1) AS DECIMAL(38,12))
           * CASE right(s, 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1000000000 END
      WHEN regexp_full_match(s, '-?[0-9.]+') THEN TRY_CAST(s AS DECIMAL(38,12)) END AS amount
    FROM (SELECT raw, up, regexp_replace(up, '\$|\s|USD|,', '', 'g') AS s
          FROM (SELECT raw, upper(trim(raw, ' ')) AS up
                FROM (SELECT budget AS raw FROM movies_financials UNION SELECT revenue FROM movies_financials)))))
SELECT raw, amount_usd FROM amounts
