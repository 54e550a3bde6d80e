-- Distinct raw release dates parsed by the first matching layout (day-first when ambiguous).
WITH p AS (
  SELECT raw, COALESCE(
    CASE WHEN regexp_full_match(raw, '\d{4}-\d{2}-\d{2}') THEN try_strptime(raw, '%Y-%m-%d')::DATE END,
    CASE WHEN regexp_full_match(raw, '\d{4}/\d{2}/\d{2}') THEN try_strptime(raw, '%Y/%m/%d')::DATE END,
    CASE WHEN regexp_full_match(raw, '\d{2}/\d{2}/\d{4}') THEN try_strptime(raw, '%d/%m/%Y')::DATE END,
    CASE WHEN regexp_full_match(raw, '\d{2}/\d{2}/\d{4}') THEN try_strptime(raw, '%m/%d/%Y')::DATE END,
    CASE WHEN regexp_full_match(raw, '\d{2}-\d{2}-\d{4}') THEN try_strptime(raw, '%d-%m-%Y')::DATE END,
    CASE WHEN regexp_full_match(raw, '\d{2}-\d{2}-\d{4}') THEN try_strptime(raw, '%m-%d-%Y')::DATE END) AS d
  FROM (SELECT DISTINCT release_date AS raw FROM movies_info))
SELECT raw, d AS data_lancamento, CAST(year(d) AS INTEGER) AS ano_lancamento FROM p
