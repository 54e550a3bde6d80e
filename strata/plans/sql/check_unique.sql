-- Duplicated raw id texts of the money feed.
SELECT 'movies_financials' AS table_name, 'unicidade_id_filme' AS check_name, CAST(COALESCE(sum(n), 0) AS BIGINT) AS total_records, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS failed_records, count(*) FILTER (WHERE n > 1) = 0 AS passed, TIMESTAMPTZ '2026-12-31 06:00:00+00' AS checked_at FROM (SELECT id, count(*) AS n FROM movies_financials GROUP BY id)
