-- Expected feed files per landing day folder: presence, size and whether all five are there.
WITH f AS (
  SELECT regexp_extract(path, '^(.*/)', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS file_name, length
  FROM landing_files),
g AS (
  SELECT folder, file_name
  FROM (SELECT DISTINCT folder FROM f),
       (SELECT unnest(['movie_info.csv', 'movie_financials.csv', 'movie_metrics.csv',
                       'movie_credits.csv', 'movie_reviews.csv']) AS file_name))
SELECT g.folder, g.file_name, f.length IS NOT NULL AS present, f.length / 1024.0 AS size_kb,
       min(CASE WHEN f.length IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY g.folder) = 1 AS all_present
FROM g LEFT JOIN f ON g.folder = f.folder AND g.file_name = f.file_name
