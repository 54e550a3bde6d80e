-- Rows, distinct records, loads and same-load repeats of each raw feed.
SELECT 'movies_info' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT id, tconst, title, original_title, release_date, runtime, original_language, status, overview, tagline FROM movies_info)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, tconst, title, original_title, release_date, runtime, original_language, status, overview, tagline, ingestion_datetime FROM movies_info)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT id, tconst, title, original_title, release_date, runtime, original_language, status, overview, tagline FROM movies_info)) AS repeat_ratio
FROM movies_info
UNION ALL
SELECT 'movies_financials' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT id, budget, revenue FROM movies_financials)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, budget, revenue, ingestion_datetime FROM movies_financials)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT id, budget, revenue FROM movies_financials)) AS repeat_ratio
FROM movies_financials
UNION ALL
SELECT 'movies_metrics' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT id, popularity, vote_average, vote_count, averageRating, numVotes FROM movies_metrics)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, popularity, vote_average, vote_count, averageRating, numVotes, ingestion_datetime FROM movies_metrics)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT id, popularity, vote_average, vote_count, averageRating, numVotes FROM movies_metrics)) AS repeat_ratio
FROM movies_metrics
UNION ALL
SELECT 'credits_tags' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT id, genres, "cast", directors, writers, production_companies FROM credits_tags)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, genres, "cast", directors, writers, production_companies, ingestion_datetime FROM credits_tags)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT id, genres, "cast", directors, writers, production_companies FROM credits_tags)) AS repeat_ratio
FROM credits_tags
UNION ALL
SELECT 'movie_reviews' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT id, nome, nota, comentario FROM movie_reviews)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, nome, nota, comentario, ingestion_datetime FROM movie_reviews)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT id, nome, nota, comentario FROM movie_reviews)) AS repeat_ratio
FROM movie_reviews
UNION ALL
SELECT 'usd_quotes' AS table_name, count(*) AS rows_total,
       (SELECT count(*) FROM (SELECT DISTINCT cotacaoCompra, dataHoraCotacao FROM usd_quotes)) AS records_distinct,
       count(DISTINCT ingestion_datetime) AS loads,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT cotacaoCompra, dataHoraCotacao, ingestion_datetime FROM usd_quotes)) AS rows_in_same_load_repeats,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM (SELECT DISTINCT cotacaoCompra, dataHoraCotacao FROM usd_quotes)) AS repeat_ratio
FROM usd_quotes
