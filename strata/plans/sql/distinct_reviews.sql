-- Distinct raw reviews with their latest and first load and the number of loads.
SELECT id, nome, nota, comentario, max(ingestion_datetime) AS ingestion_datetime,
       min(ingestion_datetime) AS first_seen, count(DISTINCT ingestion_datetime) AS loads
FROM movie_reviews
GROUP BY id, nome, nota, comentario
