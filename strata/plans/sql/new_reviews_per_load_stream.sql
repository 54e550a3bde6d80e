-- Per load: rows that arrived and distinct reviews not seen in any earlier load.
WITH firsts AS (SELECT min(ingestion_datetime) AS first_seen FROM movie_reviews GROUP BY id, nome, nota, comentario),
loads AS (SELECT ingestion_datetime, count(*) AS rows FROM movie_reviews GROUP BY 1)
SELECT l.ingestion_datetime, l.rows, count(f.first_seen) AS new_reviews
FROM loads l LEFT JOIN firsts f ON f.first_seen = l.ingestion_datetime
GROUP BY 1, 2
