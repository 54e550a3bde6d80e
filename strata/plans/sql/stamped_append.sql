-- The review feed appended twice, stamped 2027-01-01 09:00 and 2027-01-02 09:00 UTC.
SELECT id, nome, nota, comentario, TIMESTAMPTZ '2027-01-01 09:00:00+00' AS ingestion_datetime FROM movie_reviews
UNION ALL
SELECT id, nome, nota, comentario, TIMESTAMPTZ '2027-01-02 09:00:00+00' AS ingestion_datetime FROM movie_reviews
