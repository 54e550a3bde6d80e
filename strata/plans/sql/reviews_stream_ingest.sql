-- After the stream stops and resumes, the sink holds every landed review row exactly once.
SELECT id, nome, nota, comentario, ingestion_datetime FROM movie_reviews
