-- Newest raw engagement row per raw id text, ties to the smallest metric texts.
SELECT id, popularity, vote_average, vote_count, averageRating, numVotes, ingestion_datetime
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_datetime DESC NULLS LAST,
        popularity ASC NULLS FIRST, vote_average ASC NULLS FIRST, vote_count ASC NULLS FIRST,
        averageRating ASC NULLS FIRST, numVotes ASC NULLS FIRST) AS rn
  FROM movies_metrics)
WHERE rn = 1
