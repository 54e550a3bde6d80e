-- Distinct (movie, canonical genre) pairs with their latest stamp.
WITH tokens AS (
  SELECT id, ingestion_datetime, genres,
         trim(regexp_replace(piece, '["''\[\]{}]', '', 'g'), ' ') AS token
  FROM (SELECT id, ingestion_datetime, genres, unnest(string_split_regex(genres, '[,;|]+')) AS piece
        FROM credits_tags WHERE genres IS NOT NULL))
SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme, token AS nome_genero, max(ingestion_datetime) AS ingestion_datetime
FROM tokens WHERE token IN ('Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science Fiction', 'TV Movie', 'Thriller', 'War', 'Western')
GROUP BY 1, 2
