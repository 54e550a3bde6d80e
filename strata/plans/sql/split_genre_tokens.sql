-- Distinct genre lists, their clean tokens and whether each is canonical.
WITH tokens AS (
  SELECT id, ingestion_datetime, genres,
         trim(regexp_replace(piece, '["''\[\]{}]', '', 'g'), ' ') AS token
  FROM (SELECT id, ingestion_datetime, genres, unnest(string_split_regex(genres, '[,;|]+')) AS piece
        FROM credits_tags WHERE genres IS NOT NULL))
SELECT DISTINCT genres, token, token IN ('Action', 'Adventure', 'Animation', 'Comedy', 'Crime', 'Documentary', 'Drama', 'Family', 'Fantasy', 'History', 'Horror', 'Music', 'Mystery', 'Romance', 'Science Fiction', 'TV Movie', 'Thriller', 'War', 'Western') AS canonical FROM tokens
