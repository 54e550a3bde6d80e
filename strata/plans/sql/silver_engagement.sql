-- Newest engagement row per raw id, cleansed.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingestion_datetime DESC NULLS LAST,
          popularity ASC NULLS FIRST, vote_average ASC NULLS FIRST, vote_count ASC NULLS FIRST,
          averageRating ASC NULLS FIRST, numVotes ASC NULLS FIRST) AS rn
    FROM movies_metrics)
  WHERE rn = 1),
shift AS (
  SELECT *, replace(regexp_replace(popularity, '^\s+|\s+$', '', 'g'), ',', '.') AS p,
         regexp_replace(vote_count, '^\s+|\s+$', '', 'g') AS v
  FROM latest),
flag AS (
  SELECT *,
    COALESCE(regexp_matches(averageRating, '[A-Za-z]'), false)
    OR COALESCE(regexp_matches(numVotes, '[A-Za-z]'), false)
    OR COALESCE(regexp_matches(popularity, '[A-Za-z]'), false)
    OR COALESCE(regexp_full_match(p, '\d{4}') AND TRY_CAST(p AS INTEGER) BETWEEN 1800 AND 2099
                AND (CASE WHEN regexp_full_match(v, '[+-]?\d+') THEN TRY_CAST(v AS INTEGER) END) < 30, false)
      AS shifted
  FROM shift)
SELECT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS id_filme,
       CASE WHEN NOT shifted AND regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(p AS DOUBLE) >= 0 THEN TRY_CAST(p AS DOUBLE) END AS popularidade,
       CASE WHEN (CASE WHEN regexp_full_match(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(vote_average, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END AS nota_media_tmdb, CASE WHEN regexp_full_match(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?\d+') AND TRY_CAST(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) >= 0 THEN TRY_CAST(replace(regexp_replace(vote_count, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) END AS qtd_votos_tmdb,
       CASE WHEN (CASE WHEN regexp_full_match(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) BETWEEN 0 AND 10 THEN (CASE WHEN regexp_full_match(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(replace(regexp_replace(averageRating, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END) END AS nota_media_imdb, CASE WHEN regexp_full_match(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.'), '[+-]?\d+') AND TRY_CAST(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) >= 0 THEN TRY_CAST(replace(regexp_replace(numVotes, '^\s+|\s+$', '', 'g'), ',', '.') AS INTEGER) END AS qtd_votos_imdb,
       ingestion_datetime
FROM flag
