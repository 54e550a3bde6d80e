-- Distinct metric tuples and the popularity kept unless the row's columns slid.
WITH d AS (SELECT DISTINCT popularity, vote_count, averageRating, numVotes FROM movies_metrics),
t AS (
  SELECT *, replace(regexp_replace(popularity, '^\s+|\s+$', '', 'g'), ',', '.') AS p,
         regexp_replace(vote_count, '^\s+|\s+$', '', 'g') AS v
  FROM d),
f AS (
  SELECT *,
    COALESCE(regexp_matches(averageRating, '[A-Za-z]'), false)
    OR COALESCE(regexp_matches(numVotes, '[A-Za-z]'), false)
    OR COALESCE(regexp_matches(popularity, '[A-Za-z]'), false)
    OR COALESCE(regexp_full_match(p, '\d{4}') AND TRY_CAST(p AS INTEGER) BETWEEN 1800 AND 2099
                AND (CASE WHEN regexp_full_match(v, '[+-]?\d+') THEN TRY_CAST(v AS INTEGER) END) < 30, false)
      AS shifted
  FROM t)
SELECT popularity, vote_count, averageRating, numVotes,
       CASE WHEN NOT shifted AND regexp_full_match(p, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(p AS DOUBLE) >= 0 THEN TRY_CAST(p AS DOUBLE) END AS popularidade
FROM f
