-- Distinct metric texts read as a 0-10 rating and as a non-negative count.
WITH t AS (
  SELECT raw, replace(regexp_replace(raw, '^\s+|\s+$', '', 'g'), ',', '.') AS s
  FROM (SELECT vote_average AS raw FROM movies_metrics UNION SELECT vote_count FROM movies_metrics
        UNION SELECT averageRating FROM movies_metrics UNION SELECT numVotes FROM movies_metrics))
SELECT raw,
       CASE WHEN regexp_full_match(s, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             AND TRY_CAST(s AS DOUBLE) BETWEEN 0 AND 10 THEN TRY_CAST(s AS DOUBLE) END AS as_rating,
       CASE WHEN regexp_full_match(s, '[+-]?\d+') AND TRY_CAST(s AS INTEGER) >= 0
            THEN TRY_CAST(s AS INTEGER) END AS as_count
FROM t
