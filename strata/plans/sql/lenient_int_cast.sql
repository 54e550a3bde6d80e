-- Distinct runtime and id texts read as 32-bit integers: fractions truncated, junk NULL.
WITH t AS (
  SELECT raw, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS s
  FROM (SELECT runtime AS raw FROM movies_info UNION SELECT id FROM movies_info))
SELECT raw,
       CASE WHEN regexp_full_match(s, '[+-]?\d+(\.\d*)?')
            THEN TRY_CAST(regexp_extract(s, '^([+-]?\d+)', 1) AS INTEGER) END AS value
FROM t
