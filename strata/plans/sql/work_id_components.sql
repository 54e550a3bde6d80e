-- Local ids grouped into works through shared valid universal ids: smallest id and size per group.
WITH RECURSIVE rows AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?\d+(\.\d*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^\s+|\s+$', '', 'g'), '^([+-]?\d+)', 1) AS INTEGER) END AS i,
         CASE WHEN upper(trim(tconst, ' ')) IN ('UNKNOWN', 'NÃO INFORMADO', 'NAO INFORMADO', 'NONE', 'N/A', 'NULL', '') THEN NULL ELSE trim(tconst, ' ') END AS t
  FROM movies_info),
ids AS (SELECT DISTINCT i FROM rows WHERE i IS NOT NULL),
adj AS (SELECT DISTINCT x.i AS a, y.i AS b FROM rows x JOIN rows y ON x.t = y.t
        WHERE x.i IS NOT NULL AND y.i IS NOT NULL),
reach(a, b) AS (SELECT i, i FROM ids UNION SELECT r.a, adj.b FROM reach r JOIN adj ON r.b = adj.a)
SELECT a AS id_filme, CAST(min(b) AS INTEGER) AS component, count(DISTINCT b) AS component_size FROM reach GROUP BY a
