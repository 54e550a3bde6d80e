-- The catalogue feed read back from landed CSV, stamped with the load time 2027-01-01 09:00 UTC.
SELECT id, tconst, title, original_title, release_date, runtime, original_language, status, overview, tagline,
       TIMESTAMPTZ '2027-01-01 09:00:00+00' AS ingestion_datetime
FROM movies_info
