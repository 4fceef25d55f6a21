-- extract_lookup_keys: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH k AS (SELECT DISTINCT itunes_id FROM podcasts WHERE itunes_id IS NOT NULL)
SELECT itunes_id FROM k
