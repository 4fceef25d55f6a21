-- drop_incomplete_rows: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH t AS (SELECT * FROM reviews)
SELECT * FROM t WHERE podcast_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL
  AND rating IS NOT NULL AND NOT isnan(rating) AND author_id IS NOT NULL AND created_at IS NOT NULL
