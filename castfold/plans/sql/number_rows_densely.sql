-- number_rows_densely: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH t AS (SELECT * FROM reviews)
SELECT CAST(row_number() OVER (ORDER BY podcast_id NULLS FIRST, created_at NULLS FIRST, author_id NULLS FIRST,
  title NULLS FIRST, content NULLS FIRST, rating NULLS FIRST) AS BIGINT) AS row_id,
  podcast_id, title, content, rating, author_id, created_at FROM t
