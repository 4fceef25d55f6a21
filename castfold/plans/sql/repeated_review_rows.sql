-- repeated_review_rows: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH t AS (SELECT * FROM reviews)
SELECT podcast_id, title, content, rating, author_id, created_at, CAST(count(*) AS BIGINT) AS copies
  FROM t GROUP BY ALL HAVING count(*) > 1
