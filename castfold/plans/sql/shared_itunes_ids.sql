-- shared_itunes_ids: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH pairs AS (SELECT DISTINCT itunes_id, podcast_id FROM podcasts WHERE itunes_id IS NOT NULL)
SELECT itunes_id, CAST(count(podcast_id) AS BIGINT) AS podcasts, list_sort(list(podcast_id) FILTER (WHERE podcast_id IS NOT NULL)) AS podcast_ids
  FROM pairs GROUP BY itunes_id HAVING count(podcast_id) >= 2
