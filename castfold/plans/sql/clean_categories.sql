-- clean_categories: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH clean_categories AS (
    SELECT * FROM (
        SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id, replace(replace(replace(replace(replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS category FROM categories
    )
    WHERE podcast_id IS NOT NULL AND category IS NOT NULL
)
SELECT * FROM clean_categories
