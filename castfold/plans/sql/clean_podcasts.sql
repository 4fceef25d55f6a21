-- clean_podcasts: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH clean_podcasts AS (
    SELECT * FROM (
        SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id,
               replace(replace(replace(replace(replace(regexp_replace(itunes_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS itunes_id,
               replace(replace(replace(replace(replace(regexp_replace(slug, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS slug,
               replace(replace(replace(replace(replace(regexp_replace(itunes_url, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS itunes_url,
               replace(replace(replace(replace(replace(regexp_replace(title, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS title
        FROM podcasts
    )
    WHERE podcast_id IS NOT NULL AND itunes_id IS NOT NULL AND slug IS NOT NULL
      AND itunes_url IS NOT NULL AND title IS NOT NULL
)
SELECT * FROM clean_podcasts
