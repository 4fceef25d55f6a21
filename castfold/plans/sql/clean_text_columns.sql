-- clean_text_columns: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH t AS (SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id, replace(replace(replace(replace(replace(regexp_replace(title, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS title, replace(replace(replace(replace(replace(regexp_replace(content, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS content,
    rating, replace(replace(replace(replace(replace(regexp_replace(author_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS author_id, replace(replace(replace(replace(replace(regexp_replace(created_at, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS created_at FROM reviews)
SELECT * FROM t
