-- author_activity: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH cleaned_reviews AS (
    SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id,
           replace(replace(replace(replace(replace(regexp_replace(title, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS title,
           replace(replace(replace(replace(replace(regexp_replace(content, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS content,
           rating,
           replace(replace(replace(replace(replace(regexp_replace(author_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS author_id,
           CASE WHEN regexp_full_match(trim(replace(replace(replace(replace(replace(regexp_replace(created_at, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ','), ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(replace(left(trim(replace(replace(replace(replace(replace(regexp_replace(created_at, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ','), ' '), 19), 'T', ' ') AS TIMESTAMP) END AS created_at
    FROM reviews
),
clean_reviews AS (
    SELECT * FROM cleaned_reviews
    WHERE podcast_id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL
      AND rating IS NOT NULL AND NOT isnan(rating) AND author_id IS NOT NULL AND created_at IS NOT NULL
),
clean_podcasts AS (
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
),
fact AS (
    SELECT p.itunes_id, r.podcast_id, r.title, r.content, r.rating, r.author_id, r.created_at
    FROM clean_reviews r JOIN clean_podcasts p ON r.podcast_id = p.podcast_id
)
SELECT author_id, CAST(count(*) AS BIGINT) AS reviews, CAST(count(DISTINCT podcast_id) AS BIGINT) AS podcasts,
       avg(rating) AS average_rating, min(created_at) AS first_review_at, max(created_at) AS last_review_at
FROM fact GROUP BY author_id
