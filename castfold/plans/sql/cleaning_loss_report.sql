-- cleaning_loss_report: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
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
cleaned_podcasts AS (SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id, replace(replace(replace(replace(replace(regexp_replace(itunes_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS itunes_id, replace(replace(replace(replace(replace(regexp_replace(slug, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS slug,
    replace(replace(replace(replace(replace(regexp_replace(itunes_url, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS itunes_url, replace(replace(replace(replace(replace(regexp_replace(title, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS title FROM podcasts),
cleaned_categories AS (SELECT replace(replace(replace(replace(replace(regexp_replace(podcast_id, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS podcast_id, replace(replace(replace(replace(replace(regexp_replace(category, '[^\x00-\x7F]', '', 'g'), chr(92), ''), chr(13), ''), chr(9), '. '), chr(10), '. '), ';', ',') AS category FROM categories)
SELECT 'reviews' AS table_name, 'podcast_id' AS column_name, CAST(count(*) FILTER (WHERE podcast_id IS NULL) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews' AS table_name, 'title' AS column_name, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews' AS table_name, 'content' AS column_name, CAST(count(*) FILTER (WHERE content IS NULL) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews' AS table_name, 'rating' AS column_name, CAST(count(*) FILTER (WHERE rating IS NULL OR isnan(rating)) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews' AS table_name, 'author_id' AS column_name, CAST(count(*) FILTER (WHERE author_id IS NULL) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS missing_rows FROM cleaned_reviews
UNION ALL SELECT 'reviews', '*', CAST(count(*) FILTER (WHERE (podcast_id IS NULL) OR (title IS NULL) OR (content IS NULL) OR (rating IS NULL OR isnan(rating)) OR (author_id IS NULL) OR (created_at IS NULL)) AS BIGINT) FROM cleaned_reviews
UNION ALL SELECT 'podcasts' AS table_name, 'podcast_id' AS column_name, CAST(count(*) FILTER (WHERE podcast_id IS NULL) AS BIGINT) AS missing_rows FROM cleaned_podcasts
UNION ALL SELECT 'podcasts' AS table_name, 'itunes_id' AS column_name, CAST(count(*) FILTER (WHERE itunes_id IS NULL) AS BIGINT) AS missing_rows FROM cleaned_podcasts
UNION ALL SELECT 'podcasts' AS table_name, 'slug' AS column_name, CAST(count(*) FILTER (WHERE slug IS NULL) AS BIGINT) AS missing_rows FROM cleaned_podcasts
UNION ALL SELECT 'podcasts' AS table_name, 'itunes_url' AS column_name, CAST(count(*) FILTER (WHERE itunes_url IS NULL) AS BIGINT) AS missing_rows FROM cleaned_podcasts
UNION ALL SELECT 'podcasts' AS table_name, 'title' AS column_name, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS missing_rows FROM cleaned_podcasts
UNION ALL SELECT 'podcasts', '*', CAST(count(*) FILTER (WHERE (podcast_id IS NULL) OR (itunes_id IS NULL) OR (slug IS NULL) OR (itunes_url IS NULL) OR (title IS NULL)) AS BIGINT) FROM cleaned_podcasts
UNION ALL SELECT 'categories' AS table_name, 'podcast_id' AS column_name, CAST(count(*) FILTER (WHERE podcast_id IS NULL) AS BIGINT) AS missing_rows FROM cleaned_categories
UNION ALL SELECT 'categories' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS missing_rows FROM cleaned_categories
UNION ALL SELECT 'categories', '*', CAST(count(*) FILTER (WHERE (podcast_id IS NULL) OR (category IS NULL)) AS BIGINT) FROM cleaned_categories
