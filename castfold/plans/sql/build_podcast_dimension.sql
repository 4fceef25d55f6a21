-- build_podcast_dimension: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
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
),
lookup_keys AS (
    SELECT DISTINCT itunes_id FROM podcasts WHERE itunes_id IS NOT NULL
),
answers AS (
    SELECT itunes_id, attempt, status, CASE WHEN status IS NOT NULL THEN body END AS body,
           status IS NULL
           OR NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS failed
    FROM lookup_responses
),
attempt1 AS (
    SELECT k.itunes_id, 1 AS attempt, a.status, a.body, coalesce(a.failed, true) AS failed
    FROM lookup_keys k LEFT JOIN answers a ON a.itunes_id = k.itunes_id AND a.attempt = 1
),
attempt2 AS (
    SELECT p.itunes_id, 2 AS attempt, a.status, a.body, coalesce(a.failed, true) AS failed
    FROM attempt1 p LEFT JOIN answers a ON a.itunes_id = p.itunes_id AND a.attempt = 2
    WHERE p.failed
),
attempt3 AS (
    SELECT p.itunes_id, 3 AS attempt, a.status, a.body, coalesce(a.failed, true) AS failed
    FROM attempt2 p LEFT JOIN answers a ON a.itunes_id = p.itunes_id AND a.attempt = 3
    WHERE p.failed
),
requests AS (
    SELECT * FROM attempt1 UNION ALL SELECT * FROM attempt2 UNION ALL SELECT * FROM attempt3
),
last_attempt AS (
    SELECT * FROM requests
    QUALIFY row_number() OVER (PARTITION BY itunes_id ORDER BY attempt DESC) = 1
),
enrich AS (
    SELECT itunes_id,
           CAST(attempt AS INTEGER) AS attempts,
           doc IS NOT NULL AS ok,
           doc AS document,
           CASE WHEN failed THEN 'no JSON answer after ' || attempt || ' attempt(s); last status '
                                 || coalesce(CAST(status AS VARCHAR), 'none') END AS error
    FROM (
        SELECT *, CASE WHEN NOT failed THEN CAST(json_extract(body, '$.results[0]') AS VARCHAR) END AS doc
        FROM last_attempt
    )
),
fields AS (
    SELECT itunes_id, document,
           json_extract_string(document, '$.collectionId') AS collection_id,
           json_extract_string(document, '$.artistName') AS artist_name,
           json_extract_string(document, '$.collectionPrice') AS price,
           json_extract_string(document, '$.genres') AS genres,
           json_extract_string(document, '$.primaryGenreName') AS primary_genre,
           json_extract_string(document, '$.collectionExplicitness') AS explicitness,
           json_extract_string(document, '$.contentAdvisoryRating') AS advisory_rating,
           json_extract_string(document, '$.trackCount') AS track_count,
           json_extract_string(document, '$.country') AS country,
           json_extract_string(document, '$.releaseDate') AS release_date
    FROM enrich WHERE document IS NOT NULL
),
candidates AS (
    SELECT f.collection_id AS itunes_id, p.podcast_id, p.slug, p.title, f.artist_name,
           CASE WHEN (price IS NULL OR (regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(price AS DOUBLE)))) THEN try_cast(f.price AS DOUBLE) END AS price,
           from_json(json_extract(f.document, '$.genres'), '["VARCHAR"]') AS genres,
           f.primary_genre, f.explicitness, f.advisory_rating,
           CASE WHEN (track_count IS NULL OR (regexp_full_match(track_count, '[+-]?[0-9]+') AND try_cast(track_count AS INTEGER) IS NOT NULL)) THEN try_cast(f.track_count AS INTEGER) END AS track_count,
           f.country,
           CASE WHEN regexp_full_match(trim(f.release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(replace(left(trim(f.release_date, ' '), 19), 'T', ' ') AS TIMESTAMP) END AS release_date,
           NOT ((price IS NULL OR (regexp_full_match(price, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(price AS DOUBLE)))) AND (track_count IS NULL OR (regexp_full_match(track_count, '[+-]?[0-9]+') AND try_cast(track_count AS INTEGER) IS NOT NULL)) AND (release_date IS NULL OR CASE WHEN regexp_full_match(trim(release_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(replace(left(trim(release_date, ' '), 19), 'T', ' ') AS TIMESTAMP) END IS NOT NULL)) AS bad_cast
    FROM fields f LEFT JOIN clean_podcasts p ON p.itunes_id = f.collection_id
    WHERE f.collection_id IS NOT NULL
),
checked AS (
    SELECT *, podcast_id IS NULL AS no_podcast, artist_name IS NULL AS no_artist,
           count(*) OVER (PARTITION BY itunes_id) > 1 AS repeated_key
    FROM candidates
),
dim AS (
    SELECT itunes_id, podcast_id, slug, title, artist_name, price, genres, primary_genre, explicitness,
           advisory_rating, track_count, country, release_date
    FROM checked WHERE NOT (no_podcast OR no_artist OR repeated_key OR bad_cast)
)
SELECT * FROM dim
