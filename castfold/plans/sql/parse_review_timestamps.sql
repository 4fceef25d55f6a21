-- parse_review_timestamps: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH t AS (SELECT DISTINCT created_at FROM reviews)
SELECT created_at, CASE WHEN regexp_full_match(trim(created_at, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})?)?') THEN try_cast(replace(left(trim(created_at, ' '), 19), 'T', ' ') AS TIMESTAMP) END AS parsed FROM t
