-- enrich_itunes_metadata: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH lookup_keys AS (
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
)
SELECT * FROM enrich
