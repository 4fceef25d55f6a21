-- first_lookup_result: what the job returns, stated in plain SQL (DuckDB) over the source tables as views.
WITH r AS (SELECT * FROM lookup_responses WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false))
SELECT request_id, itunes_id,
       CAST(coalesce(json_array_length(json_extract(body, '$.results')), 0) AS INTEGER) AS result_count,
       CAST(json_extract(body, '$.results[0]') AS VARCHAR) AS first_result
FROM r
