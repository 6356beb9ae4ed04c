-- Requests and errors by method, normalised endpoint and status code.
SELECT method, regexp_replace(regexp_replace(path, '/jobs/[^/]+', '/jobs/{job_id}', 'g'), '/models/[^/]+', '/models/{model_version}', 'g') AS endpoint, CAST(coalesce(status, 500) AS VARCHAR) AS status_code,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE coalesce(status, 500) >= 400) AS BIGINT) AS errors
FROM http_requests GROUP BY ALL
