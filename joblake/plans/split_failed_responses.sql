-- Every distinct attempt, flagged failed (null status or >= 400) with the client's error text.
SELECT run_id, request_id, attempt,
       status_code IS NULL OR status_code >= 400 AS failed,
       CASE WHEN status_code IS NULL THEN 'Transport error'
            WHEN status_code >= 400 THEN 'API Error ' || CAST(status_code AS VARCHAR) || ': ' || coalesce(body, '')
       END AS error
FROM (SELECT DISTINCT ON (run_id, request_id, attempt) * FROM landed_responses)
