-- Distinct attempts, distinct requests and attempts past the third, per run, endpoint and status.
SELECT run_id, endpoint, status_code,
       count(*) AS attempts,
       count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE attempt > 3) AS beyond_limit
FROM (SELECT DISTINCT ON (run_id, request_id, attempt) * FROM landed_responses)
GROUP BY run_id, endpoint, status_code
