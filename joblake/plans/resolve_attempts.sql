-- One outcome per request: lowest successful attempt among attempts 1-3, else the highest considered failure.
WITH d AS (
  SELECT DISTINCT ON (run_id, request_id, attempt) run_id, request_id, attempt, status_code
  FROM landed_responses
),
c AS (
  SELECT *, attempt BETWEEN 1 AND 3 AS considered,
         attempt BETWEEN 1 AND 3 AND status_code BETWEEN 200 AND 399 AS ok
  FROM d
),
agg AS (
  SELECT run_id, request_id,
         min(attempt) FILTER (WHERE ok) AS ok_attempt,
         max(attempt) FILTER (WHERE considered) AS last_attempt,
         count(DISTINCT attempt) FILTER (WHERE considered) AS attempts_used
  FROM c GROUP BY run_id, request_id
)
SELECT a.run_id, a.request_id,
       CAST(coalesce(a.ok_attempt, a.last_attempt) AS INTEGER) AS outcome_attempt,
       CAST(c.status_code AS INTEGER) AS status_code,
       a.ok_attempt IS NOT NULL AS succeeded,
       CAST(a.attempts_used AS INTEGER) AS attempts_used
FROM agg a
LEFT JOIN c ON c.run_id = a.run_id AND c.request_id = a.request_id
           AND c.attempt = coalesce(a.ok_attempt, a.last_attempt)
