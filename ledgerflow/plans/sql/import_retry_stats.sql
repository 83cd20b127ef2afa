WITH a AS (SELECT DISTINCT session_key, attempt, result_code FROM import_attempts),
per AS (
  SELECT session_key, max(attempt) AS attempts,
         CASE WHEN bool_and(result_code = -20) THEN -20
              ELSE arg_min(result_code, CASE WHEN result_code <> -20 THEN attempt END) END AS outcome_code,
         bool_and(result_code = -20) AS deferred
  FROM a GROUP BY session_key
)
SELECT outcome_code, count(*) AS sessions, avg(CAST(attempts AS DOUBLE)) AS avg_attempts,
       max(attempts) AS max_attempts, count(*) FILTER (WHERE deferred) AS deferred
FROM per GROUP BY outcome_code
