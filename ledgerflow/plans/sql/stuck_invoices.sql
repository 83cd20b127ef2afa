SELECT staging_id, status, company_id,
       CASE WHEN status = 'RUNNING' THEN 'running' ELSE 'pushed_without_session' END AS reason,
       CAST(floor(epoch_us(TIMESTAMP '2026-07-01 00:00:00' - coalesce(processed_at, created_at)) / 3600000000) AS BIGINT) AS age_hours
FROM staged_invoices
WHERE (status = 'RUNNING' OR (status = 'PUSHED' AND session_key IS NULL))
  AND epoch_us(TIMESTAMP '2026-07-01 00:00:00' - coalesce(processed_at, created_at)) >= 24 * 3600000000
