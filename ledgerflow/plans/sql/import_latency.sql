WITH s AS (
  SELECT nullif(regexp_replace(company_id, '^[\s\x{00A0}\x{FEFF}\p{Z}]+|[\s\x{00A0}\x{FEFF}\p{Z}]+$', '', 'g'), '') AS company_id,
         CAST(date_trunc('month', created_at) AS DATE) AS month, status,
         epoch_us(processed_at - created_at) / 3600000000.0 AS hours
  FROM staged_invoices WHERE status IN ('IMPORTED', 'IMPORT_FAILED') AND processed_at IS NOT NULL
)
SELECT company_id, month, status, count(*) AS invoices, avg(hours) AS avg_hours, max(hours) AS max_hours,
       quantile_disc(hours, 0.5) AS median_hours
FROM s GROUP BY ALL
