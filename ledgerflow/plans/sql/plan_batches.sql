WITH e AS (
  SELECT * FROM staged_invoices
  WHERE status = 'READY' OR (status = 'PUSHED' AND session_key IS NOT NULL)
  ORDER BY company_id ASC NULLS FIRST, created_at ASC NULLS FIRST, staging_id ASC NULLS FIRST
  LIMIT 100
), k AS (
  SELECT *, regexp_replace(company_id, '^[\s\x{00A0}\x{FEFF}\p{Z}]+|[\s\x{00A0}\x{FEFF}\p{Z}]+$', '', 'g') AS tc FROM e
), b AS (
  SELECT *, (tc IS NULL OR tc = '') AS blank FROM k
)
SELECT CASE WHEN blank THEN NULL ELSE tc END AS group_company,
       CASE WHEN blank THEN NULL ELSE coalesce(export_date, CAST(created_at AS DATE)) END AS group_date,
       CASE WHEN NOT blank AND status = 'PUSHED' THEN session_key END AS resumed_session,
       blank AS blank_company, count(*) AS invoices, list(staging_id ORDER BY staging_id) AS staging_ids
FROM b GROUP BY ALL
