WITH inv AS (
  SELECT staging_id, session_key, left(invoice_number, 15) AS tran_no,
         upper(rtrim(company_id)) AS ck, upper(rtrim(left(invoice_number, 15))) AS tk,
         'Q' || lpad(CAST(staging_id AS VARCHAR), 9, '0') AS vk
  FROM staged_invoices WHERE status IN ('PUSHED', 'IMPORTED', 'IMPORT_FAILED')
), matched AS (
  SELECT DISTINCT i.staging_id FROM inv i JOIN voucher_trail t
    ON upper(rtrim(t.company_id)) = i.ck AND upper(rtrim(t.tran_no)) = i.tk
   AND (t.source_table = 'PENDING' OR (t.source_table = 'LOG' AND upper(rtrim(t.voucher_no)) = i.vk))
  UNION
  SELECT DISTINCT i.staging_id FROM inv i JOIN vouchers v ON upper(rtrim(v.company_id)) = i.ck AND upper(rtrim(v.tran_no)) = i.tk
), u AS (
  SELECT * FROM inv WHERE staging_id NOT IN (SELECT staging_id FROM matched)
), rows AS (
  SELECT u.staging_id, l.entry_no, trim(l.comment) AS c FROM u JOIN import_log l
    ON l.session_key = u.session_key AND (starts_with(l.entity_id, u.tran_no) OR starts_with(l.column_value, u.tran_no))
)
SELECT u.staging_id, u.session_key, u.tran_no, count(r.entry_no) AS log_rows,
       CASE WHEN count(r.entry_no) = 0 THEN 'no import log rows'
            ELSE coalesce(string_agg(r.c, ' | ' ORDER BY r.entry_no) FILTER (WHERE r.c IS NOT NULL AND r.c <> ''), '') END AS message
FROM u LEFT JOIN rows r USING (staging_id)
GROUP BY u.staging_id, u.session_key, u.tran_no
