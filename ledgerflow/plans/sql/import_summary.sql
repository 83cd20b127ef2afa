WITH inv AS (
  SELECT staging_id, session_key, left(invoice_number, 15) AS tran_no,
         upper(rtrim(company_id)) AS ck, upper(rtrim(left(invoice_number, 15))) AS tk,
         'Q' || lpad(CAST(staging_id AS VARCHAR), 9, '0') AS vk
  FROM staged_invoices WHERE status = 'PUSHED' AND session_key IS NOT NULL
), c AS (
  SELECT i.staging_id, t.voucher_key, 'LOG' AS src, 0 AS prio FROM inv i JOIN voucher_trail t
    ON t.source_table = 'LOG' AND upper(rtrim(t.company_id)) = i.ck AND upper(rtrim(t.tran_no)) = i.tk AND upper(rtrim(t.voucher_no)) = i.vk
  UNION ALL
  SELECT i.staging_id, t.voucher_key, 'PENDING', 1 FROM inv i JOIN voucher_trail t
    ON t.source_table = 'PENDING' AND upper(rtrim(t.company_id)) = i.ck AND upper(rtrim(t.tran_no)) = i.tk
  UNION ALL
  SELECT i.staging_id, v.voucher_key, 'POSTED', 2 FROM inv i JOIN vouchers v
    ON upper(rtrim(v.company_id)) = i.ck AND upper(rtrim(v.tran_no)) = i.tk
), best AS (
  SELECT staging_id, arg_max(voucher_key, (voucher_key, -prio)) AS voucher_key, arg_max(src, (voucher_key, -prio)) AS matched_in
  FROM c GROUP BY staging_id
), a AS (
  SELECT DISTINCT session_key, attempt, result_code FROM import_attempts
), s AS (
  SELECT session_key, count(*) AS n, bool_and(result_code = -20) AS all_deferred,
         arg_min(result_code, attempt) FILTER (WHERE result_code <> -20) AS code,
         min(attempt) FILTER (WHERE result_code <> -20) AS first_attempt
  FROM a GROUP BY session_key
), rows AS (
  SELECT u.staging_id, u.session_key, l.entry_no, trim(l.comment) AS c FROM inv u JOIN import_log l
    ON l.session_key = u.session_key AND (starts_with(l.entity_id, u.tran_no) OR starts_with(l.column_value, u.tran_no))
), msg AS (
  SELECT staging_id, coalesce(string_agg(c, ' | ' ORDER BY entry_no) FILTER (WHERE c IS NOT NULL AND c <> ''), '') AS m
  FROM rows GROUP BY staging_id
), o AS (
  SELECT i.staging_id, i.session_key,
         CASE WHEN s.session_key IS NULL THEN 'NO_ATTEMPT' WHEN s.all_deferred THEN 'DEFERRED'
              WHEN b.voucher_key IS NOT NULL THEN 'IMPORTED' ELSE 'IMPORT_FAILED' END AS outcome,
         s.n, s.all_deferred, s.code, s.first_attempt, b.voucher_key, b.matched_in, msg.m
  FROM inv i LEFT JOIN s ON s.session_key = i.session_key LEFT JOIN best b USING (staging_id) LEFT JOIN msg USING (staging_id)
)
SELECT session_key, count(*) AS pushed, count(*) FILTER (WHERE outcome = 'IMPORTED') AS imported,
       count(*) FILTER (WHERE outcome = 'IMPORT_FAILED') AS failed, count(*) FILTER (WHERE outcome = 'DEFERRED') AS deferred,
       count(*) FILTER (WHERE outcome = 'NO_ATTEMPT') AS no_attempt
FROM o GROUP BY ROLLUP (session_key)
