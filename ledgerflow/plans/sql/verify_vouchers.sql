WITH inv AS (
  SELECT staging_id, upper(rtrim(company_id)) AS ck, upper(rtrim(left(invoice_number, 15))) AS tk,
         'Q' || lpad(CAST(staging_id AS VARCHAR), 9, '0') AS vk
  FROM staged_invoices WHERE status IN ('PUSHED', 'IMPORTED', 'IMPORT_FAILED')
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
  SELECT staging_id, arg_max(voucher_key, (voucher_key, -prio)) AS voucher_key,
         arg_max(src, (voucher_key, -prio)) AS matched_in, count(*) AS candidates
  FROM c GROUP BY staging_id
)
SELECT i.staging_id, b.voucher_key, b.matched_in, coalesce(b.candidates, 0) AS candidates
FROM inv i LEFT JOIN best b USING (staging_id)
