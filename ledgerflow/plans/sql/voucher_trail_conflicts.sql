WITH u AS (
  SELECT upper(rtrim(company_id)) AS company_id, upper(rtrim(tran_no)) AS tran_no, voucher_key, source_table AS source FROM voucher_trail
  UNION
  SELECT upper(rtrim(company_id)), upper(rtrim(tran_no)), voucher_key, 'POSTED' FROM vouchers
)
SELECT company_id, tran_no, list_sort(list(DISTINCT voucher_key)) AS voucher_keys, list_sort(list(DISTINCT source)) AS sources
FROM u GROUP BY company_id, tran_no
HAVING count(DISTINCT voucher_key) >= 2
