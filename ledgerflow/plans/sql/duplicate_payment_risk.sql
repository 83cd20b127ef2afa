WITH v AS (
  SELECT 'vouchers' AS source, voucher_key, vendor_key, tran_amt, balance, CAST(tran_date AS DATE) AS day, upper(trim(tran_id, ' ')) AS number FROM vouchers
  UNION ALL
  SELECT 'manual_vouchers', voucher_key, vendor_key, tran_amt, balance, CAST(tran_date AS DATE), upper(trim(tran_id, ' ')) FROM manual_vouchers
), twins AS (
  SELECT a.source, a.voucher_key, a.vendor_key, a.tran_amt, a.balance, b.source AS other_source, b.voucher_key AS other_key,
         count(*) OVER w AS twins,
         row_number() OVER (w ORDER BY abs(a.day - b.day), b.voucher_key, b.source) AS place
  FROM v a JOIN v b ON a.vendor_key = b.vendor_key AND a.tran_amt = b.tran_amt AND a.number <> b.number AND abs(a.day - b.day) <= 14
  WHERE a.tran_amt > 0
  WINDOW w AS (PARTITION BY a.source, a.voucher_key)
)
SELECT source, voucher_key, vendor_key, tran_amt, balance, twins, other_source AS nearest_source, other_key AS nearest_key
FROM twins WHERE place = 1
