WITH e AS (
  SELECT v.voucher_key, trim(v.tran_id) AS invoice_number, v.balance, v.updated_at, trim(a.vendor_id) AS vendor_id
  FROM vouchers v JOIN ap_vendors a ON a.vendor_key = v.vendor_key WHERE v.balance <> 0
), r AS (
  SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, voucher_key) AS position, * FROM e
)
SELECT position, voucher_key, invoice_number, balance, updated_at, vendor_id FROM r WHERE position <= 100
