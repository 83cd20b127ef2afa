SELECT 'month' AS level, vendor_key, CAST(date_trunc('month', tran_date) AS DATE) AS month,
       count(*) AS vouchers, CAST(coalesce(sum(tran_amt), 0) AS DECIMAL(38,4)) AS amount
FROM vouchers WHERE tran_date IS NOT NULL GROUP BY vendor_key, month
UNION ALL
SELECT 'vendor', vendor_key, NULL, count(*), CAST(coalesce(sum(tran_amt), 0) AS DECIMAL(38,4)) FROM vouchers GROUP BY vendor_key
UNION ALL
SELECT 'all', NULL, NULL, count(*), CAST(coalesce(sum(tran_amt), 0) AS DECIMAL(38,4)) FROM vouchers
