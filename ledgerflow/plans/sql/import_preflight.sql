WITH h AS (
  SELECT staging_id, left(invoice_number, 15) AS tran_no, left(vendor_id, 12) AS vendor_id, lines
  FROM staged_invoices WHERE status = 'PUSHED'
), per_no AS (
  SELECT tran_no, count(*) AS n FROM h GROUP BY tran_no
), with_vendor AS (
  SELECT DISTINCT tran_no, vendor_id FROM h WHERE tran_no IS NOT NULL AND vendor_id IS NOT NULL
), lined AS (
  SELECT tran_no, sum(len(lines)) AS n FROM h GROUP BY tran_no
)
SELECT h.staging_id, h.tran_no,
       CAST(CASE WHEN p.n > 1 THEN -4
                 WHEN w.tran_no IS NULL THEN -1
                 WHEN coalesce(d.n, 0) = 0 THEN -3
                 ELSE 0 END AS INTEGER) AS code
FROM h LEFT JOIN per_no p ON p.tran_no = h.tran_no
LEFT JOIN with_vendor w ON w.tran_no = h.tran_no AND w.vendor_id = h.vendor_id
LEFT JOIN lined d ON d.tran_no = h.tran_no
