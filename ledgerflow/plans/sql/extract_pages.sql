WITH d AS (
  SELECT l.po_line_key, x.d.dist_key AS dist_key FROM po_lines l LEFT JOIN LATERAL (SELECT unnest(l.dists) AS d) x ON true
), rows AS (
  SELECT 'invoice_lines' AS extract, vl.voucher_line_key AS line_key, d.dist_key,
         row_number() OVER (ORDER BY v.updated_at DESC NULLS LAST, v.voucher_key, vl.seq_no NULLS FIRST, vl.voucher_line_key, d.dist_key NULLS FIRST) AS position
  FROM vouchers v JOIN ap_vendors a ON a.vendor_key = v.vendor_key JOIN voucher_lines vl ON vl.voucher_key = v.voucher_key
  LEFT JOIN d ON d.po_line_key = vl.po_line_key WHERE v.balance <> 0
  UNION ALL
  SELECT 'receipts', u.l.receipt_line_key, d.dist_key,
         row_number() OVER (ORDER BY r.tran_date DESC NULLS LAST, trim(r.tran_id, ' '), u.l.seq_no NULLS FIRST, u.l.receipt_line_key, d.dist_key NULLS FIRST)
  FROM receipts r JOIN ap_vendors a ON a.vendor_key = r.vendor_key, unnest(r.lines) AS u(l) LEFT JOIN d ON d.po_line_key = u.l.po_line_key
)
SELECT extract, position, (position + 99) // 100 AS page, line_key, dist_key FROM rows
