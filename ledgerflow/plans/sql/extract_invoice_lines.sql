WITH h AS (
  SELECT v.voucher_key, trim(v.tran_id) AS invoice_number, v.vendor_key, trim(a.vendor_id) AS vendor_id
  FROM vouchers v JOIN ap_vendors a ON a.vendor_key = v.vendor_key WHERE v.balance <> 0
), d AS (
  SELECT l.po_line_key, u.d.dist_key AS dist_key, u.d.gl_account_key AS gk,
         u.d.qty_ordered AS qty_ordered, u.d.qty_received AS qty_received, u.d.qty_invoiced AS qty_invoiced
  FROM po_lines l, unnest(l.dists) AS u(d)
)
SELECT h.voucher_key, h.invoice_number, h.vendor_key, h.vendor_id, vl.voucher_line_key, vl.seq_no, vl.po_line_key,
       vl.receipt_line_key, vl.item_key, vl.unit_cost, vl.ext_amt, d.dist_key, d.qty_ordered, d.qty_received,
       d.qty_invoiced, d.gk AS gl_account_key, trim(g.account_no) AS gl_account_number,
       trim(g.description) AS gl_account_description,
       CASE WHEN vl.unit_cost IS NULL OR vl.unit_cost = 0 THEN NULL
            ELSE CAST(round(CAST(vl.ext_amt AS DECIMAL(38,10)) / vl.unit_cost, 6) AS DECIMAL(38,6)) END AS calculated_invoice_quantity
FROM h JOIN voucher_lines vl ON vl.voucher_key = h.voucher_key
LEFT JOIN d ON d.po_line_key = vl.po_line_key
LEFT JOIN gl_accounts g ON g.gl_account_key = d.gk
