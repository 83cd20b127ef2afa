WITH r AS (
  SELECT r.receipt_key, r.tran_id, r.tran_date, r.company_id, trim(a.vendor_id) AS vendor_id,
         trim(a.vendor_name) AS vendor_name, u.l AS l
  FROM receipts r JOIN ap_vendors a ON a.vendor_key = r.vendor_key, unnest(r.lines) AS u(l)
), d AS (
  SELECT l.po_line_key, l.po_key, l.line_no, l.item_key, l.description, x.d AS d
  FROM po_lines l LEFT JOIN LATERAL (SELECT unnest(l.dists) AS d) x ON true
)
SELECT r.receipt_key, trim(r.tran_id) AS receipt_number, r.tran_date AS receipt_date, r.company_id, r.vendor_id, r.vendor_name,
       r.l.receipt_line_key AS receipt_line_key, r.l.seq_no AS receipt_line_number, r.l.po_line_key AS po_line_key,
       r.l.unit_cost AS unit_cost, r.l.tax_amt AS tax_amount, trim(p.tran_id) AS po_number, d.line_no AS po_line_number,
       d.item_key, trim(d.description) AS line_description, d.d.dist_key AS dist_key,
       d.d.qty_ordered AS qty_ordered, d.d.qty_received AS qty_received, d.d.qty_invoiced AS qty_invoiced,
       d.d.qty_open_to_receive AS qty_open_to_receive, d.d.qty_returned_credit AS qty_returned_credit,
       d.d.qty_returned_replacement AS qty_returned_replacement
FROM r LEFT JOIN d ON d.po_line_key = r.l.po_line_key
LEFT JOIN purchase_orders p ON p.po_key = d.po_key
