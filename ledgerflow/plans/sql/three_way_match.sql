WITH l AS (
  SELECT s.staging_id, s.vendor_key, u.l.line_id AS line_id, u.l.po_line_key AS po_line_key, u.l.rcvr_line_key AS rcvr_line_key,
         u.l.unit_cost AS unit_cost,
         CASE WHEN u.l.line_amount < 0 THEN -abs(coalesce(u.l.quantity, 0)) ELSE coalesce(u.l.quantity, 0) END AS billed
  FROM staged_invoices s, unnest(s.lines) AS u(l) WHERE s.status <> 'IMPORTED' AND u.l.line_type = 'PO_MATCHED'
), p AS (
  SELECT p.po_line_key, p.unit_cost, o.vendor_key,
         coalesce((SELECT sum(coalesce(x.d.qty_received, 0) - coalesce(x.d.qty_invoiced, 0)) FROM (SELECT unnest(p.dists) AS d) x), 0) AS open_qty
  FROM po_lines p LEFT JOIN purchase_orders o ON o.po_key = p.po_key
), r AS (
  SELECT DISTINCT u.l.receipt_line_key AS rcvr_line_key, u.l.po_line_key AS po_line_key, true AS received FROM receipts, unnest(lines) AS u(l)
), b AS (SELECT po_line_key, sum(billed) AS billed_qty FROM l GROUP BY po_line_key)
SELECT l.line_id, l.staging_id, l.po_line_key, CASE WHEN p.po_line_key IS NOT NULL THEN b.billed_qty END AS billed_qty, p.open_qty,
       CASE WHEN p.po_line_key IS NULL THEN ['no_po_line'] ELSE list_filter([
         CASE WHEN r.received IS NULL THEN 'no_receipt' END, CASE WHEN l.vendor_key <> p.vendor_key THEN 'vendor' END,
         CASE WHEN l.unit_cost <> p.unit_cost THEN 'price' END, CASE WHEN b.billed_qty > p.open_qty THEN 'quantity' END], lambda x: x IS NOT NULL) END AS issues
FROM l LEFT JOIN p ON p.po_line_key = l.po_line_key LEFT JOIN b ON b.po_line_key = l.po_line_key
LEFT JOIN r ON r.rcvr_line_key = l.rcvr_line_key AND r.po_line_key = l.po_line_key
