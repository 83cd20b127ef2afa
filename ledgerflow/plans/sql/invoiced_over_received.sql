WITH inv AS (
  SELECT po_line_key, sum(round(CAST(ext_amt AS DECIMAL(38,10)) / unit_cost, 6)) AS invoiced_qty
  FROM voucher_lines WHERE po_line_key IS NOT NULL AND unit_cost IS NOT NULL AND unit_cost <> 0
  GROUP BY po_line_key
), rec AS (
  SELECT l.po_line_key, (SELECT coalesce(sum(coalesce(d.qty_received, 0)), 0) FROM unnest(l.dists) AS t(d)) AS received_qty
  FROM po_lines l
), rl AS (
  SELECT u.l.po_line_key AS po_line_key, count(*) AS receipt_lines FROM receipts, unnest(lines) AS u(l) GROUP BY 1
)
SELECT rec.po_line_key, CAST(coalesce(inv.invoiced_qty, 0) AS DECIMAL(38,6)) AS invoiced_qty,
       CAST(rec.received_qty AS DECIMAL(38,4)) AS received_qty, coalesce(rl.receipt_lines, 0) AS receipt_lines
FROM rec LEFT JOIN inv USING (po_line_key) LEFT JOIN rl USING (po_line_key)
WHERE coalesce(inv.invoiced_qty, 0) > rec.received_qty
