WITH s AS (
  SELECT l.po_line_key, l.po_key, l.unit_cost,
         (SELECT coalesce(sum(coalesce(d.qty_received, 0)), 0) FROM unnest(l.dists) AS t(d)) AS rec,
         (SELECT coalesce(sum(coalesce(d.qty_invoiced, 0)), 0) FROM unnest(l.dists) AS t(d)) AS inv
  FROM po_lines l
)
SELECT s.po_line_key, s.po_key, p.vendor_key, p.company_id,
       CAST(s.rec - s.inv AS DECIMAL(38,4)) AS uninvoiced_qty,
       CAST((s.rec - s.inv) * s.unit_cost AS DECIMAL(38,8)) AS accrual
FROM s LEFT JOIN purchase_orders p ON p.po_key = s.po_key
WHERE s.rec > s.inv AND s.unit_cost IS NOT NULL
