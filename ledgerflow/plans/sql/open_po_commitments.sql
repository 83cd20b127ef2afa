WITH s AS (
  SELECT l.po_key, l.unit_cost,
         (SELECT coalesce(sum(coalesce(d.qty_open_to_receive, 0)), 0) FROM unnest(l.dists) AS t(d)) AS open_qty
  FROM po_lines l
)
SELECT p.vendor_key, count(*) AS po_lines, CAST(sum(s.open_qty * s.unit_cost) AS DECIMAL(38,8)) AS commitment
FROM s JOIN purchase_orders p ON p.po_key = s.po_key
WHERE s.unit_cost IS NOT NULL AND s.open_qty > 0
GROUP BY p.vendor_key
