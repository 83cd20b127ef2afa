SELECT vl.voucher_line_key, vl.voucher_key, v.vendor_key, vl.po_line_key, vl.item_key,
       vl.unit_cost AS invoiced_unit_cost, pl.unit_cost AS po_unit_cost,
       CAST(vl.unit_cost - pl.unit_cost AS DECIMAL(20,4)) AS variance_per_unit,
       CAST((vl.unit_cost - pl.unit_cost) *
            CASE WHEN vl.unit_cost = 0 THEN NULL ELSE round(CAST(vl.ext_amt AS DECIMAL(38,10)) / vl.unit_cost, 6) END AS DECIMAL(38,6)) AS variance_amount
FROM voucher_lines vl JOIN po_lines pl ON pl.po_line_key = vl.po_line_key
LEFT JOIN vouchers v ON v.voucher_key = vl.voucher_key
WHERE vl.unit_cost IS NOT NULL AND pl.unit_cost IS NOT NULL AND vl.unit_cost <> pl.unit_cost
