SELECT v.voucher_key, trim(v.company_id) AS company_id, trim(v.tran_id) AS invoice_number,
       v.tran_date AS invoice_date, v.post_date, v.receipt_date AS invoice_receipt_date, v.due_date,
       v.tran_amt AS invoice_amount, v.purch_amt AS purchase_amount, v.balance, v.status AS status_code,
       CASE v.status WHEN 2 THEN 'Open' WHEN 1 THEN 'Closed' ELSE 'Unknown' END AS status,
       trim(v.comment) AS invoice_description, v.created_at, v.updated_at, v.vendor_key,
       trim(a.vendor_id) AS vendor_id, trim(a.vendor_name) AS vendor_name
FROM vouchers v JOIN ap_vendors a ON a.vendor_key = v.vendor_key
WHERE v.balance <> 0
