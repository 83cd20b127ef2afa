SELECT staging_id, left(invoice_number, 15) AS tran_no, 'Q' || lpad(CAST(staging_id AS VARCHAR), 9, '0') AS voucher_no,
       'IN' AS tran_type, left(coalesce(currency, 'USD'), 3) AS currency, due_date,
       invoice_date AS receipt_date, coalesce(export_date, CAST(created_at AS DATE), invoice_date) AS post_date,
       invoice_date AS tran_date,
       CAST(round(total_amount, 2) AS DECIMAL(15,2)) AS purch_amt, CAST(round(total_amount, 2) AS DECIMAL(15,2)) AS tran_amt,
       CAST(round(total_amount, 2) AS DECIMAL(15,2)) AS tran_amt_hc,
       left(coalesce(memo, ''), 50) AS comment, left(vendor_id, 12) AS vendor_id, 0 AS process_status, true AS fits
FROM staged_invoices
