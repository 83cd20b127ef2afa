WITH inv AS (
  SELECT session_key, left(invoice_number, 15) AS tran_no FROM staged_invoices
  WHERE session_key IS NOT NULL AND invoice_number IS NOT NULL
)
SELECT l.session_key, l.entry_no, l.entity_id, l.column_value, l.comment
FROM import_log l
WHERE NOT EXISTS (
  SELECT 1 FROM inv i WHERE i.session_key = l.session_key
    AND (starts_with(l.entity_id, i.tran_no) OR starts_with(l.column_value, i.tran_no)))
