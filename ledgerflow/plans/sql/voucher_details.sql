WITH l AS (
  SELECT s.staging_id, left(s.invoice_number, 15) AS tran_no, s.company_id, u.l AS l
  FROM staged_invoices s, unnest(s.lines) AS u(l)
), m AS (
  SELECT l.*, l.l.line_amount AS amt, l.l.quantity AS qty, l.l.unit_cost AS cost,
         coalesce(l.l.line_amount, coalesce(l.l.unit_cost, 0) * CASE WHEN l.l.quantity IS NULL OR l.l.quantity = 0 THEN 1 ELSE l.l.quantity END) AS ext,
         g.account_no
  FROM l LEFT JOIN gl_accounts g ON g.gl_account_key = l.l.gl_account_key
)
SELECT l.line_id AS line_id, staging_id, tran_no,
       left(coalesce(l.description, ''), 40) AS description, left(coalesce(l.description, ''), 255) AS ext_comment,
       TRY_CAST(round(ext, 2) AS DECIMAL(15,2)) AS ext_amt,
       left(replace(coalesce(l.gl_account_number, account_no), '-', ''), 100) AS gl_account_no,
       left(l.item_id, 30) AS item_id,
       CASE WHEN l.line_type = 'PO_MATCHED' THEN 2 ELSE 1 END AS match_status,
       left(l.po_number, 10) AS po_no, l.po_line_number AS po_line_no,
       TRY_CAST(CASE WHEN (qty IS NULL OR qty = 0) AND amt < 0 THEN -1 WHEN qty IS NULL OR qty = 0 THEN 1 ELSE qty END AS DECIMAL(16,8)) AS quantity,
       coalesce(l.line_number, 1) AS seq_no, left(company_id, 3) AS target_company_id,
       TRY_CAST(round(CASE WHEN cost IS NULL OR (cost = 0 AND amt < 0) THEN abs(amt) ELSE abs(cost) END, 2) AS DECIMAL(15,2)) AS unit_cost,
       left(l.unit_measure, 6) AS unit_measure,
       coalesce(
         (TRY_CAST(round(ext, 2) AS DECIMAL(15,2)) IS NOT NULL OR ext IS NULL)
         AND TRY_CAST(CASE WHEN (qty IS NULL OR qty = 0) AND amt < 0 THEN -1 WHEN qty IS NULL OR qty = 0 THEN 1 ELSE qty END AS DECIMAL(16,8)) IS NOT NULL
         AND (TRY_CAST(round(CASE WHEN cost IS NULL OR (cost = 0 AND amt < 0) THEN abs(amt) ELSE abs(cost) END, 2) AS DECIMAL(15,2)) IS NOT NULL
              OR CASE WHEN cost IS NULL OR (cost = 0 AND amt < 0) THEN abs(amt) ELSE abs(cost) END IS NULL),
         false) AS fits
FROM m
