WITH g AS (
  SELECT *, upper(rtrim(company_id)) AS ck, upper(rtrim(account_no)) AS ak FROM gl_accounts
), cur AS (
  SELECT g.* FROM g
  WHERE g.updated_at IS NULL OR g.ck IS NULL OR g.ak IS NULL OR NOT EXISTS (
    SELECT 1 FROM g h
    WHERE h.ck = g.ck AND h.ak = g.ak AND h.updated_at IS NOT NULL
      AND (h.updated_at > g.updated_at OR (h.updated_at = g.updated_at AND h.gl_account_key > g.gl_account_key)))
)
SELECT gl_account_key, trim(company_id) AS company_id, trim(account_no) AS gl_account_number,
       trim(description) AS gl_account_description, status, updated_at
FROM cur WHERE status = 1
