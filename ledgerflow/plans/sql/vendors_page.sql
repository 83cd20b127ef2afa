WITH e AS (
  SELECT vendor_key, trim(vendor_id) AS vendor_id, trim(vendor_name) AS vendor_name, trim(company_id) AS company_id, updated_at
  FROM ap_vendors
), r AS (
  SELECT row_number() OVER (ORDER BY vendor_name ASC NULLS FIRST, vendor_id ASC NULLS FIRST, vendor_key) AS position, * FROM e
)
SELECT position, vendor_key, vendor_id, vendor_name, company_id, updated_at FROM r WHERE position <= 100
