WITH j AS (
  SELECT n.vendor_key, trim(o.vendor_id, ' ') AS old_vendor_id, trim(n.vendor_id, ' ') AS new_vendor_id,
         trim(o.vendor_name, ' ') AS old_vendor_name, trim(n.vendor_name, ' ') AS new_vendor_name,
         trim(o.company_id, ' ') AS old_company_id, trim(n.company_id, ' ') AS new_company_id
  FROM ap_vendors_prev o JOIN ap_vendors n ON n.vendor_key = o.vendor_key
)
SELECT *, list_filter([CASE WHEN old_vendor_id <> new_vendor_id THEN 'vendor_id' END,
                       CASE WHEN old_vendor_name <> new_vendor_name THEN 'vendor_name' END,
                       CASE WHEN old_company_id <> new_company_id THEN 'company_id' END], lambda x: x IS NOT NULL) AS changed
FROM j WHERE (old_vendor_id, old_vendor_name, old_company_id) <> (new_vendor_id, new_vendor_name, new_company_id)
