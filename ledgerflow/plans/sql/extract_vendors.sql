SELECT vendor_key, trim(vendor_id) AS vendor_id, trim(vendor_name) AS vendor_name,
       trim(company_id) AS company_id, updated_at
FROM ap_vendors
