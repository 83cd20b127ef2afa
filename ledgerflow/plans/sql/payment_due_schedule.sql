SELECT upper(trim(company_id)) AS company_id, CAST(date_trunc('week', CAST(due_date AS DATE)) AS DATE) AS week_start,
       count(*) AS vouchers, CAST(sum(balance) AS DECIMAL(38,4)) AS balance, count(DISTINCT vendor_key) AS vendors
FROM vouchers WHERE balance IS NOT NULL AND balance <> 0
GROUP BY ALL
