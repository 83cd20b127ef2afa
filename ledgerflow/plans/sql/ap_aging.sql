SELECT vendor_key, upper(trim(company_id)) AS company_id,
       CASE WHEN due_date IS NULL THEN 'no_due_date'
            WHEN date_diff('day', CAST(due_date AS DATE), DATE '2026-07-01') <= 0 THEN 'current'
            WHEN date_diff('day', CAST(due_date AS DATE), DATE '2026-07-01') <= 30 THEN '1_30'
            WHEN date_diff('day', CAST(due_date AS DATE), DATE '2026-07-01') <= 60 THEN '31_60'
            WHEN date_diff('day', CAST(due_date AS DATE), DATE '2026-07-01') <= 90 THEN '61_90'
            ELSE 'over_90' END AS bucket,
       count(*) AS vouchers, CAST(sum(balance) AS DECIMAL(38,4)) AS balance
FROM vouchers WHERE balance IS NOT NULL AND balance <> 0
GROUP BY ALL
