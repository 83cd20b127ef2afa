SELECT payload_id, min(received_at) AS received_at, arg_min(source_file, (received_at, source_file)) AS source_file,
       count(*) AS deliveries, count(DISTINCT raw) > 1 AS conflicting
FROM invoice_payloads GROUP BY payload_id
