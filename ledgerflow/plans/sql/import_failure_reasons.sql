WITH g AS (
  SELECT status, trim(comment) AS comment, count(*) AS rows, count(DISTINCT session_key) AS sessions
  FROM import_log WHERE comment IS NOT NULL AND trim(comment) <> ''
  GROUP BY ALL
)
SELECT status, comment, rows, sessions,
       CAST(row_number() OVER (PARTITION BY status ORDER BY rows DESC, comment ASC) AS INTEGER) AS rank
FROM g
