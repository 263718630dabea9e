-- Per visit month: lines and revenue extracted after the month closed.
WITH l AS (
  SELECT *, CAST(date_trunc('month', enter_date) AS DATE) AS month FROM invoice_lines
)
SELECT month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE extracted_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)) AS late_lines,
       (CAST(COALESCE(SUM(COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0))
            FILTER (WHERE extracted_at >= CAST(month + INTERVAL 1 MONTH AS TIMESTAMP)), 0) AS DOUBLE) / 1000000) AS late_revenue,
       max(extracted_at) AS last_extracted_at
FROM l GROUP BY month
