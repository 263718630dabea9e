-- Customers by month of first visit, and how many of them visit in each later month.
WITH latest AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), visits AS (
  SELECT DISTINCT customerno, CAST(date_trunc('month', enter_date) AS DATE) AS month FROM latest WHERE customerno IS NOT NULL
), won AS (
  SELECT customerno, min(month) AS cohort FROM visits GROUP BY customerno
), sizes AS (
  SELECT cohort, count(*) AS cohort_customers FROM won GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INT) AS months_later, any_value(cohort_customers) AS cohort_customers,
       count(*) AS customers, count(*) / any_value(cohort_customers) AS retention
FROM visits JOIN won USING (customerno) JOIN sizes USING (cohort)
GROUP BY cohort, month
