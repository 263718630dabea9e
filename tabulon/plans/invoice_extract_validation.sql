-- One row per extract check: failing lines and their revenue.
WITH l AS (
  SELECT *,
         COALESCE(main_category_code IN ('115','129','147','161')
                  OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle,
         COALESCE(payment_tag = 'P', FALSE) AS is_p,
         COALESCE(payment_tag IN ('M', 'S', 'X'), FALSE) AS is_excluded,
         CASE
           WHEN main_category_code IN ('102','108','109','110','111','112','114','115','116','117',
                                       '120','121','123','124','125','129','132','133','134','136',
                                       '141','149','150','157','166','175','179','182') THEN 'SUPPLEMENT'
           WHEN main_category_code IN ('113','122','128','145','163') THEN 'CONSUMABLES'
           WHEN main_category_code IN ('103','118','135') THEN 'HOMEBUILD'
           WHEN main_category_code IN ('106','107','131','154','181') THEN 'PROFESSIONAL'
           WHEN main_category_code = '04' AND price_tag IN (70, 100) THEN 'HOMEBUILD'
           WHEN main_category_code = '04' AND price_tag BETWEEN 10 AND 60 THEN 'PROFESSIONAL'
           ELSE 'Other'
         END AS category,
         CAST(date_trunc('month', enter_date) AS DATE) AS month,
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines
), s AS (
  SELECT customerno, date_tag,
         (CAST(SUM(rev) FILTER (WHERE is_bundle) AS DOUBLE) / 1000000)
         / NULLIF((CAST(SUM(rev) FILTER (WHERE is_p) AS DOUBLE) / 1000000), 0) AS ratio
  FROM l WHERE customerno IS NOT NULL GROUP BY customerno, date_tag
)
SELECT 'null_customer' AS check_name, COUNT(*) FILTER (WHERE customerno IS NULL) AS lines, (CAST(COALESCE(SUM(rev) FILTER (WHERE customerno IS NULL), 0) AS DOUBLE) / 1000000) AS revenue FROM l
UNION ALL
SELECT 'null_revenue' AS check_name, COUNT(*) FILTER (WHERE revenue IS NULL) AS lines, (CAST(COALESCE(SUM(rev) FILTER (WHERE revenue IS NULL), 0) AS DOUBLE) / 1000000) AS revenue FROM l
UNION ALL
SELECT 'unknown_payment_tag' AS check_name, COUNT(*) FILTER (WHERE payment_tag IS NOT NULL AND payment_tag NOT IN ('N', 'P', 'M', 'S', 'X')) AS lines, (CAST(COALESCE(SUM(rev) FILTER (WHERE payment_tag IS NOT NULL AND payment_tag NOT IN ('N', 'P', 'M', 'S', 'X')), 0) AS DOUBLE) / 1000000) AS revenue FROM l
UNION ALL
SELECT 'unlisted_code' AS check_name, COUNT(*) FILTER (WHERE category = 'Other') AS lines, (CAST(COALESCE(SUM(rev) FILTER (WHERE category = 'Other'), 0) AS DOUBLE) / 1000000) AS revenue FROM l
