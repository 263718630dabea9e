-- Per store and visit month: bundle lines and revenue against component lines.
-- A session's allocated component revenue is its ratio times their revenue sum.
WITH l AS (
  SELECT *,
         COALESCE(main_category_code IN ('115','129','147','161')
                  OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle,
         COALESCE(payment_tag = 'P', FALSE) AS is_p,
         CAST(date_trunc('month', enter_date) AS DATE) AS month,
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines
), s AS (
  SELECT customerno, date_tag,
         (CAST(SUM(rev) FILTER (WHERE is_bundle) AS DOUBLE) / 1000000)
         / NULLIF((CAST(SUM(rev) FILTER (WHERE is_p) AS DOUBLE) / 1000000), 0) AS ratio
  FROM l WHERE customerno IS NOT NULL GROUP BY customerno, date_tag
), g AS (
  SELECT customerno, date_tag, store_code, month,
         COUNT(*) FILTER (WHERE is_bundle) AS bl, SUM(rev) FILTER (WHERE is_bundle) AS br,
         COUNT(*) FILTER (WHERE is_p) AS pl, SUM(rev) FILTER (WHERE is_p) AS pr
  FROM l WHERE customerno IS NOT NULL GROUP BY ALL
  HAVING COUNT(*) FILTER (WHERE is_bundle) > 0 OR COUNT(*) FILTER (WHERE is_p) > 0
)
SELECT store_code, month,
       CAST(SUM(bl) AS BIGINT) AS bundle_lines, (CAST(COALESCE(SUM(br), 0) AS DOUBLE) / 1000000) AS bundle_revenue,
       CAST(SUM(pl) AS BIGINT) AS component_lines, (CAST(COALESCE(SUM(pr), 0) AS DOUBLE) / 1000000) AS component_revenue,
       CAST(SUM(CAST(COALESCE(s.ratio * (CAST(pr AS DOUBLE) / 1000000), 0) AS DECIMAL(38, 18))) AS DOUBLE) AS allocated_revenue
FROM g LEFT JOIN s USING (customerno, date_tag)
GROUP BY store_code, month
