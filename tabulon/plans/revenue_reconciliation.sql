-- Per visit month: raw revenue split into dashboard, bundle, excluded, lost and dropped revenue.
-- A session's allocated component revenue is its ratio times their revenue sum.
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
), g AS (
  SELECT customerno, date_tag, month,
         SUM(rev) AS raw,
         SUM(rev) FILTER (WHERE customerno IS NULL) AS dropped,
         SUM(rev) FILTER (WHERE customerno IS NOT NULL AND is_bundle) AS bundle,
         SUM(rev) FILTER (WHERE customerno IS NOT NULL AND NOT is_bundle AND is_excluded) AS excluded,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND is_p) AS ep,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND NOT is_p) AS eo
  FROM l GROUP BY ALL
)
SELECT month,
       (CAST(COALESCE(SUM(raw), 0) AS DOUBLE) / 1000000) AS raw_revenue,
       (CAST(COALESCE(SUM(dropped), 0) AS DOUBLE) / 1000000) AS dropped_revenue,
       (CAST(COALESCE(SUM(bundle), 0) AS DOUBLE) / 1000000) AS bundle_revenue,
       (CAST(COALESCE(SUM(excluded), 0) AS DOUBLE) / 1000000) AS excluded_revenue,
       (CAST(COALESCE(SUM(CASE WHEN customerno IS NOT NULL AND s.ratio IS NULL THEN COALESCE(ep, 0) END), 0) AS DOUBLE) / 1000000) AS lost_revenue,
       CAST(COALESCE(SUM(CASE WHEN customerno IS NOT NULL THEN CAST(COALESCE(s.ratio * (CAST(ep AS DOUBLE) / 1000000), 0) + COALESCE((CAST(eo AS DOUBLE) / 1000000), 0) AS DECIMAL(38, 18)) END), 0) AS DOUBLE) AS dashboard_revenue
FROM g LEFT JOIN s USING (customerno, date_tag)
GROUP BY month
