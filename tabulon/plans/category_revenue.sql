-- Per customer and category: allocated revenue of eligible lines, nulls as 0.
-- Within a session, the allocated revenue of eligible P lines is the session
-- ratio times their revenue sum, so it is summed per session and category.
WITH l AS (
  SELECT customerno, date_tag,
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
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines WHERE customerno IS NOT NULL
), s AS (
  SELECT customerno, date_tag,
         (CAST(SUM(rev) FILTER (WHERE is_bundle) AS DOUBLE) / 1000000)
         / NULLIF((CAST(SUM(rev) FILTER (WHERE is_p) AS DOUBLE) / 1000000), 0) AS ratio
  FROM l GROUP BY customerno, date_tag
), sc AS (
  SELECT customerno, date_tag, category,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND is_p) AS ep,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND NOT is_p) AS eo,
         COUNT(*) FILTER (WHERE NOT is_bundle AND NOT is_excluded) AS en
  FROM l GROUP BY customerno, date_tag, category
), a AS (
  SELECT sc.customerno, sc.category,
         CASE WHEN sc.en > 0 THEN COALESCE(s.ratio * (CAST(sc.ep AS DOUBLE) / 1000000), 0)
                                  + COALESCE((CAST(sc.eo AS DOUBLE) / 1000000), 0) END AS amount
  FROM sc JOIN s USING (customerno, date_tag)
)
SELECT customerno,
       CAST(SUM(CAST(amount AS DECIMAL(38, 18))) FILTER (WHERE category = 'CONSUMABLES') AS DOUBLE) AS consumables,
       CAST(SUM(CAST(amount AS DECIMAL(38, 18))) FILTER (WHERE category = 'HOMEBUILD') AS DOUBLE) AS homebuild,
       CAST(SUM(CAST(amount AS DECIMAL(38, 18))) FILTER (WHERE category = 'Other') AS DOUBLE) AS other,
       CAST(SUM(CAST(amount AS DECIMAL(38, 18))) FILTER (WHERE category = 'PROFESSIONAL') AS DOUBLE) AS professional,
       CAST(SUM(CAST(amount AS DECIMAL(38, 18))) FILTER (WHERE category = 'SUPPLEMENT') AS DOUBLE) AS supplement
FROM a GROUP BY customerno
