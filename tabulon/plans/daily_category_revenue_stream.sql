-- Daily revenue per category of lines extracted before their visit day plus 8 days.
WITH l AS (
  SELECT CAST(enter_date AS DATE) AS day,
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
         extracted_at < CAST(CAST(enter_date AS DATE) + INTERVAL 8 DAY AS TIMESTAMP) AS counted,
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines
)
SELECT day, category, COUNT(*) FILTER (WHERE counted) AS lines,
       (CAST(COALESCE(SUM(rev) FILTER (WHERE counted), 0) AS DOUBLE) / 1000000) AS revenue,
       COUNT(*) FILTER (WHERE NOT counted) AS late_dropped
FROM l GROUP BY day, category HAVING COUNT(*) FILTER (WHERE counted) > 0
