-- Per ordered pair of categories: its buyers, and those who come back for the next within 30 days.
WITH latest AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), b AS (
  SELECT DISTINCT customerno, CAST(enter_date AS DATE) AS day, CASE
    WHEN main_category_code IN ('102','108','109','110','111','112','114','115','116','117',
                                '120','121','123','124','125','129','132','133','134','136',
                                '141','149','150','157','166','175','179','182') THEN 'SUPPLEMENT'
    WHEN main_category_code IN ('113','122','128','145','163') THEN 'CONSUMABLES'
    WHEN main_category_code IN ('103','118','135') THEN 'HOMEBUILD'
    WHEN main_category_code IN ('106','107','131','154','181') THEN 'PROFESSIONAL'
    WHEN main_category_code = '04' AND price_tag IN (70, 100) THEN 'HOMEBUILD'
    WHEN main_category_code = '04' AND price_tag BETWEEN 10 AND 60 THEN 'PROFESSIONAL'
    ELSE 'Other'
  END AS category
  FROM latest WHERE customerno IS NOT NULL
), names AS (SELECT unnest(['CONSUMABLES', 'HOMEBUILD', 'Other', 'PROFESSIONAL', 'SUPPLEMENT']) AS category
), buyers AS (SELECT category, count(DISTINCT customerno) AS n FROM b GROUP BY category
), followers AS (
  SELECT f.category AS first_category, n.category AS next_category, count(DISTINCT f.customerno) AS n
  FROM b f JOIN b n ON n.customerno = f.customerno AND n.day BETWEEN f.day + 1 AND f.day + 30 GROUP BY ALL
)
SELECT f.category AS first_category, x.category AS next_category, COALESCE(b.n, 0) AS buyers, COALESCE(l.n, 0) AS followers,
       CASE WHEN b.n > 0 THEN COALESCE(l.n, 0) / b.n END AS share
FROM names f JOIN names x ON f.category <> x.category LEFT JOIN buyers b ON b.category = f.category
LEFT JOIN followers l ON l.first_category = f.category AND l.next_category = x.category
