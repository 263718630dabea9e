-- Product category of each invoice line.
SELECT line_id, main_category_code, price_tag,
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
  END AS category
FROM invoice_lines
