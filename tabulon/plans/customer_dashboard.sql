-- One row per customer: profile, fee flags and allocated revenue per category.
WITH profile AS (
WITH l AS (
  SELECT customerno, customerno || date_tag AS session_no, line_id, state, gender,
         CAST(year(enter_date) - year(birth_date) AS INTEGER) AS age, store_code,
         CASE WHEN store_name = 'Aadvark' THEN 'ADVRK' ELSE store_name END AS store_name,
         'DHL' AS operation, name_surname, seller_name,
         CAST(enter_date AS DATE) AS enter_date, CAST(leave_date AS DATE) AS leave_date
  FROM invoice_lines WHERE customerno IS NOT NULL
)
SELECT customerno,
       min(session_no) AS session_no,
       arg_min(state, (session_no, line_id, state)) FILTER (WHERE state IS NOT NULL) AS state,
       arg_min(gender, (session_no, line_id, gender)) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_min(age, (session_no, line_id, age)) FILTER (WHERE age IS NOT NULL) AS age,
       arg_min(store_code, (session_no, line_id, store_code)) FILTER (WHERE store_code IS NOT NULL) AS store_code,
       arg_min(store_name, (session_no, line_id, store_name)) FILTER (WHERE store_name IS NOT NULL) AS store_name,
       arg_min(operation, (session_no, line_id, operation)) FILTER (WHERE operation IS NOT NULL) AS operation,
       arg_min(name_surname, (session_no, line_id, name_surname)) FILTER (WHERE name_surname IS NOT NULL) AS name_surname,
       arg_min(seller_name, (session_no, line_id, seller_name)) FILTER (WHERE seller_name IS NOT NULL) AS seller_name,
       arg_min(enter_date, (session_no, line_id, enter_date)) FILTER (WHERE enter_date IS NOT NULL) AS enter_date,
       arg_min(leave_date, (session_no, line_id, leave_date)) FILTER (WHERE leave_date IS NOT NULL) AS leave_date
FROM l GROUP BY customerno
), fees AS (
SELECT customerno,
       CASE WHEN bool_or(COALESCE(main_category_code = '04' AND price_tag = 1, FALSE)) THEN 'YES' ELSE 'NO' END AS seller_fee_includes,
       CASE WHEN bool_or(COALESCE(main_category_code = '45', FALSE)) THEN 'YES' ELSE 'NO' END AS depot_fee_includes
FROM invoice_lines WHERE customerno IS NOT NULL
GROUP BY customerno
), amounts AS (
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
)
SELECT p.customerno, p.session_no, p.state, p.gender, p.age, p.store_code, p.store_name,
       p.operation, p.name_surname, p.seller_name, p.enter_date, p.leave_date,
       f.seller_fee_includes, f.depot_fee_includes,
       a.consumables, a.homebuild, a.other, a.professional, a.supplement
FROM profile p JOIN fees f USING (customerno) LEFT JOIN amounts a USING (customerno)
