-- Per customer: any seller-fee line (code 04, price tag 1), any depot-fee line (code 45).
SELECT customerno,
       CASE WHEN bool_or(COALESCE(main_category_code = '04' AND price_tag = 1, FALSE)) THEN 'YES' ELSE 'NO' END AS seller_fee_includes,
       CASE WHEN bool_or(COALESCE(main_category_code = '45', FALSE)) THEN 'YES' ELSE 'NO' END AS depot_fee_includes
FROM invoice_lines WHERE customerno IS NOT NULL
GROUP BY customerno
