-- Bundle lines: codes 115, 129, 147, 161, or code 44 from price tag 25 up.
SELECT line_id, customerno, date_tag, main_category_code, price_tag,
       COALESCE(main_category_code IN ('115', '129', '147', '161')
                OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle
FROM invoice_lines
