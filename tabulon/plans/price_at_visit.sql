-- Each current line with the price-list entry in force for its code and store.
WITH latest AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), entries AS (
  SELECT * FROM prices WHERE date IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_code, store_code, date ORDER BY price_id DESC) = 1
)
SELECT l.line_id, l.main_category_code, l.store_code, l.enter_date, l.price_no_discount, l.revenue,
       p.price_id, p.price, p.list_price, p.currency
FROM latest l ASOF LEFT JOIN entries p
  ON l.main_category_code = p.product_code AND l.store_code = p.store_code AND l.enter_date >= p.date
