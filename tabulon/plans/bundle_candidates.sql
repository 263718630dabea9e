-- Pairs of product codes by the invoices that hold both, against chance.
WITH latest AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), items AS (
  SELECT DISTINCT invoiceno, main_category_code AS code FROM latest
  WHERE invoiceno IS NOT NULL AND main_category_code IS NOT NULL
    AND NOT COALESCE(main_category_code IN ('115', '129', '147', '161')
                     OR (main_category_code = '44' AND price_tag >= 25), FALSE)
), singles AS (
  SELECT code, count(*) AS n FROM items GROUP BY code
), pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS baskets
  FROM items a JOIN items b ON a.invoiceno = b.invoiceno AND a.code < b.code GROUP BY ALL
)
SELECT code_a, code_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT invoiceno) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.code = code_a JOIN singles b ON b.code = code_b
