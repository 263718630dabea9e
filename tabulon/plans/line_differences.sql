-- Lines whose current version differs between the start of July 2024 and the last extraction.
WITH old AS (
  SELECT * FROM invoice_lines WHERE extracted_at <= TIMESTAMP '2024-07-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), new AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), compared AS (
  SELECT n.line_id, o.line_id IS NULL AS added, concat_ws(',',
    CASE WHEN o.invoiceno IS DISTINCT FROM n.invoiceno THEN 'invoiceno' END,
    CASE WHEN o.customerno IS DISTINCT FROM n.customerno THEN 'customerno' END,
    CASE WHEN o.date_tag IS DISTINCT FROM n.date_tag THEN 'date_tag' END,
    CASE WHEN o.main_category_code IS DISTINCT FROM n.main_category_code THEN 'main_category_code' END,
    CASE WHEN o.price_tag IS DISTINCT FROM n.price_tag THEN 'price_tag' END,
    CASE WHEN o.payment_tag IS DISTINCT FROM n.payment_tag THEN 'payment_tag' END,
    CASE WHEN o.revenue IS DISTINCT FROM n.revenue THEN 'revenue' END,
    CASE WHEN o.price_no_discount IS DISTINCT FROM n.price_no_discount THEN 'price_no_discount' END,
    CASE WHEN o.enter_date IS DISTINCT FROM n.enter_date THEN 'enter_date' END,
    CASE WHEN o.leave_date IS DISTINCT FROM n.leave_date THEN 'leave_date' END,
    CASE WHEN o.birth_date IS DISTINCT FROM n.birth_date THEN 'birth_date' END,
    CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END,
    CASE WHEN o.gender IS DISTINCT FROM n.gender THEN 'gender' END,
    CASE WHEN o.store_code IS DISTINCT FROM n.store_code THEN 'store_code' END,
    CASE WHEN o.store_name IS DISTINCT FROM n.store_name THEN 'store_name' END,
    CASE WHEN o.name_surname IS DISTINCT FROM n.name_surname THEN 'name_surname' END,
    CASE WHEN o.seller_name IS DISTINCT FROM n.seller_name THEN 'seller_name' END) AS differing
  FROM new n LEFT JOIN old o ON o.line_id = n.line_id
)
SELECT line_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, CASE WHEN NOT added THEN differing END AS differing
FROM compared WHERE added OR differing <> ''
