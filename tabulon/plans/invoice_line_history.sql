-- Every version of each invoice line with the period in which it was current.
WITH extracts AS (SELECT DISTINCT * FROM invoice_lines), compared AS (
  SELECT *, extracted_at AS valid_from,
         row_number() OVER by_time = 1
         OR lag(struct_pack(invoiceno, customerno, date_tag, main_category_code, price_tag, payment_tag, revenue, price_no_discount,
                            enter_date, leave_date, birth_date, state, gender, store_code, store_name, name_surname, seller_name)) OVER by_time
            IS DISTINCT FROM
            struct_pack(invoiceno, customerno, date_tag, main_category_code, price_tag, payment_tag, revenue, price_no_discount,
                        enter_date, leave_date, birth_date, state, gender, store_code, store_name, name_surname, seller_name) AS changed
  FROM extracts WINDOW by_time AS (PARTITION BY line_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (extracted_at, changed), lead(valid_from) OVER (PARTITION BY line_id ORDER BY valid_from) AS valid_to
FROM compared WHERE changed
