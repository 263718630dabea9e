-- Typed invoice lines with session number, age and recoded store name.
SELECT line_id, customerno, date_tag, customerno || date_tag AS session_no,
       main_category_code, price_tag, payment_tag, revenue,
       CAST(enter_date AS DATE) AS enter_date, CAST(leave_date AS DATE) AS leave_date,
       CAST(year(enter_date) - year(birth_date) AS INTEGER) AS age,
       state, gender, store_code,
       CASE WHEN store_name = 'Aadvark' THEN 'ADVRK' ELSE store_name END AS store_name,
       name_surname, seller_name
FROM invoice_lines
