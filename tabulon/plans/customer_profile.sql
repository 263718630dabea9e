-- Per customer: the first non-null value of each attribute, ordered by
-- session number, line id and the value itself.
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
