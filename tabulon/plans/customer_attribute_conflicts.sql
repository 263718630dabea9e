-- Customers whose lines disagree on a profile attribute, with the value the profile keeps.
WITH l AS (
  SELECT customerno, customerno || date_tag AS session_no, line_id, state, gender,
         CAST(year(enter_date) - year(birth_date) AS INTEGER) AS age,
         CASE WHEN store_name = 'Aadvark' THEN 'ADVRK' ELSE store_name END AS store_name, name_surname
  FROM invoice_lines WHERE customerno IS NOT NULL
), u AS (
  SELECT customerno, session_no, line_id, 'state' AS attribute, NULL::INTEGER AS number, state AS value FROM l
  UNION ALL SELECT customerno, session_no, line_id, 'gender' AS attribute, NULL::INTEGER AS number, gender AS value FROM l
  UNION ALL SELECT customerno, session_no, line_id, 'age' AS attribute, age AS number, CAST(age AS VARCHAR) AS value FROM l
  UNION ALL SELECT customerno, session_no, line_id, 'store_name' AS attribute, NULL::INTEGER AS number, store_name AS value FROM l
  UNION ALL SELECT customerno, session_no, line_id, 'name_surname' AS attribute, NULL::INTEGER AS number, name_surname AS value FROM l
)
SELECT customerno, attribute, COUNT(DISTINCT value) AS distinct_values,
       arg_min(value, (session_no, line_id, number, value)) AS chosen
FROM u WHERE value IS NOT NULL
GROUP BY customerno, attribute HAVING COUNT(DISTINCT value) >= 2
