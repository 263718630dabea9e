-- Session numbers formed by more than one (customer, day tag) pair.
WITH p AS (
  SELECT customerno, date_tag, COUNT(*) AS n FROM invoice_lines
  WHERE customerno IS NOT NULL GROUP BY customerno, date_tag
)
SELECT customerno || date_tag AS session_no, COUNT(*) AS pairs, CAST(SUM(n) AS BIGINT) AS lines
FROM p GROUP BY customerno || date_tag HAVING COUNT(*) >= 2
