-- The latest extraction of each line.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) AS rn FROM invoice_lines
) WHERE rn = 1
