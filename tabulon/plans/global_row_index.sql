-- Every invoice line numbered by line_id, then extracted_at.
SELECT row_number() OVER (ORDER BY line_id, extracted_at) - 1 AS row_index, line_id, extracted_at
FROM invoice_lines
