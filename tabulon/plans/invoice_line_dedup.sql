-- Distinct invoice lines.
SELECT DISTINCT * FROM invoice_lines
