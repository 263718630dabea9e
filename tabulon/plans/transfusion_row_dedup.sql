-- Distinct workbook rows.
SELECT DISTINCT source_file, patient_id, product, issued_at, history, ward, unit_no FROM transfusions
