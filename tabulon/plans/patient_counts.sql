-- Per hospital and patient: rows with a product.
SELECT CASE WHEN suffix(source_file, '.xlsx') THEN left(source_file, length(source_file) - 5) ELSE source_file END AS hospital,
       patient_id, COUNT(product) AS transfusions
FROM transfusions WHERE patient_id IS NOT NULL
GROUP BY ALL
