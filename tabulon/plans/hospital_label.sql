-- Per workbook file: the hospital it names and its rows.
SELECT source_file,
       CASE WHEN suffix(source_file, '.xlsx') THEN left(source_file, length(source_file) - 5) ELSE source_file END AS hospital,
       COUNT(*) AS row_count
FROM transfusions GROUP BY source_file
