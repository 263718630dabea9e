-- The summary workbook holds one row per hospital on one page.
SELECT 'page' AS page, COUNT(DISTINCT CASE WHEN suffix(source_file, '.xlsx')
       THEN left(source_file, length(source_file) - 5) ELSE source_file END) AS row_count
FROM transfusions
