-- Workbooks directly in incoming/, by exact suffix.
SELECT file_path, file_name,
       CASE WHEN suffix(file_name, '.xlsx') THEN 'xlsx' ELSE 'xls' END AS format,
       CASE WHEN suffix(file_name, '.xlsx') THEN left(file_name, length(file_name) - 5)
            ELSE left(file_name, length(file_name) - 4) END AS hospital
FROM workbook_files
WHERE file_path = 'incoming/' || file_name AND (suffix(file_name, '.xlsx') OR suffix(file_name, '.xls'))
