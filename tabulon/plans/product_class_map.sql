-- Per distinct product text: its classes, rows and hospitals.
SELECT product,
       COALESCE(contains(product, 'ritrosit'), FALSE) AS red_cell,
       COALESCE(contains(product, 'rombosit') OR contains(product, 'PLT'), FALSE) AS platelet,
       COALESCE(contains(product, 'lazma'), FALSE) AS plasma,
       COUNT(*) AS row_count,
       COUNT(DISTINCT CASE WHEN suffix(source_file, '.xlsx') THEN left(source_file, length(source_file) - 5) ELSE source_file END) AS hospitals
FROM transfusions GROUP BY product
