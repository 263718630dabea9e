-- Per hospital and page: patient count rows on the page (pages of 1,048,575 rows).
WITH c AS (
  SELECT CASE WHEN suffix(source_file, '.xlsx') THEN left(source_file, length(source_file) - 5) ELSE source_file END AS hospital,
         COUNT(DISTINCT patient_id) AS n
  FROM transfusions WHERE patient_id IS NOT NULL GROUP BY 1
), pages AS (
  SELECT hospital, n, unnest(range(0, CAST(ceil(n / 1048575.0) AS BIGINT))) AS k FROM c
)
SELECT hospital,
       CASE WHEN n <= 1048575 THEN 'page' ELSE CAST(k + 1 AS VARCHAR) || '. page' END AS page,
       CAST(least(1048575, n - k * 1048575) AS BIGINT) AS row_count
FROM pages
