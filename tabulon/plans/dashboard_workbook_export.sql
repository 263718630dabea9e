-- The dashboard's rows on each sheet-sized page (1,048,575 rows per page).
WITH c AS (SELECT COUNT(DISTINCT customerno) AS n FROM invoice_lines WHERE customerno IS NOT NULL),
pages AS (SELECT n, unnest(range(0, CAST(ceil(n / 1048575.0) AS BIGINT))) AS k FROM c)
SELECT CASE WHEN n <= 1048575 THEN 'page' ELSE CAST(k + 1 AS VARCHAR) || '. page' END AS page,
       CAST(least(1048575, n - k * 1048575) AS BIGINT) AS row_count
FROM pages
