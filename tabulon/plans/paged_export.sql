-- Prices in price_id order, cut into pages of 1000 rows.
WITH i AS (SELECT price_id, row_number() OVER (ORDER BY price_id) - 1 AS row_index, COUNT(*) OVER () AS n FROM prices)
SELECT price_id, row_index,
       CASE WHEN n <= 1000 THEN 'page' ELSE CAST(row_index // 1000 + 1 AS VARCHAR) || '. page' END AS page
FROM i
