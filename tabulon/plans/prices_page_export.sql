-- The price query, numbered in price_id order and cut into sheet-sized pages.
WITH q AS (SELECT * FROM prices WHERE date > TIMESTAMP '2012-12-12 00:00:00'),
i AS (SELECT *, row_number() OVER (ORDER BY price_id) - 1 AS row_index, COUNT(*) OVER () AS n FROM q)
SELECT CASE WHEN n <= 1048575 THEN 'page' ELSE CAST(row_index // 1048575 + 1 AS VARCHAR) || '. page' END AS page,
       row_index, price_id, invoiceno, date, product_code, store_code, price, list_price, currency, note
FROM i
