-- The price query as the CSV extract holds it: upper-cased names, every value as text,
-- timestamps with microseconds, empty text read back as null.
SELECT CAST(price_id AS VARCHAR) AS PRICE_ID, NULLIF(invoiceno, '') AS INVOICENO,
       strftime(date, '%Y-%m-%d %H:%M:%S.%f') AS DATE, NULLIF(product_code, '') AS PRODUCT_CODE,
       NULLIF(store_code, '') AS STORE_CODE, CAST(price AS VARCHAR) AS PRICE,
       CAST(list_price AS VARCHAR) AS LIST_PRICE, NULLIF(currency, '') AS CURRENCY, NULLIF(note, '') AS NOTE
FROM prices WHERE date > TIMESTAMP '2012-12-12 00:00:00'
