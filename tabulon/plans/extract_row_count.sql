-- Rows of the price extract.
SELECT COUNT(*) AS row_count FROM prices WHERE date > TIMESTAMP '2012-12-12 00:00:00'
