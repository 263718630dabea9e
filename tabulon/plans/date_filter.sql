-- Price rows that took effect strictly after 12.12.2012 (day-first).
SELECT * FROM prices WHERE date > TIMESTAMP '2012-12-12 00:00:00'
