-- Per store and day: orders that begin, the most open at once, and those open past midnight.
WITH latest AS (
  SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY extracted_at DESC) = 1
), orders AS (
  SELECT store_code, min(enter_date) AS s, max(leave_date) AS e FROM latest
  WHERE store_code IS NOT NULL AND invoiceno IS NOT NULL GROUP BY store_code, invoiceno HAVING max(leave_date) > min(enter_date)
), days AS (
  SELECT store_code, unnest(generate_series(date_trunc('day', min(s)), date_trunc('day', max(e)), INTERVAL 1 DAY)) AS day
  FROM orders GROUP BY store_code
), held AS (
  SELECT d.store_code, d.day, o.s, o.e FROM days d LEFT JOIN orders o
    ON o.store_code = d.store_code AND o.s < d.day + INTERVAL 1 DAY AND o.e > d.day
), moments AS (  -- the number of open orders can only peak when one begins, or at midnight
  SELECT store_code, day, greatest(s, day) AS at FROM held WHERE s IS NOT NULL GROUP BY ALL
), peaks AS (
  SELECT m.store_code, m.day, m.at, count(*) AS n FROM moments m JOIN held h
    ON h.store_code = m.store_code AND h.day = m.day AND h.s <= m.at AND h.e > m.at
  GROUP BY ALL
), peak AS (SELECT store_code, day, max(n) AS n FROM peaks GROUP BY ALL)
SELECT h.store_code, CAST(h.day AS DATE) AS day, count(*) FILTER (WHERE s >= h.day) AS opened, COALESCE(any_value(n), 0) AS peak_open,
       count(*) FILTER (WHERE e > h.day + INTERVAL 1 DAY) AS open_at_end
FROM held h LEFT JOIN peak USING (store_code, day) GROUP BY h.store_code, h.day
