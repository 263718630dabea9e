-- Per store and day: allocated revenue against the same weekday of the 12 weeks before.
WITH l AS (
  SELECT *,
         COALESCE(main_category_code IN ('115','129','147','161')
                  OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle,
         COALESCE(payment_tag = 'P', FALSE) AS is_p,
         COALESCE(payment_tag IN ('M', 'S', 'X'), FALSE) AS is_excluded,
         CAST(enter_date AS DATE) AS day,
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines
), s AS (
  SELECT customerno, date_tag,
         (CAST(SUM(rev) FILTER (WHERE is_bundle) AS DOUBLE) / 1000000)
         / NULLIF((CAST(SUM(rev) FILTER (WHERE is_p) AS DOUBLE) / 1000000), 0) AS ratio
  FROM l WHERE customerno IS NOT NULL GROUP BY customerno, date_tag
), g AS (
  SELECT customerno, date_tag, store_code, day,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND is_p) AS ep,
         SUM(rev) FILTER (WHERE NOT is_bundle AND NOT is_excluded AND NOT is_p) AS eo,
         COUNT(*) FILTER (WHERE NOT is_bundle AND NOT is_excluded) AS n
  FROM l WHERE customerno IS NOT NULL GROUP BY ALL
), sold AS (
  SELECT store_code, day, CAST(SUM(CAST(COALESCE(s.ratio * (CAST(ep AS DOUBLE) / 1000000), 0) + COALESCE((CAST(eo AS DOUBLE) / 1000000), 0) AS DECIMAL(38, 18))) AS DOUBLE) AS revenue
  FROM g LEFT JOIN s USING (customerno, date_tag) WHERE n > 0 AND store_code IS NOT NULL GROUP BY store_code, day
), calendar AS (
  SELECT store_code, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM sold GROUP BY store_code
), daily AS (
  SELECT store_code, day, COALESCE(revenue, 0) AS revenue FROM calendar LEFT JOIN sold USING (store_code, day)
), compared AS (
  SELECT d.store_code, d.day, any_value(d.revenue) AS revenue, avg(p.revenue) AS expected, stddev_samp(p.revenue) AS spread, count(p.day) AS weeks
  FROM daily d LEFT JOIN daily p
    ON p.store_code = d.store_code AND p.day < d.day AND p.day >= d.day - 84 AND (d.day - p.day) % 7 = 0
  GROUP BY d.store_code, d.day
)
SELECT store_code, day, revenue, CASE WHEN weeks = 12 THEN expected END AS expected, CASE WHEN weeks = 12 THEN spread END AS spread,
       CASE WHEN weeks = 12 AND spread >= 0.01 THEN
         CASE WHEN revenue - expected > 3 * spread THEN 'high' WHEN expected - revenue > 3 * spread THEN 'low' ELSE 'usual' END END AS verdict
FROM compared
