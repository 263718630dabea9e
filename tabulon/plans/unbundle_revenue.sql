-- Each known customer's line with its allocated revenue: revenue times the
-- session ratio on P lines, revenue itself elsewhere.
WITH l AS (
  SELECT *, COALESCE(main_category_code IN ('115','129','147','161')
                     OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle,
            COALESCE(payment_tag = 'P', FALSE) AS is_p
  FROM invoice_lines WHERE customerno IS NOT NULL
), s AS (
  SELECT customerno, date_tag,
         (CAST(SUM(CASE WHEN is_bundle THEN COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) END) AS DOUBLE) / 1000000)
         / NULLIF((CAST(SUM(CASE WHEN is_p THEN COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) END) AS DOUBLE) / 1000000), 0) AS ratio
  FROM l GROUP BY customerno, date_tag
)
SELECT l.line_id, l.customerno, l.date_tag, l.payment_tag, l.revenue,
       CASE WHEN l.is_p THEN l.revenue * s.ratio ELSE l.revenue END AS allocated_revenue
FROM l JOIN s USING (customerno, date_tag)
