-- Per session: bundle revenue, component (tag P) revenue and their ratio.
WITH l AS (
  SELECT customerno, date_tag,
         COALESCE(main_category_code IN ('115','129','147','161')
                  OR (main_category_code = '44' AND price_tag >= 25), FALSE) AS is_bundle,
         COALESCE(payment_tag = 'P', FALSE) AS is_p,
         COALESCE(CAST(round_even((revenue) * 1000000, 0) AS BIGINT), 0) AS rev
  FROM invoice_lines WHERE customerno IS NOT NULL
), s AS (
  SELECT customerno, date_tag,
         SUM(CASE WHEN is_bundle THEN rev END) AS b,
         SUM(CASE WHEN is_p THEN rev END) AS p
  FROM l GROUP BY customerno, date_tag
  HAVING bool_or(is_bundle) OR bool_or(is_p)
)
SELECT customerno, date_tag, customerno || date_tag AS session_no,
       (CAST(b AS DOUBLE) / 1000000) AS bundle_revenue, (CAST(p AS DOUBLE) / 1000000) AS component_revenue,
       (CAST(b AS DOUBLE) / 1000000) / NULLIF((CAST(p AS DOUBLE) / 1000000), 0) AS ratio
FROM s
