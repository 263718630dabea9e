-- Visit days after which a customer stayed away for over 180 days, as far as lines up to 30 days late allow to tell.
WITH visits AS (
  SELECT DISTINCT customerno, CAST(enter_date AS DATE) AS day FROM invoice_lines WHERE customerno IS NOT NULL
), followed AS (
  SELECT *, lead(day) OVER (PARTITION BY customerno ORDER BY day) AS following FROM visits
)
SELECT customerno, day AS last_visit FROM followed
WHERE (following IS NULL OR following - day > 180)
  AND day + INTERVAL 181 DAY <= (SELECT max(enter_date) FROM invoice_lines WHERE customerno IS NOT NULL) - INTERVAL 30 DAY
