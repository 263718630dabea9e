-- Customer numbers with the same birth day and names at most two edits apart, as groups.
WITH RECURSIVE n AS (
  SELECT DISTINCT customerno, CAST(birth_date AS DATE) AS born,
         trim(regexp_replace(lower(translate(nfc_normalize(name_surname), 'İIı', 'iii')), '\s+', ' ', 'g')) AS name
  FROM invoice_lines WHERE customerno IS NOT NULL AND year(birth_date) <> 1900 AND trim(name_surname) <> ''
), l AS (
  SELECT DISTINCT a.customerno AS a, b.customerno AS b FROM n a JOIN n b
    ON a.born = b.born AND a.customerno <> b.customerno AND abs(length(a.name) - length(b.name)) <= 2 AND levenshtein(a.name, b.name) <= 2
), reached AS (
  SELECT a, b FROM l UNION SELECT r.a, l.b FROM reached r JOIN l ON l.a = r.b
), g AS (SELECT a AS customerno, least(a, min(b)) AS person FROM reached GROUP BY a)
SELECT customerno, person, count(*) OVER (PARTITION BY person) AS customer_numbers FROM g
