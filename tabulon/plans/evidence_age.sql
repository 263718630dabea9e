-- Parsed issue time, first history time and the time between them.
WITH r AS (
  SELECT CASE WHEN suffix(source_file, '.xlsx') THEN left(source_file, length(source_file) - 5) ELSE source_file END AS hospital,
         patient_id, product, issued_at, history, ward, unit_no,
         TRY_CAST(NULLIF(regexp_extract(history, 'HGB = ([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS hgb,
         TRY_CAST(NULLIF(regexp_extract(history, 'PLT = ([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS plt,
         TRY_CAST(NULLIF(regexp_extract(history, 'aPTT = ([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS aptt,
         TRY_CAST(NULLIF(regexp_extract(history, 'PT = ([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS pt,
         TRY_CAST(NULLIF(regexp_extract(history, 'INR = ([0-9]+(?:[.][0-9]+)?)', 1), '') AS DOUBLE) AS inr,
         NULLIF(regexp_extract(history, '[0-9]+\.[0-9]+.[0-9]+ [0-9]+:[0-9]+', 0), '') AS history_text
  FROM transfusions
), p AS (
  SELECT *,
         regexp_extract(issued_at, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?\z', ['d', 'm', 'y', 'h', 'mi', 's']) AS i1,
         regexp_extract(issued_at, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z', ['y', 'm', 'd', 'h', 'mi', 's']) AS i2,
         regexp_extract(history_text, '^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?\z', ['d', 'm', 'y', 'h', 'mi', 's']) AS h1,
         regexp_extract(history_text, '^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z', ['y', 'm', 'd', 'h', 'mi', 's']) AS h2
  FROM r
), t AS (
  SELECT *, CASE WHEN i1.y <> '' AND TRY_CAST(COALESCE(NULLIF(i1.h, ''), '0') AS INT) < 24 AND TRY_CAST(COALESCE(NULLIF(i1.mi, ''), '0') AS INT) < 60 AND TRY_CAST(COALESCE(NULLIF(i1.s, ''), '0') AS INT) < 60 THEN try(make_timestamp(CAST(i1.y AS BIGINT), CAST(i1.m AS BIGINT), CAST(i1.d AS BIGINT), CAST(COALESCE(NULLIF(i1.h, ''), '0') AS BIGINT), CAST(COALESCE(NULLIF(i1.mi, ''), '0') AS BIGINT), CAST(COALESCE(NULLIF(i1.s, ''), '0') AS DOUBLE))) WHEN i2.y <> '' AND TRY_CAST(i2.h AS INT) < 24 AND TRY_CAST(i2.mi AS INT) < 60 AND TRY_CAST(i2.s AS INT) < 60 THEN try(make_timestamp(CAST(i2.y AS BIGINT), CAST(i2.m AS BIGINT), CAST(i2.d AS BIGINT), CAST(i2.h AS BIGINT), CAST(i2.mi AS BIGINT), CAST(i2.s AS DOUBLE))) END AS issued,
            CASE WHEN h1.y <> '' AND TRY_CAST(COALESCE(NULLIF(h1.h, ''), '0') AS INT) < 24 AND TRY_CAST(COALESCE(NULLIF(h1.mi, ''), '0') AS INT) < 60 AND TRY_CAST(COALESCE(NULLIF(h1.s, ''), '0') AS INT) < 60 THEN try(make_timestamp(CAST(h1.y AS BIGINT), CAST(h1.m AS BIGINT), CAST(h1.d AS BIGINT), CAST(COALESCE(NULLIF(h1.h, ''), '0') AS BIGINT), CAST(COALESCE(NULLIF(h1.mi, ''), '0') AS BIGINT), CAST(COALESCE(NULLIF(h1.s, ''), '0') AS DOUBLE))) WHEN h2.y <> '' AND TRY_CAST(h2.h AS INT) < 24 AND TRY_CAST(h2.mi AS INT) < 60 AND TRY_CAST(h2.s AS INT) < 60 THEN try(make_timestamp(CAST(h2.y AS BIGINT), CAST(h2.m AS BIGINT), CAST(h2.d AS BIGINT), CAST(h2.h AS BIGINT), CAST(h2.mi AS BIGINT), CAST(h2.s AS DOUBLE))) END AS history_time
  FROM p
), a AS (
  SELECT *, issued - history_time AS evidence_age,
         COALESCE(contains(product, 'ritrosit'), FALSE) AS is_red_cell,
         COALESCE(contains(product, 'rombosit') OR contains(product, 'PLT'), FALSE) AS is_platelet,
         COALESCE(contains(product, 'lazma'), FALSE) AS is_plasma,
         COALESCE(contains(history, 'HGB'), FALSE) AS ev_red_cell,
         COALESCE(contains(history, 'PLT'), FALSE) AS ev_platelet,
         COALESCE(contains(history, 'INR'), FALSE) AS ev_plasma,
         COALESCE(issued - history_time > INTERVAL 24 HOURS, FALSE) AS is_old,
         COALESCE(hgb > 10, FALSE) AS off_red_cell,
         COALESCE(plt > 100, FALSE) AS off_platelet,
         COALESCE(inr < 1.5, FALSE) AS off_plasma
  FROM t
)
SELECT hospital, unit_no, issued, history_time, evidence_age FROM a
