WITH f AS (
  SELECT DISTINCT match_id, make_timestamp(epoch * 1000000) AS ts FROM fixtures),
d AS (SELECT match_id, ts, CAST(ts AS DATE) AS day FROM f)
SELECT match_id, ts,
  CAST(CASE WHEN week(day) < 27 THEN isoyear(day) - 1 ELSE isoyear(day) END AS INTEGER) AS season,
  CAST(isoyear(day) AS INTEGER) AS iso_year,
  CAST(week(day) AS INTEGER) AS iso_week,
  isodow(day) >= 5 OR isodow(day) = 1 AS is_weekend
FROM d
