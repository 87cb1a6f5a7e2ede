-- 1576800000 = 2019-12-20 00:00 UTC, 1577145600 = 2019-12-24 00:00 UTC
SELECT DISTINCT match_id, make_timestamp(epoch * 1000000) AS ts FROM fixtures
WHERE league_id = 148 AND epoch BETWEEN 1576800000 AND 1577145600
