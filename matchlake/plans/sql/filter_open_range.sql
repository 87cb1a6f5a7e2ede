-- 1514764800 = 2018-01-01 00:00 UTC, 1575158400 = 2019-12-01 00:00 UTC
SELECT * FROM fixtures
WHERE epoch > 1514764800 AND epoch < 1575158400 AND league_id = 148
