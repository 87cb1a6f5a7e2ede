WITH u AS (SELECT DISTINCT * FROM match_updates),
r AS (
  SELECT *, row_number() OVER (PARTITION BY match_id
                               ORDER BY update_time DESC, update_id DESC) AS rn,
    count(DISTINCT update_id) OVER (PARTITION BY match_id) AS n_messages
  FROM u)
SELECT match_id, match_status, match_hometeam_score, match_awayteam_score,
  CAST(update_time AS TIMESTAMP) AS last_update_time, n_messages
FROM r WHERE rn = 1
