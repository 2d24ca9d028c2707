-- Current state per game: latest row by source time, points of the latest final row.
WITH u AS (SELECT DISTINCT * FROM game_results),
latest AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
fin AS (SELECT game_id, visitor_pts, home_pts FROM u WHERE status IN ('final', 'corrected')
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
cnt AS (SELECT game_id, count(DISTINCT update_id) AS updates FROM u GROUP BY game_id)
SELECT l.game_id, l.league_code, l.season, l.week, l.game_date, l.visitor, l.home,
       f.visitor_pts, f.home_pts, l.status, l.status IN ('final', 'corrected') AS played, l.updated_at, c.updates
FROM latest l LEFT JOIN fin f USING (game_id) JOIN cnt c USING (game_id)
