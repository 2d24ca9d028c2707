-- Games whose first and last final/corrected rows differ in points.
WITH f AS (SELECT DISTINCT * FROM game_results WHERE status IN ('final', 'corrected')),
g AS (SELECT game_id FROM f GROUP BY game_id
      HAVING count(*) FILTER (WHERE status = 'final') > 0 AND count(*) FILTER (WHERE status = 'corrected') > 0),
a AS (SELECT game_id, home_pts, visitor_pts FROM f
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at, update_id) = 1),
z AS (SELECT game_id, home_pts, visitor_pts FROM f
      QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT g.game_id, a.home_pts AS first_home_pts, a.visitor_pts AS first_visitor_pts,
       z.home_pts AS last_home_pts, z.visitor_pts AS last_visitor_pts,
       coalesce(a.home_pts > a.visitor_pts, false) <> coalesce(z.home_pts > z.visitor_pts, false) AS flipped
FROM g JOIN a USING (game_id) JOIN z USING (game_id)
WHERE a.home_pts IS DISTINCT FROM z.home_pts OR a.visitor_pts IS DISTINCT FROM z.visitor_pts
