-- Upcoming predictions against final results per model.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL AND split = 'upcoming'
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS actual
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
a AS (SELECT model, count(r.game_id) AS matched, count(*) FILTER (WHERE p.predicted_home_win = r.actual) AS correct
      FROM p LEFT JOIN r USING (game_id) GROUP BY model)
SELECT model, matched, correct, CASE WHEN matched > 0 THEN CAST(correct AS DOUBLE) / matched END AS accuracy FROM a
