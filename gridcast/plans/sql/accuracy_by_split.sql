-- Share of correct labelled predictions per model and split.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id))
SELECT model, split, count(*) AS rows, count(*) FILTER (WHERE predicted_home_win = label) AS correct,
       CAST(count(*) FILTER (WHERE predicted_home_win = label) AS DOUBLE) / count(*) AS accuracy
FROM l GROUP BY model, split
