-- Test accuracy against the share of the more common label.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id)),
a AS (SELECT model, count(*) AS rows, count(*) FILTER (WHERE predicted_home_win = label) AS correct,
             count(*) FILTER (WHERE label = 1) AS ones FROM l WHERE split = 'test' GROUP BY model)
SELECT model, rows, CAST(correct AS DOUBLE) / rows AS accuracy,
       CAST(greatest(ones, rows - ones) AS DOUBLE) / rows AS baseline,
       CAST(correct AS DOUBLE) / rows - CAST(greatest(ones, rows - ones) AS DOUBLE) / rows AS gap
FROM a
