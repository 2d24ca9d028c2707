-- Test-split confusion cells per model, all four always present.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id)),
t AS (SELECT * FROM l WHERE split = 'test'),
cells AS (SELECT m.model, c.label, c.predicted
          FROM (SELECT DISTINCT model FROM t) m, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(label, predicted))
SELECT c.model, CAST(c.label AS INTEGER) AS label, CAST(c.predicted AS INTEGER) AS predicted, count(t.model) AS count
FROM cells c LEFT JOIN t ON t.model = c.model AND t.label = c.label AND t.predicted_home_win = c.predicted
GROUP BY c.model, c.label, c.predicted
