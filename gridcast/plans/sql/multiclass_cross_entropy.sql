-- Mean cross-entropy of three-class scores against visitor win, tie, home win.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL AND len(class_scores) = 3 AND list_count(class_scores) = 3
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id)),
t AS (
  SELECT model, split, class_scores AS z,
         CASE WHEN rh > rv THEN 2 WHEN rh = rv THEN 1 ELSE 0 END AS y
  FROM l
  WHERE rh IS NOT NULL AND rv IS NOT NULL)
SELECT model, split, count(*) AS rows,
       avg(list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) - z[y + 1]) AS cross_entropy,
       avg(CASE WHEN list_position(z, list_max(z)) - 1 = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM t GROUP BY model, split
