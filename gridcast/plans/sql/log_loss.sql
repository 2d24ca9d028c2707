-- Mean binary cross-entropy with logs floored at -100.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id)),
t AS (SELECT model, split, CAST(label AS DOUBLE) AS y, home_win_probability AS p FROM l WHERE home_win_probability IS NOT NULL)
SELECT model, split, count(*) AS rows,
       avg(-(y * (CASE WHEN p <= 0 THEN -100.0 ELSE greatest(ln(p), -100.0) END)
             + (1.0 - y) * (CASE WHEN 1.0 - p <= 0 THEN -100.0 ELSE greatest(ln(1.0 - p), -100.0) END))) AS log_loss
FROM t GROUP BY model, split
