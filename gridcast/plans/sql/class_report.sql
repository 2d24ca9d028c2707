-- Precision, recall, F1 and support per class and model on test rows.
WITH p AS (
  SELECT * FROM predictions WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, game_id, split ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (
  SELECT game_id, home_pts AS rh, visitor_pts AS rv, CASE WHEN home_pts > visitor_pts THEN 1 ELSE 0 END AS label
  FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
l AS (SELECT p.*, r.label, r.rh, r.rv FROM p JOIN r USING (game_id)),
cnt AS (
  SELECT model,
         count(*) FILTER (WHERE label = 0 AND predicted_home_win = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted_home_win = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted_home_win = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted_home_win = 1) AS tp
  FROM l WHERE split = 'test' GROUP BY model),
pr AS (
  SELECT model, 0 AS class, tn AS hit, tn + fn AS predicted, tn + fp AS support FROM cnt UNION ALL
  SELECT model, 1, tp, tp + fp, tp + fn FROM cnt),
m AS (
  SELECT model, class, support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(hit AS DOUBLE) / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE CAST(hit AS DOUBLE) / support END AS recall FROM pr),
rep AS (
  SELECT model, CAST(class AS INTEGER) AS class, precision, recall,
         CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
         CAST(support AS BIGINT) AS support FROM m)
SELECT model, class, precision, recall, f1, support FROM rep
