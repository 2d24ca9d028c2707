-- Walk each run's epochs: improve when val_loss + min_delta < best, stop after patience non-improvements.
WITH RECURSIVE e AS (SELECT * FROM epoch_log WHERE val_loss IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
o AS (SELECT e.run_id, e.epoch, e.val_loss,
             row_number() OVER (PARTITION BY e.run_id ORDER BY e.epoch) AS i,
             count(*) OVER (PARTITION BY e.run_id) AS n
      FROM e JOIN model_runs m USING (run_id)),
w AS (
  SELECT DISTINCT run_id, CAST(0 AS BIGINT) AS i, CAST('inf' AS DOUBLE) AS best, CAST(NULL AS INTEGER) AS best_epoch,
         0 AS wait, CAST(NULL AS INTEGER) AS stop_epoch FROM o
  UNION ALL
  SELECT w.run_id, w.i + 1,
         CASE WHEN o.val_loss + m.min_delta < w.best THEN o.val_loss ELSE w.best END,
         CASE WHEN o.val_loss + m.min_delta < w.best THEN o.epoch ELSE w.best_epoch END,
         CASE WHEN o.val_loss + m.min_delta < w.best THEN 0 ELSE w.wait + 1 END,
         CASE WHEN NOT (o.val_loss + m.min_delta < w.best) AND w.wait + 1 >= m.patience THEN o.epoch END
  FROM w JOIN o ON o.run_id = w.run_id AND o.i = w.i + 1 JOIN model_runs m ON m.run_id = w.run_id
  WHERE w.stop_epoch IS NULL),
fin AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY i DESC) = 1)
SELECT fin.run_id, fin.best_epoch, CASE WHEN fin.best_epoch IS NOT NULL THEN fin.best END AS best_val_loss,
       fin.stop_epoch, CAST(n.n AS INTEGER) AS epochs_logged
FROM fin JOIN (SELECT DISTINCT run_id, n FROM o) n USING (run_id)
