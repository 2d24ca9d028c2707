-- Epoch series with per-epoch and running seconds (null times count 0).
WITH e AS (SELECT * FROM epoch_log
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1)
SELECT run_id, epoch, train_loss, val_loss, train_acc, val_acc,
       coalesce(train_time, 0.0) + coalesce(val_time, 0.0) AS epoch_seconds,
       sum(coalesce(train_time, 0.0) + coalesce(val_time, 0.0))
         OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_seconds
FROM e
