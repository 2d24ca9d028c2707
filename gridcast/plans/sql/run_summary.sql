-- Per logged run: epochs, seconds, last epoch values and configuration.
WITH e AS (SELECT * FROM epoch_log
      QUALIFY row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) = 1),
a AS (SELECT run_id, CAST(count(*) AS INTEGER) AS epochs,
             sum(coalesce(train_time, 0.0) + coalesce(val_time, 0.0)) AS total_seconds, max(epoch) AS last_epoch
      FROM e GROUP BY run_id),
last AS (SELECT run_id, train_loss, val_loss, val_acc FROM e
         QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY epoch DESC) = 1)
SELECT m.run_id, m.model, m.seed, m.pca_components, m.hidden_layers, a.epochs, a.total_seconds, a.last_epoch,
       last.train_loss AS last_train_loss, last.val_loss AS last_val_loss, last.val_acc AS last_val_acc
FROM model_runs m JOIN a USING (run_id) JOIN last USING (run_id)
