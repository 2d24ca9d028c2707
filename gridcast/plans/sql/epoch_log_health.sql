-- Re-logged epochs, gaps, overruns, null losses and deaths per logged run.
WITH pe AS (SELECT run_id, epoch, count(*) AS n, count(*) FILTER (WHERE val_loss IS NULL) AS nulls
            FROM epoch_log GROUP BY run_id, epoch),
a AS (SELECT run_id, CAST(count(*) FILTER (WHERE n > 1) AS INTEGER) AS relogged, max(epoch) AS max_epoch,
             count(*) FILTER (WHERE epoch >= 1) AS present, CAST(sum(nulls) AS BIGINT) AS null_losses
      FROM pe GROUP BY run_id)
SELECT a.run_id, a.relogged, CAST(greatest(a.max_epoch - a.present, 0) AS INTEGER) AS gaps,
       a.max_epoch > m.max_epochs AS over_limit, a.null_losses,
       CASE WHEN m.run_id IS NOT NULL THEN m.finished_at IS NULL END AS died
FROM a LEFT JOIN model_runs m USING (run_id)
