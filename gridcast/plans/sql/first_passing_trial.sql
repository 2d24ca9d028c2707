-- Earliest search attempt strictly above its target.
WITH t AS (SELECT * FROM model_runs WHERE search_id IS NOT NULL),
n AS (SELECT search_id, CAST(count(DISTINCT attempt) AS INTEGER) AS attempts FROM t GROUP BY search_id),
f AS (SELECT * FROM t WHERE trial_accuracy > target_accuracy
      QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY attempt, started_at, run_id) = 1)
SELECT f.search_id, f.attempt, f.run_id, f.seed, f.hidden_layers, f.pca_components, f.trial_accuracy, n.attempts
FROM f JOIN n USING (search_id)
