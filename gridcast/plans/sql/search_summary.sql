-- Attempts, best accuracy and attempt, and first passing attempt per search.
WITH t AS (SELECT * FROM model_runs WHERE search_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY search_id, attempt ORDER BY started_at, run_id) = 1),
b AS (SELECT search_id, attempt AS best_attempt FROM t WHERE trial_accuracy IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY trial_accuracy DESC, attempt) = 1),
a AS (SELECT search_id, CAST(count(*) AS INTEGER) AS attempts, max(trial_accuracy) AS best_accuracy,
             min(attempt) FILTER (WHERE trial_accuracy > target_accuracy) AS first_pass
      FROM t GROUP BY search_id)
SELECT a.search_id, a.attempts, a.best_accuracy, b.best_attempt, a.first_pass, a.first_pass IS NOT NULL AS reached
FROM a LEFT JOIN b USING (search_id)
