-- Classes under the strict and inclusive cut; expected by the run's framework.
WITH x AS (
  SELECT p.prediction_id, p.model, p.predicted_home_win,
         CASE WHEN p.home_win_probability > 0.5 THEN 1 ELSE 0 END AS strict,
         CASE WHEN p.home_win_probability >= 0.5 THEN 1 ELSE 0 END AS inclusive, m.framework
  FROM predictions p LEFT JOIN model_runs m USING (run_id)
  WHERE p.home_win_probability IS NOT NULL)
SELECT prediction_id, model, CAST(strict AS INTEGER) AS strict, CAST(inclusive AS INTEGER) AS inclusive,
       CAST(CASE WHEN framework = 'keras' THEN strict WHEN framework IS NOT NULL THEN inclusive END AS INTEGER) AS expected,
       coalesce(CASE WHEN framework = 'keras' THEN strict WHEN framework IS NOT NULL THEN inclusive END
                <> predicted_home_win, false) AS mismatch
FROM x
