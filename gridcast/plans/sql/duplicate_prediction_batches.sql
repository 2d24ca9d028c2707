-- (run, split, game) written more than once.
SELECT run_id, split, game_id, count(*) AS copies, max(kept) AS kept_prediction_id,
       min(predicted_home_win) <> max(predicted_home_win) AS disagree
FROM (SELECT *, first_value(prediction_id) OVER (PARTITION BY run_id, split, game_id
                                                 ORDER BY scored_at DESC, prediction_id DESC) AS kept
      FROM predictions WHERE game_id IS NOT NULL)
GROUP BY run_id, split, game_id HAVING count(*) >= 2
