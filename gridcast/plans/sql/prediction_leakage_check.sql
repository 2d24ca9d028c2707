-- Predictions scored at or after the arrival of their game's first final row.
WITH f AS (SELECT game_id, received_at AS result_received_at FROM game_results WHERE status = 'final'
           QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY received_at, update_id) = 1)
SELECT p.prediction_id, p.model, p.game_id, p.split, p.scored_at, f.result_received_at
FROM predictions p JOIN f USING (game_id)
WHERE p.scored_at >= f.result_received_at
