-- Rows, late rows (over 24 hours after source time) and largest delay per league and status.
WITH u AS (SELECT DISTINCT update_id, league_code, status, updated_at, received_at FROM game_results)
SELECT league_code, status, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS late,
       max(epoch_us(received_at) - epoch_us(updated_at)) / 3600000000.0 AS max_delay_hours
FROM u GROUP BY league_code, status
