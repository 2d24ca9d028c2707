-- Largest week with a final or corrected row per league-season, 0 when none.
SELECT league_code, season,
       CAST(coalesce(max(week) FILTER (WHERE status IN ('final', 'corrected')), 0) AS INTEGER) AS latest_week
FROM game_results GROUP BY league_code, season
