-- Predictions joined to played later games on league, season and team pair.
WITH names AS (
  SELECT x.league_code, x.raw,
         coalesce(arg_min(t.name, t.priority), regexp_replace(x.raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS canonical,
         arg_min(t.name, t.priority) IS NOT NULL AS matched
  FROM (SELECT DISTINCT league_code, raw FROM (
          SELECT league_code, home AS raw FROM game_results UNION ALL
          SELECT league_code, visitor AS raw FROM game_results)) x
  LEFT JOIN teams t ON t.league_code = x.league_code AND strpos(x.raw, t.name) > 0
  GROUP BY x.league_code, x.raw),
r AS (
  SELECT * FROM game_results WHERE status IN ('final', 'corrected')
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
g AS (
  SELECT r.league_code, r.season, h.canonical AS home, v.canonical AS visitor,
         CASE WHEN r.home_pts > r.visitor_pts THEN 1 ELSE 0 END AS actual
  FROM r JOIN names h ON h.league_code = r.league_code AND h.raw = r.home
         JOIN names v ON v.league_code = r.league_code AND v.raw = r.visitor
  WHERE r.week >= 15),
j AS (SELECT p.model, p.predicted_home_win, g.actual FROM predictions p
      JOIN g ON g.league_code = p.league_code AND g.season = p.season AND g.home = p.home AND g.visitor = p.visitor
      WHERE p.split = 'upcoming')
SELECT model, count(*) AS matched, count(*) FILTER (WHERE predicted_home_win = actual) AS correct,
       CAST(count(*) FILTER (WHERE predicted_home_win = actual) AS DOUBLE) / count(*) AS accuracy
FROM j GROUP BY model
