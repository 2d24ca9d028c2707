-- Predictions without a known game or disagreeing with the game's teams or league.
WITH names AS (
  SELECT x.league_code, x.raw,
         coalesce(arg_min(t.name, t.priority), regexp_replace(x.raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS canonical,
         arg_min(t.name, t.priority) IS NOT NULL AS matched
  FROM (SELECT DISTINCT league_code, raw FROM (
          SELECT league_code, home AS raw FROM game_results UNION ALL
          SELECT league_code, visitor AS raw FROM game_results)) x
  LEFT JOIN teams t ON t.league_code = x.league_code AND strpos(x.raw, t.name) > 0
  GROUP BY x.league_code, x.raw),
gl AS (SELECT * FROM game_results
       QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, update_id DESC) = 1),
g AS (SELECT gl.game_id, gl.league_code AS g_league, gl.season AS g_season, h.canonical AS g_home, v.canonical AS g_visitor
      FROM gl JOIN names h ON h.league_code = gl.league_code AND h.raw = gl.home
              JOIN names v ON v.league_code = gl.league_code AND v.raw = gl.visitor),
x AS (SELECT p.prediction_id, p.model,
        CASE WHEN p.game_id IS NULL THEN 'no_game_id'
             WHEN g.game_id IS NULL THEN 'unknown_game'
             WHEN p.home <> g.g_home OR p.visitor <> g.g_visitor THEN 'team_mismatch'
             WHEN p.league_code <> g.g_league OR p.season <> g.g_season THEN 'league_mismatch' END AS problem
      FROM predictions p LEFT JOIN g ON g.game_id = p.game_id)
SELECT prediction_id, model, problem FROM x WHERE problem IS NOT NULL
