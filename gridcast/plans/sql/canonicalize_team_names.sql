-- First dictionary name of the league (by priority) contained in the text, else the stripped text.
WITH names AS (
  SELECT x.league_code, x.raw,
         coalesce(arg_min(t.name, t.priority), regexp_replace(x.raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS canonical,
         arg_min(t.name, t.priority) IS NOT NULL AS matched
  FROM (SELECT DISTINCT league_code, raw FROM (
          SELECT league_code, home AS raw FROM game_results UNION ALL
          SELECT league_code, visitor AS raw FROM game_results)) x
  LEFT JOIN teams t ON t.league_code = x.league_code AND strpos(x.raw, t.name) > 0
  GROUP BY x.league_code, x.raw)
SELECT league_code, raw, canonical, matched FROM names
