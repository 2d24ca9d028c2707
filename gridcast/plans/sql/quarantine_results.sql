-- Feed rows failing validation, first failed check wins.
WITH u AS (SELECT DISTINCT * FROM game_results),
names AS (
  SELECT x.league_code, x.raw,
         coalesce(arg_min(t.name, t.priority), regexp_replace(x.raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g')) AS canonical,
         arg_min(t.name, t.priority) IS NOT NULL AS matched
  FROM (SELECT DISTINCT league_code, raw FROM (
          SELECT league_code, home AS raw FROM game_results UNION ALL
          SELECT league_code, visitor AS raw FROM game_results)) x
  LEFT JOIN teams t ON t.league_code = x.league_code AND strpos(x.raw, t.name) > 0
  GROUP BY x.league_code, x.raw),
x AS (
  SELECT u.update_id, u.game_id,
    CASE WHEN NOT h.matched OR NOT v.matched THEN 'unknown_team'
         WHEN h.canonical = v.canonical THEN 'same_team'
         WHEN u.status IN ('final', 'corrected') AND NOT regexp_full_match(u.game_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN 'bad_date'
         WHEN u.status IN ('final', 'corrected') AND try_strptime(u.game_date, '%m/%d/%Y') IS NULL THEN 'bad_date'
         WHEN u.status IN ('final', 'corrected') AND (u.home_pts IS NULL OR u.visitor_pts IS NULL) THEN 'missing_points'
         WHEN u.home_pts < 0 OR u.visitor_pts < 0 THEN 'negative_points' END AS reason
  FROM u JOIN names h ON h.league_code = u.league_code AND h.raw = u.home
         JOIN names v ON v.league_code = u.league_code AND v.raw = u.visitor)
SELECT update_id, game_id, reason FROM x WHERE reason IS NOT NULL
