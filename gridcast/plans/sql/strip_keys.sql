-- Team texts with outer white space of any Unicode kind removed.
SELECT raw, s AS stripped, s <> raw AS changed FROM (
  SELECT raw, regexp_replace(raw, '^[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]+$', '', 'g') AS s
  FROM (SELECT home AS raw FROM game_results UNION SELECT visitor FROM game_results))
