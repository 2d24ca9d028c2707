-- Month/day/four-digit-year texts as dates, null otherwise.
SELECT raw, CASE WHEN regexp_full_match(raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN CAST(try_strptime(raw, '%m/%d/%Y') AS DATE) END AS parsed
FROM (SELECT DISTINCT game_date AS raw FROM game_results)
