-- 0-based index of the largest class score, first on ties.
WITH x AS (
  SELECT prediction_id,
         CASE WHEN len(class_scores) = 0 OR list_count(class_scores) < len(class_scores) THEN NULL
              ELSE CAST(list_position(class_scores, list_max(class_scores)) - 1 AS INTEGER) END AS argmax
  FROM predictions WHERE class_scores IS NOT NULL)
SELECT prediction_id, argmax, CAST(CASE WHEN argmax = 2 THEN 1 ELSE 0 END AS INTEGER) AS home_pick FROM x
