WITH s AS (
  SELECT DISTINCT ON (run_id, n) run_id, n,
         CASE WHEN x IS NULL OR lower(CAST(x AS VARCHAR)) = 'nan' THEN 0.0 ELSE x END AS x,
         CASE WHEN y IS NULL OR lower(CAST(y AS VARCHAR)) = 'nan' THEN 0.0 ELSE y END AS y,
         CASE WHEN z IS NULL OR lower(CAST(z AS VARCHAR)) = 'nan' THEN 0.0 ELSE z END AS z
  FROM vibration_samples
)
SELECT run_id, n, x + y + z AS re0,
       x + y * cos(2 * pi() / 3) + z * cos(4 * pi() / 3) AS re1,
       x + y * cos(4 * pi() / 3) + z * cos(8 * pi() / 3) AS re2
FROM s
