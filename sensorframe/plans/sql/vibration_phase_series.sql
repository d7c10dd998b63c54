WITH s AS (SELECT DISTINCT ON (run_id, n) run_id, n, x, y, z FROM vibration_samples)
SELECT run_id, n, 'x' AS axis, x AS value FROM s WHERE x IS NOT NULL AND lower(CAST(x AS VARCHAR)) <> 'nan'
UNION ALL SELECT run_id, n, 'y', y FROM s WHERE y IS NOT NULL AND lower(CAST(y AS VARCHAR)) <> 'nan'
UNION ALL SELECT run_id, n, 'z', z FROM s WHERE z IS NOT NULL AND lower(CAST(z AS VARCHAR)) <> 'nan'
